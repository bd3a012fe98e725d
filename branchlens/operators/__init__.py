"""Dashboard reports as ``DataFrame -> DataFrame`` functions.

Reports take prepared tables (see ``prepare``) that the caller has already
narrowed with a ``Selection`` scope, except where a report takes the selection
itself because it depends on which fields are set.
"""
