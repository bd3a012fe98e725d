"""Jobs: read a folder of tables, prepare, narrow by a selection, report.

Every job takes ``(spark, tables_dir, ...)`` plus optional selection fields
and returns a lazy ``DataFrame``; jobs that store tables write them under the
session's shared checkpoint folder.
"""
