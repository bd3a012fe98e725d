"""Preparing text corpora for language-model training.

One module per operation; ``jobs`` applies them to a folder of Parquet tables.
"""
