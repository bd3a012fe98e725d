"""Inputs: stored tables, export-file routing and the workbook ingest job."""
