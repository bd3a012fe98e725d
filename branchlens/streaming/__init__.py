"""Structured Streaming jobs: reports kept current while export rows arrive,
and an ingest that loads each newly arriving workbook once."""
