"""Streaming jobs over a folder of tables: each streams one table's files,
processes everything that has arrived, and returns the result table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.plans.ingest_jobs import EXPORT_FOLDER
from branchlens.schema import RAW_TABLES
from branchlens.sources.ingest import load_record
from branchlens.sources.versions import current_folders
from branchlens.streaming.ingest import start_ingest_stream
from branchlens.streaming.reports import (
    payment_status_counts,
    revenue_by_day_counts,
    start_report_stream,
    with_status_shares,
)
from branchlens.workdir import run_folder


def read_table_stream(spark: SparkSession, tables_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` in ``tables_dir``.

    A table stored as a folder is streamed as it is; a table stored as one
    file is streamed from its folder with a file-name filter, since the file
    source watches folders.
    """
    path = os.path.join(tables_dir, f"{name}.parquet")
    reader = spark.readStream.schema(RAW_TABLES[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    files = spark.read.schema(RAW_TABLES[name]).parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + f"{name}.parquet"):
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def _run(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def _result(spark: SparkSession, state: str, empty: DataFrame) -> DataFrame:
    """The result table, or ``empty`` when no batch has run yet."""
    folder = current_folders(spark, state).get("result")
    return spark.read.schema(empty.schema).parquet(folder) if folder else empty


def streaming_payment_status(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Receivables per year, branch and district kept current from the
    student rows streaming in; returns the result table."""
    state = state_dir or run_folder(spark, "streaming_payment_status")
    counts = payment_status_counts(read_table_stream(spark, tables_dir, "enrollments"))
    _run(start_report_stream(counts, state, with_status_shares))
    empty = with_status_shares(payment_status_counts(spark.createDataFrame([], RAW_TABLES["enrollments"])))
    return _result(spark, state, empty)


def streaming_revenue_by_day(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Payment count and revenue per branch and calendar day, kept current
    from the payment rows streaming in; returns the result table."""
    state = state_dir or run_folder(spark, "streaming_revenue_by_day")
    counts = revenue_by_day_counts(read_table_stream(spark, tables_dir, "payments"))
    _run(start_report_stream(counts, state))
    return _result(spark, state, revenue_by_day_counts(spark.createDataFrame([], RAW_TABLES["payments"])))


def streaming_ingest(
    spark: SparkSession, tables_dir: str, folder: str = EXPORT_FOLDER, state_dir: str | None = None
) -> DataFrame:
    """Load every export file of the streamed listing once; returns the load log."""
    state = state_dir or run_folder(spark, "streaming_ingest")
    listing = read_table_stream(spark, tables_dir, "workbook_files")
    _run(start_ingest_stream(listing, state, folder))
    record = load_record(spark, state)
    if record is None:
        return spark.createDataFrame([], "path string, dataset string, status string, rows bigint, missing array<string>")
    return record.select("path", "dataset", "status", "rows", F.col("missing"))
