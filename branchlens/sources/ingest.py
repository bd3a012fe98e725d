"""The export ingest job: route, decode, quarantine, conform, write, record.

State lives in one folder:

* ``routes/run_id=R``      the (path, dataset) pairs run R loads
* ``staging/run_id=R``     decoded sheet rows of run R (cuts the lineage, so
  the decode runs once however many tables are written from it)
* ``tables/<dataset>/run_id=R``  conformed rows written by run R
* ``record/run_id=R``      the load record: one log row per (path, dataset)

The record is written last and is the commit: a table's rows count only when
the record holds their (path, run). A run that stops before its record is
written leaves rows nobody reads, and the next run loads those files again
under its own run id. Files already recorded are never loaded twice, so
repeated or interrupted runs end with every file's rows exactly once.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.schema import DATASETS, conformed_schema
from branchlens.sources.conform import conform_rows, missing_columns
from branchlens.sources.routing import DATASET_KEYWORDS, route_files
from branchlens.sources.workbook import DECODED_SCHEMA, decode_files

LOG_SCHEMA = "path string, dataset string, status string, rows bigint, missing array<string>"
ROUTES_SCHEMA = "path string, file_name string, dataset string"
LOADED = "loaded"
REJECTED = "rejected"


def keep_paths(rows: DataFrame, paths: DataFrame) -> DataFrame:
    """Rows of ``rows`` whose ``path`` is in ``paths``."""
    return rows.join(paths.select("path"), "path", "left_semi")


def decode_routed(listing: DataFrame, routes: DataFrame) -> DataFrame:
    """Decoded rows of every distinct routed file."""
    return decode_files(keep_paths(listing, routes))


def read_workbooks(decoded: DataFrame) -> DataFrame:
    """One row per non-blank data cell: path, row_no, header, is_number, value."""
    cells = decoded.where(F.col("cells").isNotNull()).select("path", "row_no", F.explode("cells").alias("c"))
    return cells.select("path", "row_no", "c.header", "c.is_number", "c.value")


def export_rejects(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """Routed files that cannot be read, with the dataset each would feed."""
    errors = decoded.where(F.col("error").isNotNull()).select("path", F.col("error").alias("reason"))
    return routes.join(errors, "path").select("path", "dataset", "reason")


def load_dataset(decoded: DataFrame, routes: DataFrame, dataset: str) -> DataFrame:
    """Conformed rows of the readable files routed to ``dataset``."""
    return conform_rows(keep_paths(decoded, routes.where(F.col("dataset") == dataset)), dataset)


def ingest_log(decoded: DataFrame, routes: DataFrame) -> DataFrame:
    """One row per routed (path, dataset): status, data rows written and the
    canonical columns whose header is missing (empty when rejected)."""
    per_file = decoded.groupBy("path").agg(
        F.max("error").alias("error"),
        F.first("headers", ignorenulls=True).alias("headers"),
        F.count("cells").alias("data_rows"),
    )
    joined = routes.join(per_file, "path", "left")
    readable = F.col("error").isNull() & F.col("headers").isNotNull()
    missing = F.lit(None).cast("array<string>")
    for dataset in DATASETS:
        missing = F.when(F.col("dataset") == dataset, missing_columns(F.col("headers"), dataset)).otherwise(missing)
    return joined.select(
        "path",
        "dataset",
        F.when(readable, F.lit(LOADED)).otherwise(F.lit(REJECTED)).alias("status"),
        F.when(readable, F.col("data_rows")).otherwise(F.lit(0)).cast("long").alias("rows"),
        F.when(readable, missing).otherwise(F.array().cast("array<string>")).alias("missing"),
    )


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Whether a table's write to ``folder`` has finished."""
    marker = spark._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker)


def load_record(spark: SparkSession, state_dir: str) -> DataFrame | None:
    """The load record of a state folder, or None before the first run."""
    return _read_or_none(spark, os.path.join(state_dir, "record"))


def committed_table(spark: SparkSession, state_dir: str, dataset: str) -> DataFrame:
    """The conformed table of ``dataset``: rows of recorded (path, run) only."""
    rows = _read_or_none(spark, os.path.join(state_dir, "tables", dataset))
    record = load_record(spark, state_dir)
    columns = [f.name for f in conformed_schema(dataset).fields]
    if rows is None or record is None:
        return spark.createDataFrame([], conformed_schema(dataset))
    done = record.where(F.col("dataset") == dataset).select("path", "run_id")
    return rows.join(done, ["path", "run_id"], "left_semi").select(*columns)


def run_ingest(
    spark: SparkSession,
    listing: DataFrame,
    state_dir: str,
    folder: str,
    explicit: Mapping[str, Sequence[str]] | None = None,
    keywords: Mapping[str, Sequence[str]] = DATASET_KEYWORDS,
    run_id: str | None = None,
) -> DataFrame:
    """Load the routed files not yet in the record; return this run's log.

    An unreadable discovered file is quarantined (status ``rejected``); an
    unreadable explicit file fails the run before anything is recorded.
    So does an explicit path that the listing doesn't hold. Passing the
    ``run_id`` of a finished run again (a replayed stream batch) returns its log
    and writes nothing; an unfinished run is done over.
    """
    run_id = run_id or "r" + uuid.uuid4().hex
    part = f"run_id={run_id}"
    log_path = os.path.join(state_dir, "record", part)
    if is_complete(spark, log_path):
        return spark.read.schema(LOG_SCHEMA).parquet(log_path)
    wanted = {path for paths in (explicit or {}).values() for path in paths}
    held = {row["path"] for row in listing.where(F.col("path").isin(list(wanted))).select("path").collect()} if wanted else set()
    if wanted - held:
        raise ValueError(f"no such workbook: {min(wanted - held)}")
    routes = route_files(listing, folder, keywords, explicit)
    record = load_record(spark, state_dir)
    if record is not None:
        others = record.where(F.col("run_id") != run_id).select("path", "dataset")
        routes = routes.join(others, ["path", "dataset"], "left_anti")
    routes_path = os.path.join(state_dir, "routes", part)
    routes.write.mode("overwrite").parquet(routes_path)
    routes = spark.read.schema(ROUTES_SCHEMA).parquet(routes_path)
    staging = os.path.join(state_dir, "staging", part)
    decode_routed(listing, routes).write.mode("overwrite").parquet(staging)
    decoded = spark.read.schema(DECODED_SCHEMA).parquet(staging)

    if explicit:
        bad = decoded.where(F.col("error").isNotNull() & F.col("path").isin(list(wanted))).select("path", "error").take(1)
        if bad:
            raise ValueError(f"cannot read workbook {bad[0]['path']}: {bad[0]['error']}")

    for dataset in DATASETS:
        rows = load_dataset(decoded, routes, dataset)
        rows.write.mode("overwrite").parquet(os.path.join(state_dir, "tables", dataset, part))
    ingest_log(decoded, routes).write.mode("overwrite").parquet(log_path)
    return spark.read.schema(LOG_SCHEMA).parquet(log_path)
