"""Several stored tables that change together.

A job writes new tables to new folders, where nobody looks for them, and then adds one
row to the manifest that names the folders belonging together. Readers take the newest
row. So they see all tables of a run or none, and a job that stops before its row is
written changes nothing. The manifest's files are added whole. One job writes to a
folder at a time.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "version long, tables map<string, string>"


def _newest(spark: SparkSession, base: str) -> tuple[int, dict[str, str]]:
    try:
        rows = spark.read.schema(MANIFEST).parquet(os.path.join(base, "manifest"))
    except AnalysisException:
        return 0, {}
    row = rows.orderBy(F.desc("version")).first()
    return (row["version"], row["tables"]) if row else (0, {})


def current_folders(spark: SparkSession, base: str) -> dict[str, str]:
    """Each table's folder in the newest version; empty if there is none."""
    return {name: os.path.join(base, folder) for name, folder in _newest(spark, base)[1].items()}


def new_folder(name: str) -> str:
    """A folder, relative to the base, for a new version of a table."""
    return os.path.join("versions", name, uuid.uuid4().hex)


def commit(spark: SparkSession, base: str, folders: Mapping[str, str]) -> None:
    """Let readers see these folders, each relative to ``base``; tables that aren't named stay as they are."""
    version, tables = _newest(spark, base)
    row = spark.createDataFrame([(version + 1, tables | dict(folders))], MANIFEST)
    row.coalesce(1).write.mode("append").parquet(os.path.join(base, "manifest"))


def replace_table(df: DataFrame, base: str, name: str) -> None:
    """Store ``df`` as the new version of one table."""
    folder = new_folder(name)
    df.write.parquet(os.path.join(base, folder))
    commit(df.sparkSession, base, {name: folder})
