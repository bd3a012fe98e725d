"""Reading and writing the stored tables.

Raw tables are read with their declared schema, so Spark never infers types,
and only the columns a report uses are read from the files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from branchlens.schema import RAW_TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one raw table; known tables get their declared schema."""
    reader = spark.read
    if name in RAW_TABLES:
        reader = reader.schema(RAW_TABLES[name])
    return reader.parquet(table_path(tables_dir, name))
