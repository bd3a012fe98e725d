"""Intermediate tables in the session's shared checkpoint folder.

Storing a table cuts its lineage: a lost executor costs a reread, not a
recomputation. Spark also knows a stored table's size, so it broadcasts a
join side only where that size allows it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from branchlens.workdir import run_folder


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to a new folder and read it back."""
    folder = run_folder(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
