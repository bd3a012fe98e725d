"""Prepared tables: the cleaned exports, written once and read by every report.

Prepared tables are partitioned by academic year. The partition column
``academic_year_key`` is the year prefixed with ``y``, so an empty year and a
missing year stay two different partitions. ``read_prepared`` takes the year from
that column, so that a year selection reads only its folder.

Every report works on a folder of raw exports as well as on one where
``dashboard_from_exports`` has stored prepared tables; those are read as they are.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from branchlens.operators.prepare import prepare_discounts, prepare_students, prepare_transactions
from branchlens.schema import conformed_schema
from branchlens.selection import Selection
from branchlens.sources.tables import read_table
from branchlens.sources.versions import current_folders

YEAR_KEY = "academic_year_key"


def year_key(year: F.Column) -> F.Column:
    return F.concat(F.lit("y"), year)


def write_prepared(df: DataFrame, path: str) -> None:
    """Write a prepared table, partitioned by academic year when it has one."""
    if "academic_year" in df.columns:
        # REBALANCE lets adaptive execution split a large year into several
        # evenly sized files and merge small ones, instead of one file per
        # year and input task.
        keyed = df.withColumn(YEAR_KEY, year_key(F.col("academic_year"))).hint("rebalance", YEAR_KEY)
        keyed.write.mode("overwrite").partitionBy(YEAR_KEY).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def read_prepared(
    spark: SparkSession, path: str, columns: list[str], year: str | None = None, schema: StructType | None = None
) -> DataFrame:
    """Read a prepared table back with its original columns; ``year`` prunes
    the partitions to one academic year. Without a ``schema`` the table must have rows."""
    df = (spark.read.schema(schema) if schema else spark.read).parquet(path)
    if YEAR_KEY in df.columns:
        df = df.where(F.col(YEAR_KEY) == F.lit("y" + year)) if year is not None else df
        df = df.withColumn("academic_year", F.substring(YEAR_KEY, 2, 2**31 - 1))
    return df.select(*columns)


@dataclass(frozen=True)
class Prepared:
    """The three prepared tables of one folder of raw exports."""

    transactions: DataFrame
    students: DataFrame
    discounts: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, tables_dir: str) -> "Prepared":
        return cls(
            transactions=prepared_transactions(spark, tables_dir),
            students=prepared_students(spark, tables_dir),
            discounts=prepared_discounts(spark, tables_dir),
        )

    @classmethod
    def read(cls, spark: SparkSession, folders: Mapping[str, str]) -> "Prepared":
        """Prepared tables from the folder of each."""
        return cls(**{name: read_exported(spark, path, name) for name, path in folders.items()})

    def scoped(self, selection: Selection) -> "Prepared":
        return Prepared(
            selection.transactions(self.transactions),
            selection.students(self.students),
            selection.discounts(self.discounts),
        )


PREPARE: dict[str, Callable[[DataFrame], DataFrame]] = {
    "transactions": prepare_transactions, "students": prepare_students, "discounts": prepare_discounts,
}


RAW_NAMES = {"transactions": "payments", "students": "enrollments", "discounts": "discount_grants"}


def read_exported(spark: SparkSession, path: str, dataset: str) -> DataFrame:
    """A prepared table that was made from exports."""
    schema = PREPARE[dataset](spark.createDataFrame([], conformed_schema(dataset))).schema
    with_key = StructType([*schema.fields, StructField(YEAR_KEY, StringType())]) if "academic_year" in schema.names else schema
    return read_prepared(spark, path, schema.names, schema=with_key)


def _prepared(spark: SparkSession, tables_dir: str, dataset: str) -> DataFrame:
    """The stored prepared table if the folder has one, otherwise the cleaned raw one."""
    folder = current_folders(spark, tables_dir).get(dataset)
    if folder is None:
        return PREPARE[dataset](read_table(spark, tables_dir, RAW_NAMES[dataset]))
    return read_exported(spark, folder, dataset)


def prepared_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "transactions")


def prepared_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "students")


def prepared_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _prepared(spark, tables_dir, "discounts")
