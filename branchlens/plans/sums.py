"""Partial sums of the prepared tables, from which every dashboard report can be made.

Sums of different exports add up, so each load stores its own and reports read them
all. Times of payment, grades and schools are summed apart: together with the other
keys they would leave nearly as many rows as there are payments or students, and most
reports need none of them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from branchlens.operators.common import partial_sums
from branchlens.plans.prepared import PREPARE, RAW_NAMES, Prepared
from branchlens.schema import RAW_TABLES

AREA = ["academic_year", "branch", "district", "village"]
FEES = ["package_fee", "total_paid", "balance"]
# For each table of sums: the prepared table it is made from, its keys, the sums, and the columns whose values are counted.
SUMS: dict[str, tuple[str, list[str], list[str], list[str]]] = {
    "transactions": ("transactions", ["academic_year", "branch", "category", "payment_method"], ["amount"], ["amount"]),
    "payment_times": ("transactions", ["academic_year", "branch", "paid_at"], ["amount"], []),
    "students": ("students", [*AREA, "payment_status"], FEES, ["student_no", "package_fee"]),
    "grades": ("students", [*AREA, "grade", "category"], [], []),
    "schools": ("students", [*AREA, "school"], FEES, []),
    "discounts": ("discounts", ["branch", "discount_name"], ["discount_amount"], ["discount_amount"]),
}
# Loads stored before these tables were split off hold their keys and sums in another one.
SPLIT_FROM = {"payment_times": "transactions", "grades": "students"}


def write_sums(p: Prepared, folders: Mapping[str, str]) -> None:
    """Store each table of sums in its folder, all at once so that small tables don't wait for each other."""

    def write(name: str) -> None:
        source, *columns = SUMS[name]
        partial_sums(getattr(p, source), *columns).write.mode("overwrite").parquet(folders[name])

    with ThreadPoolExecutor(len(SUMS)) as pool:
        list(pool.map(write, SUMS))


@dataclass(frozen=True)
class DashboardSums:
    """The tables of sums, over any number of loads."""

    transactions: DataFrame
    payment_times: DataFrame
    students: DataFrame
    grades: DataFrame
    schools: DataFrame
    discounts: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, loads: Sequence[Mapping[str, str]]) -> "DashboardSums":
        """The sums of several loads, each given by the folder of every table."""
        tables = {}
        for name, (source, *columns) in SUMS.items():
            rows = PREPARE[source](spark.createDataFrame([], RAW_TABLES[RAW_NAMES[source]]))
            tables[name] = spark.read.schema(partial_sums(rows, *columns).schema).parquet(*[load[name] for load in loads])
        return cls(**tables)
