"""Payment status reports: who has paid in full and who pays by instalments.

A student row is ``Lunas`` (paid in full) when its balance is at least zero
and ``Angsuran`` (instalments) otherwise, a missing balance included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens import defaults
from branchlens.functions.formatting import guarded_percent, table_percent
from branchlens.operators.common import frequency, non_null, row_count
from branchlens.selection import Selection

DISTRICT_KEYS = ("academic_year", "branch", "district")
VILLAGE_KEYS = ("academic_year", "branch", "district", "village")


def status_crosstab(stu: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Paid and instalment counts per key combination, zero-filled.

    Both statuses are conditional counts of one aggregation, so a status that
    never occurs in a group is 0 and the table needs a single shuffle.
    """
    status = F.col("payment_status")
    return non_null(stu, keys).groupBy(*keys).agg(
        row_count(stu, status == defaults.PAID).alias("paid"),
        row_count(stu, status == defaults.INSTALMENT).alias("instalment"),
    )


def _with_totals(crosstab: DataFrame) -> DataFrame:
    students = F.col("paid") + F.col("instalment")
    return crosstab.withColumn("students", students).withColumns({
        "pct_paid": table_percent("paid", "students"),
        "pct_instalment": table_percent("instalment", "students"),
    })


def payment_status_by_district(stu: DataFrame) -> DataFrame:
    """Paid, instalment, total and shares per academic year, branch and district."""
    return _with_totals(status_crosstab(stu, DISTRICT_KEYS))


def payment_status_by_village(stu: DataFrame) -> DataFrame:
    """As ``payment_status_by_district`` with the village as a fourth key."""
    return _with_totals(status_crosstab(stu, VILLAGE_KEYS))


def status_crosstab_by_branch(stu: DataFrame) -> DataFrame:
    """Paid and instalment counts per branch."""
    return status_crosstab(stu, ["branch"])


def payment_status_kpis(stu: DataFrame) -> DataFrame:
    """One row: students, paid, instalment, their headline shares, villages."""
    status = F.col("payment_status")
    kpis = stu.agg(
        row_count(stu).alias("students"),
        row_count(stu, status == defaults.PAID).alias("paid"),
        row_count(stu, status == defaults.INSTALMENT).alias("instalment"),
        F.count_distinct("village").alias("villages"),
    )
    return kpis.select(
        "students", "paid", "instalment",
        guarded_percent("paid", "students").alias("pct_paid"),
        guarded_percent("instalment", "students").alias("pct_instalment"),
        "villages",
    )


def segment_payment_status(stu: DataFrame) -> DataFrame:
    """``payment_status_kpis`` for every subset of year, branch, district and village.

    Rows are counted per full combination first, so the cube expands combinations, not
    students. Villages are counted exactly from the names that occur in a segment.
    """
    keys = list(VILLAGE_KEYS)
    status = F.col("payment_status")
    counts = stu.groupBy(*keys).agg(
        F.count_if(status == defaults.PAID).alias("_paid"), F.count_if(status == defaults.INSTALMENT).alias("_instalment")
    )
    cube = counts.withColumn("_village", F.col("village")).cube(*keys).agg(
        F.grouping_id(*keys).cast("long").alias("grouping_id"),
        F.sum("_paid").alias("paid"), F.sum("_instalment").alias("instalment"), F.count_distinct("_village").alias("villages"),
    )
    # a null key means all; groups of rows whose key is missing are left out
    for place, key in enumerate(reversed(keys)):
        cube = cube.where((F.col("grouping_id").bitwiseAND(1 << place) != 0) | F.col(key).isNotNull())
    students = F.col("paid") + F.col("instalment")
    return cube.withColumn("students", students).select(
        *keys, "grouping_id", "students", "paid", "instalment",
        guarded_percent("paid", "students").alias("pct_paid"),
        guarded_percent("instalment", "students").alias("pct_instalment"),
        "villages",
    )


def payment_status_drilldown(stu: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Students per branch, area and status: areas are districts, or the
    villages of the district once a district is selected."""
    level = "village" if selection.district is not None else "district"
    counts = frequency(stu, ["branch", level, "payment_status"], "students")
    return counts.select(
        "branch",
        F.lit(level).alias("level"),
        F.col(level).alias("area"),
        "payment_status",
        "students",
    )


def approx_distinct_villages(stu: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct home villages per branch.

    A HyperLogLog++ sketch per branch: each task keeps a fixed-size sketch,
    so the cost does not grow with the number of villages.
    """
    return non_null(stu, ["branch"]).groupBy("branch").agg(
        F.approx_count_distinct("village", rsd).cast("double").alias("villages_estimate")
    )
