"""Which dashboard tabs have data for a selection.

Each scope is probed with ``limit(1)``, so Spark stops reading a scope as
soon as one row is found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.selection import Selection

# Tabs and the scope whose rows they show.
TAB_SCOPES = {
    "transactions": "transactions",
    "students": "students",
    "schools_areas": "students",
    "discounts": "discounts",
    "year_comparison": "years",
    "payment_status": "students",
    "executive": "students",
}


def _has_rows(df: DataFrame, scope: str) -> DataFrame:
    probe = df.select(F.lit(1).alias("_one")).limit(1)
    return probe.agg((F.count(F.lit(1)) > 0).alias("available")).select(
        F.lit(scope).alias("scope"), "available"
    )


def available_reports(
    trx: DataFrame, stu: DataFrame, dis: DataFrame, selection: Selection = Selection()
) -> DataFrame:
    """One row per tab: ``(report, available)``."""
    scopes = (
        _has_rows(selection.transactions(trx), "transactions")
        .unionByName(_has_rows(selection.students(stu), "students"))
        .unionByName(_has_rows(selection.discounts(dis), "discounts"))
        .unionByName(_has_rows(selection.students_all_years(stu), "years"))
    )
    tabs = F.array(*[F.struct(F.lit(t).alias("report"), F.lit(s).alias("tab_scope")) for t, s in TAB_SCOPES.items()])
    return (
        scopes.select("scope", "available", F.inline(tabs))
        .where(F.col("scope") == F.col("tab_scope"))
        .select("report", "available")
    )
