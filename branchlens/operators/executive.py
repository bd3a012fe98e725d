"""Executive tab: headline figures with the collection ratio, for one
selection, for every segment at once, and per year and branch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.operators.common import money_sum, non_null
from branchlens.operators.enrollment import partial_measures, student_measures, total_measures

SEGMENT_KEYS = ("academic_year", "branch", "district", "village")
EXECUTIVE_COLUMNS = ("students", "package_value", "cash_in", "outstanding", "collection_pct")


def collection_pct(cash_in: Column | str = "cash_in", package_value: Column | str = "package_value") -> Column:
    """Cash in as a share of the package value, in per cent; unrounded and
    not capped, 0 unless the package value is positive."""
    cash = F.col(cash_in) if isinstance(cash_in, str) else cash_in
    pkg = F.col(package_value) if isinstance(package_value, str) else package_value
    return F.when(pkg > 0, F.try_divide(cash, pkg) * 100.0).otherwise(F.lit(0.0))


def executive_kpis(stu: DataFrame) -> DataFrame:
    """One row: students, package value, cash in, outstanding, collection ratio."""
    return stu.agg(*student_measures(stu)).withColumn("collection_pct", collection_pct())


def executive_by(stu: DataFrame, keys: list[str]) -> DataFrame:
    """Executive figures per combination of non-null ``keys``."""
    agg = non_null(stu, keys).groupBy(*keys).agg(*student_measures(stu))
    return agg.withColumn("collection_pct", collection_pct())


def segment_kpis(stu: DataFrame) -> DataFrame:
    """Executive figures for every subset of year, branch, district, village.

    The rows are first summed per full (year, branch, district, village)
    combination, combined map-side before the shuffle; the cube then expands
    and re-sums only those partial sums, one row per combination rather than
    one per student. Counts and sums add up exactly, and the absolute balance
    is taken after the final sum. Columns outside a subset are null and mean
    all; a group whose own key is null is dropped after the cube
    (``grouping`` tells the two nulls apart).
    """
    keys = list(SEGMENT_KEYS)
    agg = stu.groupBy(*keys).agg(*partial_measures(stu)).cube(*keys).agg(
        *total_measures(),
        F.grouping_id(*keys).cast("long").alias("grouping_id"),
        *[F.grouping(k).alias(f"_all_{k}") for k in keys],
    )
    cond = None
    for k in keys:
        c = (F.col(f"_all_{k}") == 1) | F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return agg.where(cond).select(
        *keys, "grouping_id", "students", "package_value", "cash_in", "outstanding",
        collection_pct().alias("collection_pct"),
    )


def branch_year_scorecard(trx: DataFrame, stu: DataFrame, dis: DataFrame) -> DataFrame:
    """Per (academic_year, branch): payment revenue, executive figures and the
    branch's total discount.

    Each table is aggregated on its own keys first; only the small aggregated
    results are joined, and adaptive execution picks the join strategy from
    their measured size.
    """
    keys = ["academic_year", "branch"]
    pay = non_null(trx, keys).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("transactions"), money_sum("amount").alias("revenue")
    )
    enr = non_null(stu, keys).groupBy(*keys).agg(*student_measures(stu))
    disc = non_null(dis, ["branch"]).groupBy("branch").agg(
        money_sum("discount_amount").alias("discount_total")
    )
    both = pay.join(enr, keys, "full_outer")
    filled = both.select(
        *keys,
        F.coalesce("transactions", F.lit(0)).cast("long").alias("transactions"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("students", F.lit(0)).cast("long").alias("students"),
        F.coalesce("package_value", F.lit(0.0)).alias("package_value"),
        F.coalesce("cash_in", F.lit(0.0)).alias("cash_in"),
        F.coalesce("outstanding", F.lit(0.0)).alias("outstanding"),
    ).withColumn("collection_pct", collection_pct())
    return filled.join(disc, "branch", "left").select(
        *keys, "transactions", "revenue", "students", "package_value", "cash_in",
        "outstanding", "collection_pct",
        F.coalesce("discount_total", F.lit(0.0)).alias("discount_total"),
    )
