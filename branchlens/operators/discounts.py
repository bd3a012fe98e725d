"""Discount tab: recipients, amounts and discount types."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators.common import (
    frequency,
    mean_of,
    money_sum,
    most_frequent_first,
    non_null,
    row_count,
    share_of_total,
    value_count,
)


def discount_kpis(dis: DataFrame) -> DataFrame:
    """One row: recipients, total and mean discount, distinct discount names."""
    kpis = dis.agg(
        row_count(dis).alias("recipients"),
        money_sum("discount_amount").alias("total_discount"),
        value_count(dis, "discount_amount").alias("_amounts"),
        F.count_distinct("discount_name").alias("discount_types"),
    )
    return kpis.select(
        "recipients", "total_discount",
        mean_of("total_discount", "_amounts").alias("avg_discount"),
        "discount_types",
    )


def discounts_by_type(dis: DataFrame) -> DataFrame:
    """Recipients per discount name and their share of all recipients."""
    counts = frequency(dis, ["discount_name"], "recipients")
    return most_frequent_first(share_of_total(counts, "recipients"), "recipients", ["discount_name"])


def discounts_by_branch(dis: DataFrame) -> DataFrame:
    """Total discount amount per branch."""
    return (
        non_null(dis, ["branch"]).groupBy("branch")
        .agg(money_sum("discount_amount").alias("total_discount"))
        .orderBy("branch")
    )
