"""Transaction tab: payment counts, revenue, revenue trend and payment methods."""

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


def transaction_kpis(trx: DataFrame) -> DataFrame:
    """One row: payment rows, total revenue and mean amount."""
    kpis = trx.agg(
        row_count(trx).alias("transactions"),
        money_sum("amount").alias("revenue"),
        value_count(trx, "amount").alias("_amounts"),
    )
    return kpis.select("transactions", "revenue", mean_of("revenue", "_amounts").alias("avg_amount"))


def daily_revenue(trx: DataFrame) -> DataFrame:
    """Revenue per distinct payment timestamp, in time order (no truncation)."""
    return (
        non_null(trx, ["paid_at"]).groupBy("paid_at")
        .agg(money_sum("amount").alias("revenue"))
        .orderBy("paid_at")
    )


def revenue_by_payment_method(trx: DataFrame) -> DataFrame:
    """Signed revenue and its share per payment method, as behind the pie."""
    agg = non_null(trx, ["payment_method"]).groupBy("payment_method").agg(
        money_sum("amount").alias("revenue")
    )
    return share_of_total(agg, "revenue")


def transactions_by_category(trx: DataFrame) -> DataFrame:
    """Payment rows per fee category, most frequent first."""
    return most_frequent_first(frequency(trx, ["category"], "transactions"), "transactions", ["category"])
