"""Aggregate building blocks shared by the reports.

Reports take prepared tables or partial sums of them (see ``partial_sums``): rows
that each stand for ``n_rows`` rows. Money columns then hold sums, and ``n_<column>``
says how many values went into one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def money_sum(c: Column | str) -> Column:
    """Exact sum of a money column as a double; nulls skipped, 0 when none."""
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("double")


def row_count(df: DataFrame, condition: Column | None = None) -> Column:
    """Number of rows, or of those that meet a condition."""
    if "n_rows" not in df.columns:
        return F.count(F.lit(1)) if condition is None else F.count_if(condition)
    rows = F.col("n_rows") if condition is None else F.when(condition, F.col("n_rows"))
    return F.coalesce(F.sum(rows), F.lit(0)).cast("long")


def value_count(df: DataFrame, column: str) -> Column:
    """Number of values that aren't null."""
    counted = f"n_{column}"
    return F.coalesce(F.sum(counted), F.lit(0)).cast("long") if counted in df.columns else F.count(column)


def partial_sums(df: DataFrame, keys: Sequence[str], sums: Sequence[str], counted: Sequence[str]) -> DataFrame:
    """One row per combination of ``keys``, missing ones included, that stands for all its rows in any report."""
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_rows"), *[F.sum(c).alias(c) for c in sums], *[F.count(c).alias(f"n_{c}") for c in counted]
    )


def mean_of(total: Column | str, n: Column | str) -> Column:
    """``total / n``; null when ``n`` is zero."""
    return F.try_divide(F.col(total) if isinstance(total, str) else total,
                        F.col(n) if isinstance(n, str) else n).cast("double")


def non_null(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose group keys are all set (grouped reports drop null keys)."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df if cond is None else df.where(cond)


def frequency(df: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """Row count per combination of non-null keys."""
    return non_null(df, keys).groupBy(*keys).agg(row_count(df).alias(name))


def most_frequent_first(df: DataFrame, measure: str, keys: Sequence[str]) -> DataFrame:
    """Order by ``measure`` descending, then the keys ascending."""
    return df.orderBy(F.desc(measure), *[F.asc(k) for k in keys])


def share_of_total(agg: DataFrame, measure: str, name: str = "pct") -> DataFrame:
    """Each aggregated row's share of the grand total in per cent, unrounded.

    The total is summed in every task first, however many labels there are.
    """
    total = agg.agg(F.sum(measure)).scalar()
    return agg.withColumn(name, F.try_divide(F.col(measure).cast("double"), total.cast("double")) * 100.0)


def ranked(df: DataFrame, key: str, measure: str, k: int, by: Sequence[str] = ()) -> DataFrame:
    """The top ``k`` rows per ``by`` group by ``measure`` desc, then ``key`` asc.

    ``rank`` is the position. The filter on ``row_number`` lets Spark keep
    only ``k`` rows per group in each partition before the shuffle.
    """
    w = Window.partitionBy(*by).orderBy(F.desc(measure), F.asc(key))
    return (
        df.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .withColumn("rank", F.col("rank").cast("long"))
    )
