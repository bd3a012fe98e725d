"""Enrollment tab: headline figures and student counts by category and grade."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.operators.common import frequency, money_sum, most_frequent_first, row_count


def measure_column(df: DataFrame, name: str) -> Column:
    """A money column of ``df``, or a null one when the table lacks it."""
    return F.col(name) if name in df.columns else F.lit(None).cast("decimal(18,2)")


def student_measures(df: DataFrame) -> list[Column]:
    """Students, package value, cash in and the absolute summed balance.

    Credits offset debts in ``outstanding``: it is ``abs(sum(balance))``.
    A measure column the table lacks counts as 0.
    """
    return [
        row_count(df).alias("students"),
        money_sum(measure_column(df, "package_fee")).alias("package_value"),
        money_sum(measure_column(df, "total_paid")).alias("cash_in"),
        F.abs(money_sum(measure_column(df, "balance"))).alias("outstanding"),
    ]


def partial_measures(df: DataFrame) -> list[Column]:
    """Sums per small group, from which ``total_measures`` gets the figures of larger ones."""
    return [
        row_count(df).alias("_n"),
        F.sum(measure_column(df, "package_fee")).alias("_package"),
        F.sum(measure_column(df, "total_paid")).alias("_paid"),
        F.sum(measure_column(df, "balance")).alias("_balance"),
    ]


def total_measures() -> list[Column]:
    """The ``student_measures`` of groups that hold partial sums."""
    return [
        F.sum("_n").cast("long").alias("students"),
        money_sum("_package").alias("package_value"),
        money_sum("_paid").alias("cash_in"),
        F.abs(money_sum("_balance")).alias("outstanding"),
    ]


def student_kpis(stu: DataFrame) -> DataFrame:
    """One row: students, package value, cash in and outstanding receivables."""
    return stu.agg(*student_measures(stu))


def students_by_category(stu: DataFrame) -> DataFrame:
    """Student rows per fee category, most frequent first."""
    return most_frequent_first(frequency(stu, ["category"], "students"), "students", ["category"])


def students_by_grade(stu: DataFrame) -> DataFrame:
    """Student rows per grade label, most frequent first (not school order)."""
    return most_frequent_first(frequency(stu, ["grade"], "students"), "students", ["grade"])
