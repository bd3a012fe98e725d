"""Year comparison tab: enrollment and finances across academic years.

These reports take students narrowed by branch and area but not by year
(``Selection.students_all_years``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.operators.common import frequency, mean_of, money_sum, non_null, value_count

YEAR = "academic_year"

# Measure labels of the long finance table, as the grouped bar chart names them.
FINANCE_MEASURES = {
    "package_value": "Nilai Paket Bimbingan",
    "cash_in": "Total Cash In",
}


def enrollment_by_year(stu: DataFrame) -> DataFrame:
    """Student rows per academic year, every year present, ascending."""
    return frequency(stu, [YEAR], "students").orderBy(YEAR)


def finance_by_year(stu: DataFrame) -> DataFrame:
    """Package value and cash in per academic year, ascending."""
    return (
        non_null(stu, [YEAR]).groupBy(YEAR)
        .agg(money_sum("package_fee").alias("package_value"), money_sum("total_paid").alias("cash_in"))
        .orderBy(YEAR)
    )


def finance_by_year_long(stu: DataFrame) -> DataFrame:
    """``finance_by_year`` melted to one row per year and measure label."""
    wide = finance_by_year(stu)
    long = wide.unpivot([YEAR], list(FINANCE_MEASURES), "measure", "amount")
    return long.replace(FINANCE_MEASURES, subset=["measure"]).orderBy(YEAR, "measure")


def category_by_year(stu: DataFrame) -> DataFrame:
    """Student rows per academic year and fee category; absent pairs have no row."""
    return frequency(stu, [YEAR, "category"], "students").orderBy(YEAR, "category")


def year_recap(stu: DataFrame) -> DataFrame:
    """Per year: rows with a student number, package value, cash in, signed
    balance and mean package value."""
    agg = non_null(stu, [YEAR]).groupBy(YEAR).agg(
        value_count(stu, "student_no").alias("students"),
        money_sum("package_fee").alias("package_value"),
        money_sum("total_paid").alias("cash_in"),
        money_sum("balance").alias("balance"),
        value_count(stu, "package_fee").alias("_packages"),
    )
    return agg.select(
        YEAR, "students", "package_value", "cash_in", "balance",
        mean_of("package_value", "_packages").alias("avg_package"),
    ).orderBy(YEAR)
