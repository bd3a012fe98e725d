"""Choices of the selection boxes: the distinct values a user can pick.

Lists sort as text. Years and branches come from several tables, unioned
before one distinct; districts, villages and discount names are narrowed by
the higher-level choices only (never by year).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.selection import Selection


def _distinct_sorted(frames: list[DataFrame], column: str) -> DataFrame:
    parts = [df.select(column) for df in frames if column in df.columns]
    if not parts:
        raise ValueError(f"no table has column {column!r}")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.where(F.col(column).isNotNull()).distinct().orderBy(column)


def year_options(trx: DataFrame, stu: DataFrame) -> DataFrame:
    """Distinct academic years of prepared payments and students."""
    return _distinct_sorted([trx, stu], "academic_year")


def branch_options(trx: DataFrame, stu: DataFrame, dis: DataFrame) -> DataFrame:
    """Distinct branch names of all three prepared tables."""
    return _distinct_sorted([trx, stu, dis], "branch")


def district_options(stu: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Districts of the selected branch (raw text)."""
    return _distinct_sorted([Selection(branch=selection.branch).students(stu)], "district")


def village_options(stu: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Villages of the selected branch and district (a name shared by
    several districts appears once)."""
    scope = Selection(branch=selection.branch, district=selection.district).students(stu)
    return _distinct_sorted([scope], "village")


def discount_options(dis: DataFrame, selection: Selection = Selection()) -> DataFrame:
    """Discount names of the selected branch."""
    return _distinct_sorted([Selection(branch=selection.branch).discounts(dis)], "discount_name")
