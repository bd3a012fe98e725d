"""Cleaning of the three export tables.

Each function keeps every input row and column and adds the derived columns
whose inputs exist: ``branch``, ``academic_year``, ``category`` and, for
students, ``grade`` and ``payment_status``. School and area names are never
cleaned.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens import defaults
from branchlens.functions.codes import (
    fee_category_of,
    fee_number,
    lookup,
    payment_status,
    strip_space,
)

_BRANCH_KEY = "_branch_key"
_FEE = "_fee"
_GRADE_KEY = "_grade_key"


def _add(df: DataFrame, keys: dict[str, tuple[str, Column]], derived: dict[str, tuple[str, Column]]) -> DataFrame:
    """Add ``derived`` columns whose source column exists.

    Cleaned keys are computed in a projection of their own first, so each is
    evaluated once per row however many times the lookups refer to it.
    """
    present = {name: expr for name, (source, expr) in keys.items() if source in df.columns}
    out = df.withColumns(present) if present else df
    cols = {name: expr for name, (source, expr) in derived.items() if source in df.columns}
    out = out.withColumns(cols) if cols else out
    return out.drop(*present)


def _branch(branches: Mapping[str, str]) -> Column:
    return lookup(F.col(_BRANCH_KEY), branches)


def prepare_transactions(
    trx: DataFrame,
    branches: Mapping[str, str] = defaults.BRANCH_NAMES,
    tiers: Mapping[int, str] = defaults.FEE_CATEGORIES,
) -> DataFrame:
    """Payments plus branch name, academic year and fee category."""
    return _add(trx, {
        _BRANCH_KEY: ("branch_code", strip_space("branch_code")),
        _FEE: ("form_fee", fee_number("form_fee")),
    }, {
        "branch": ("branch_code", _branch(branches)),
        "academic_year": ("year_code", strip_space("year_code")),
        "category": ("form_fee", fee_category_of(F.col(_FEE), tiers)),
    })


def prepare_students(
    stu: DataFrame,
    branches: Mapping[str, str] = defaults.BRANCH_NAMES,
    tiers: Mapping[int, str] = defaults.FEE_CATEGORIES,
    grades: Mapping[str, str] = defaults.GRADE_LABELS,
) -> DataFrame:
    """Student rows plus branch, academic year, category, grade and payment status."""
    return _add(stu, {
        _BRANCH_KEY: ("branch_code", strip_space("branch_code")),
        _FEE: ("form_fee", fee_number("form_fee")),
        _GRADE_KEY: ("grade_code", F.upper(strip_space("grade_code"))),
    }, {
        "branch": ("branch_code", _branch(branches)),
        "academic_year": ("year_code", strip_space("year_code")),
        "category": ("form_fee", fee_category_of(F.col(_FEE), tiers)),
        "grade": ("grade_code", lookup(F.col(_GRADE_KEY), grades)),
        "payment_status": ("balance", payment_status("balance")),
    })


def prepare_discounts(
    dis: DataFrame, branches: Mapping[str, str] = defaults.BRANCH_NAMES
) -> DataFrame:
    """Discount grants plus branch name."""
    return _add(
        dis,
        {_BRANCH_KEY: ("branch_code", strip_space("branch_code"))},
        {"branch": ("branch_code", _branch(branches))},
    )
