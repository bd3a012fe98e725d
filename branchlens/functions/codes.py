"""Cleaning of the codes typed into the exports.

Every function takes and returns a ``Column`` and is built from native Spark
expressions, so it runs inside whole-stage code generation.
"""

from __future__ import annotations

import sys
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from branchlens import defaults

# Characters treated as white space at the ends of a code: every character
# that Python's ``str.isspace`` accepts (ASCII blanks, U+001C to U+001F,
# no-break, ideographic and the other Unicode spaces).
WHITESPACE = "".join(chr(c) for c in range(sys.maxunicode + 1) if chr(c).isspace())

# A finite decimal number as typed: optional sign, digits with an optional
# point, optional exponent ("5e4", "50000.0", ".5", "-1500").
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Timestamp text accepted without an explicit format.
ISO_TIMESTAMP_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$"

_LONG_LIMIT = 9.2e18


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_space(c: Column | str) -> Column:
    """Remove Unicode white space at both ends; null stays null."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def truncated_integer_text(x: Column) -> Column:
    """Integer text of a number truncated toward zero (168.9 gives '168')."""
    x = x.cast("double")
    return F.when(
        F.abs(x) < _LONG_LIMIT, x.cast("long").cast("string")
    ).otherwise(F.format_number(x, 0))


def clean_code(c: Column | str, numeric: bool = False) -> Column:
    """Code text of a cell: numbers are truncated and printed, text is stripped."""
    c = _col(c)
    if numeric:
        return F.when(c.isNotNull(), truncated_integer_text(c))
    return strip_space(c.cast("string"))


def lookup(key: Column, mapping: Mapping[str, str], default: Column | None = None) -> Column:
    """Replace ``key`` by its value in ``mapping``; unknown keys give ``default``."""
    expr = None
    for k, v in mapping.items():
        expr = F.when(key == F.lit(k), F.lit(v)) if expr is None else expr.when(key == F.lit(k), F.lit(v))
    fallback = key if default is None else default
    return fallback if expr is None else expr.otherwise(fallback)


def branch_name(
    c: Column | str, mapping: Mapping[str, str] = defaults.BRANCH_NAMES, numeric: bool = False
) -> Column:
    """Branch name of a branch code; unknown codes pass through cleaned."""
    return lookup(clean_code(c, numeric), mapping)


def grade_name(c: Column | str, mapping: Mapping[str, str] = defaults.GRADE_LABELS) -> Column:
    """Grade label of a grade letter, matched stripped and upper-cased."""
    key = F.upper(strip_space(_col(c).cast("string")))
    return lookup(key, mapping)


def fee_number(c: Column | str) -> Column:
    """The fee as a double when its stripped text is a finite decimal number."""
    s = strip_space(_col(c).cast("string"))
    x = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def fee_category(
    c: Column | str, tiers: Mapping[int, str] = defaults.FEE_CATEGORIES
) -> Column:
    """Student category named by the registration-form fee.

    A known tier gives its label; any other number gives ``Lainnya (Rp<n>)``
    with the amount truncated and comma-grouped; anything else ``Lainnya``.
    """
    return fee_category_of(fee_number(c), tiers)


def fee_category_of(x: Column, tiers: Mapping[int, str] = defaults.FEE_CATEGORIES) -> Column:
    """``fee_category`` of a fee already parsed by ``fee_number``."""
    whole = F.when(F.abs(x) < _LONG_LIMIT, F.format_number(x.cast("long"), 0)).otherwise(
        F.format_number(x, 0)
    )
    expr = F.when(x.isNull(), F.lit(defaults.UNKNOWN_FEE))
    for amount, label in tiers.items():
        expr = expr.when(x == F.lit(float(amount)), F.lit(label))
    return expr.otherwise(F.concat(F.lit(defaults.OTHER_FEE_PREFIX), whole, F.lit(")")))


def payment_status(balance: Column | str) -> Column:
    """``Lunas`` when the balance is at least zero, else ``Angsuran`` (null included)."""
    b = _col(balance)
    paid = (b >= 0) & ~F.isnan(b.cast("double"))
    return F.when(paid, F.lit(defaults.PAID)).otherwise(F.lit(defaults.INSTALMENT))


def parse_timestamp(c: Column | str, fmt: str | None = None, lenient: bool = False) -> Column:
    """Parse payment-time text to ``timestamp_ntz``.

    Without ``fmt`` the text must be ``yyyy-MM-dd`` or ``yyyy-MM-dd HH:mm:ss``.
    Unparseable text raises an error, or gives null when ``lenient``.
    """
    s = _col(c).cast("string")
    if fmt is None:
        parsed = F.when(s.rlike(ISO_TIMESTAMP_PATTERN), s.try_cast("timestamp_ntz"))
    else:
        parsed = F.try_to_timestamp(s, F.lit(fmt)).cast("timestamp_ntz")
    if lenient:
        return parsed
    return F.when(s.isNull() | parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("cannot parse timestamp: "), s))
    ).cast("timestamp_ntz")


def excel_serial_timestamp(serial: Column | str) -> Column:
    """Timestamp of a day serial of the 1900 date system (44378 is 2021-07-01)."""
    x = _col(serial).cast("double")
    micros = F.round(x * F.lit(86400.0 * 1_000_000)).cast("long")
    base = F.lit("1899-12-30 00:00:00").cast("timestamp_ntz")
    return F.timestamp_add("MICROSECOND", micros, base)
