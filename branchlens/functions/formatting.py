"""Display formats of the dashboard: money, percentages and counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def grouped_whole(x: Column | str, sep: str = ",") -> Column:
    """A number rounded half to even to a whole number, with ``sep`` thousands."""
    text = F.format_number(_col(x).cast("double"), 0)
    return text if sep == "," else F.translate(text, ",", sep)


def format_rupiah(x: Column | str, sep: str = ".") -> Column:
    """Money as ``Rp 1.234.568``: whole rupiah, half to even, ``sep`` thousands."""
    return F.concat(F.lit("Rp "), grouped_whole(x, sep))


def one_decimal_text(x: Column | str) -> Column:
    """A number with exactly one decimal, rounded half to even on its exact
    binary value, without thousands separators ('95.3', '1200.0')."""
    return F.regexp_replace(F.format_number(_col(x).cast("double"), 1), ",", "")


def table_percent(part: Column | str, total: Column | str) -> Column:
    """Share in per cent to one decimal as tables show it: ``part / total * 100``
    scaled by 10, rounded to a whole number with ties to even, divided by 10.
    Null when the total is zero."""
    ratio = F.try_divide(_col(part).cast("double"), _col(total).cast("double"))
    return F.rint(ratio * F.lit(100.0) * F.lit(10.0)) / F.lit(10.0)


def guarded_percent(part: Column | str, total: Column | str) -> Column:
    """Headline share in per cent: 0 unless the total is positive, otherwise
    rounded to one decimal from its exact binary value (1 of 2000 gives 0.1)."""
    total = _col(total).cast("double")
    ratio = F.try_divide(_col(part).cast("double"), total) * F.lit(100.0)
    return F.when(total > 0, one_decimal_text(ratio).cast("double")).otherwise(F.lit(0.0))


def percent_label(pct: Column | str, count: Column | str | None = None) -> Column:
    """``33.3%``, or ``2 (33.3%)`` with a count; always one decimal."""
    text = F.concat(one_decimal_text(pct), F.lit("%"))
    if count is None:
        return text
    return F.concat(_col(count).cast("string"), F.lit(" ("), text, F.lit(")"))


def count_label(n: Column | str, unit: str, grouped: bool = False) -> Column:
    """``1,234 Transaksi`` when grouped, else ``1234 Siswa``."""
    n = _col(n)
    digits = F.format_number(n, 0) if grouped else n.cast("string")
    return F.concat(digits, F.lit(" " + unit))
