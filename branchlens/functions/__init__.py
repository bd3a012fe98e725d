"""Column expressions used by every report: code cleaning and display formats."""

from branchlens.functions.codes import (
    branch_name,
    clean_code,
    fee_category,
    grade_name,
    parse_timestamp,
    payment_status,
    strip_space,
)
from branchlens.functions.formatting import (
    count_label,
    format_rupiah,
    guarded_percent,
    one_decimal_text,
    percent_label,
    table_percent,
)

__all__ = [
    "branch_name",
    "clean_code",
    "count_label",
    "fee_category",
    "format_rupiah",
    "grade_name",
    "guarded_percent",
    "one_decimal_text",
    "parse_timestamp",
    "payment_status",
    "percent_label",
    "strip_space",
    "table_percent",
]
