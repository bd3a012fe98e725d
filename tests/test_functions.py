"""Scalar cleaning and formatting cases, including nulls, junk and rounding ties."""

from __future__ import annotations

import datetime

import pytest
from pyspark.sql import functions as F

from branchlens.functions import (
    branch_name,
    clean_code,
    count_label,
    fee_category,
    format_rupiah,
    grade_name,
    guarded_percent,
    parse_timestamp,
    payment_status,
    percent_label,
    table_percent,
)
from branchlens.functions.codes import excel_serial_timestamp


def values(spark, expr, data, schema="x string"):
    df = spark.createDataFrame([(v,) for v in data], schema)
    return [r[0] for r in df.select(expr(F.col("x")).alias("y")).collect()]


def test_clean_code_text_and_numbers(spark):
    assert values(spark, clean_code, [" 2024/2025 ", "168.0", "  ", None]) == ["2024/2025", "168.0", "", None]
    assert values(spark, lambda c: clean_code(c, numeric=True), [2425.0, 168.9, -3.7, None], "x double") == [
        "2425", "168", "-3", None
    ]


def test_branch_name(spark):
    got = values(spark, branch_name, ["\t192 ", "219", "305", "168.0", "", None, "168　", "\xa0219"])
    assert got == ["NF Condet", "NF Tebet", "305", "168.0", "", None, "NF Halim", "NF Tebet"]
    assert values(spark, lambda c: branch_name(c, numeric=True), [168.0], "x double") == ["NF Halim"]


def test_grade_name(spark):
    got = values(spark, grade_name, [" f ", "N", "o", "alumni", "Z", None, "　k"])
    assert got == ["4 SD", "12 SMA", "RONIN", "ALUMNI", "Z", None, "9 SMP"]


@pytest.mark.parametrize("fee, label", [
    (" 5e4 ", "Siswa Lama (Rp50k)"),
    ("50000.0", "Siswa Lama (Rp50k)"),
    ("300000", "Siswa Baru (Rp300k)"),
    ("200000", "Siswa NFIC (Rp200k)"),
    ("0", "Lainnya / Gratis (Rp0)"),
    ("-0", "Lainnya / Gratis (Rp0)"),
    ("75000.9", "Lainnya (Rp75,000)"),
    ("0.5", "Lainnya (Rp0)"),
    ("-1500", "Lainnya (Rp-1,500)"),
    ("50.000", "Lainnya (Rp50)"),
    ("1234567", "Lainnya (Rp1,234,567)"),
    ("50,000", "Lainnya"),
    ("Rp 300.000", "Lainnya"),
    ("gratis", "Lainnya"),
    ("-", "Lainnya"),
    ("", "Lainnya"),
    ("NaN", "Lainnya"),
    ("Infinity", "Lainnya"),
    ("1e400", "Lainnya"),
    ("50000d", "Lainnya"),
    (None, "Lainnya"),
])
def test_fee_category(spark, fee, label):
    assert values(spark, fee_category, [fee]) == [label]


def test_payment_status(spark):
    got = values(spark, payment_status, [0.0, 1.0, -1.0, None, float("nan")], "x double")
    assert got == ["Lunas", "Lunas", "Angsuran", "Angsuran", "Angsuran"]


def test_parse_timestamp(spark):
    assert values(spark, parse_timestamp, ["2024-07-01 10:30:00", "2024-07-01", None]) == [
        datetime.datetime(2024, 7, 1, 10, 30), datetime.datetime(2024, 7, 1), None
    ]
    assert values(spark, lambda c: parse_timestamp(c, "dd/MM/yyyy"), ["03/04/2024"]) == [datetime.datetime(2024, 4, 3)]
    assert values(spark, lambda c: parse_timestamp(c, lenient=True), ["soon"]) == [None]
    with pytest.raises(Exception):
        values(spark, parse_timestamp, ["soon"])


def test_excel_serial(spark):
    got = values(spark, excel_serial_timestamp, ["44378", "44378.5"])
    assert got == [datetime.datetime(2021, 7, 1), datetime.datetime(2021, 7, 1, 12)]


def test_format_rupiah_ties_to_even(spark):
    got = values(spark, format_rupiah, [1234567.5, 2.5, 3.5, -1500.0, None], "x double")
    assert got == ["Rp 1.234.568", "Rp 2", "Rp 4", "Rp -1.500", None]


def test_percentages(spark):
    df = spark.createDataFrame([(1, 3), (1, 16), (1, 2000), (17, 2000), (5, 0), (12, 1)], "p long, n long")
    rows = df.select(table_percent("p", "n").alias("t"), guarded_percent("p", "n").alias("g")).collect()
    assert [r.t for r in rows] == [33.3, 6.2, 0.0, 0.8, None, 1200.0]
    assert [r.g for r in rows] == [33.3, 6.2, 0.1, 0.9, 0.0, 1200.0]


def test_labels(spark):
    df = spark.createDataFrame([(50.0, 2, 1234)], "pct double, n long, big long")
    row = df.select(
        percent_label("pct").alias("a"), percent_label(F.lit(33.3), "n").alias("b"),
        count_label("big", "Transaksi", grouped=True).alias("c"), count_label("big", "Siswa").alias("d"),
    ).first()
    assert tuple(row) == ("50.0%", "2 (33.3%)", "1,234 Transaksi", "1234 Siswa")
