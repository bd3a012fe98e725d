"""Metric cards: the headline figures of each tab as display text.

Each function takes the one-row KPI frame of its tab and returns one row per
card, ``(card, value)``, in the order the tab shows them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.functions.formatting import count_label, format_rupiah, one_decimal_text


def _cards(kpis: DataFrame, cards: list[tuple[str, Column]]) -> DataFrame:
    entries = [F.struct(F.lit(name).alias("card"), value.cast("string").alias("value")) for name, value in cards]
    return kpis.select(F.inline(F.array(*entries)))


def transaction_cards(kpis: DataFrame, year: str | None = None) -> DataFrame:
    """Count, revenue, mean amount and the selected year."""
    return _cards(kpis, [
        ("Total Transaksi", count_label("transactions", "Transaksi", grouped=True)),
        ("Total Pendapatan", format_rupiah("revenue")),
        ("Rata-rata Transaksi", format_rupiah("avg_amount")),
        ("TA Terpilih", F.lit(year if year is not None else "Semua Tahun Ajaran")),
    ])


def student_cards(kpis: DataFrame) -> DataFrame:
    """Students, package value, cash in and outstanding balance."""
    return _cards(kpis, [
        ("Total Siswa", count_label("students", "Siswa")),
        ("Nilai Paket", format_rupiah("package_value")),
        ("Total Bayar (Cash In)", format_rupiah("cash_in")),
        ("Sisa Tagihan", format_rupiah("outstanding")),
    ])


def discount_cards(kpis: DataFrame) -> DataFrame:
    """Recipients, total discount, mean discount and discount types."""
    return _cards(kpis, [
        ("Penerima Diskon", count_label("recipients", "Siswa")),
        ("Total Nominal Diskon", format_rupiah("total_discount")),
        ("Rata-rata Diskon", format_rupiah("avg_discount")),
        ("Jenis Diskon", count_label("discount_types", "Kategori")),
    ])


def payment_status_cards(kpis: DataFrame) -> DataFrame:
    """Filtered students, paid in full, on instalments and home villages."""
    def share(pct: str) -> Column:
        return F.when(F.col("students") > 0, one_decimal_text(pct)).otherwise(F.lit("0"))

    return _cards(kpis, [
        ("Total Siswa Terfilter", count_label("students", "Siswa")),
        ("Siswa Lunas", F.concat(F.col("paid").cast("string"), F.lit(" Siswa ("), share("pct_paid"), F.lit("%)"))),
        ("Siswa Angsuran", F.concat(F.col("instalment").cast("string"), F.lit(" Siswa ("), share("pct_instalment"), F.lit("%)"))),
        ("Jumlah Domisili", count_label("villages", "Kelurahan")),
    ])


def executive_cards(kpis: DataFrame) -> DataFrame:
    """Package target, cash realised and collection ratio."""
    return _cards(kpis, [
        ("Target Paket Bimbingan", format_rupiah("package_value")),
        ("Realisasi Cash In", format_rupiah("cash_in")),
        ("Rasio Pelunasan", F.concat(one_decimal_text("collection_pct"), F.lit("%"))),
    ])
