"""Display headings of the report tables, as the dashboard labels them."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Column headings per report: canonical name -> heading shown on screen.
DISPLAY_NAMES: dict[str, dict[str, str]] = {
    "transactions_by_category": {"category": "Status Siswa", "transactions": "Jumlah Transaksi"},
    "students_by_category": {"category": "Status Siswa", "students": "Jumlah"},
    "students_by_grade": {"grade": "Jenjang", "students": "Jumlah"},
    "top_schools": {"school": "Asal Sekolah", "students": "Jumlah Siswa"},
    "students_by_school_branch": {"school": "Asal Sekolah", "branch": "Lokasi Belajar", "students": "Jumlah Siswa"},
    "discounts_by_type": {"discount_name": "Nama Diskon", "recipients": "Jumlah Siswa"},
    "discounts_by_branch": {"branch": "Lokasi Belajar", "total_discount": "Besar Diskon"},
    "enrollment_by_year": {"academic_year": "Tahun Ajaran", "students": "Jumlah Siswa"},
    "year_recap": {
        "academic_year": "Tahun Ajaran (TA)",
        "students": "Jumlah Siswa",
        "package_value": "Total Nilai Paket",
        "cash_in": "Total Cash In",
        "balance": "Sisa Tagihan",
        "avg_package": "Rata-rata Nilai Paket/Siswa",
    },
    "payment_status_by_district": {
        "academic_year": "Tahun Ajaran (TA)",
        "branch": "Lokasi Belajar",
        "district": "Kecamatan Domisili",
        "paid": "Jumlah Lunas",
        "instalment": "Jumlah Angsuran",
        "students": "Total Siswa",
        "pct_paid": "% Lunas",
        "pct_instalment": "% Angsuran",
    },
    "payment_status_by_village": {
        "academic_year": "Tahun Ajaran (TA)",
        "branch": "Lokasi Belajar",
        "district": "Kecamatan",
        "village": "Kelurahan Domisili",
        "paid": "Jumlah Lunas",
        "instalment": "Jumlah Angsuran",
        "students": "Total Siswa",
        "pct_paid": "% Lunas",
        "pct_instalment": "% Angsuran",
    },
}


def with_display_names(df: DataFrame, report: str) -> DataFrame:
    """Rename a report's columns to their on-screen headings."""
    names = {k: v for k, v in DISPLAY_NAMES.get(report, {}).items() if k in df.columns}
    return df.withColumnsRenamed(names) if names else df
