"""Conforming frames that carry export headers, from any Spark source."""

from __future__ import annotations

import datetime
from decimal import Decimal

from branchlens.operators.display import with_display_names


def test_display_names(spark):
    df = spark.createDataFrame([("A", "NF Halim", 3)], "school string, branch string, students long")
    assert with_display_names(df, "students_by_school_branch").columns == ["Asal Sekolah", "Lokasi Belajar", "Jumlah Siswa"]
    assert with_display_names(df, "unknown").columns == df.columns
