"""Hand-written students with the edge cases the reports must get right:
credits offsetting debts, null years, null balances, namesake villages and
ties in the top-k cut. The rows are made up for the test."""

from __future__ import annotations

import pytest

from branchlens.operators import executive, receivables, schools, yearly
from branchlens.operators.prepare import prepare_students
from branchlens.schema import ENROLLMENTS

ROWS = [
    # student_no, branch_code, year_code, form_fee, grade_code, school, district, village, package, paid, balance
    ("1", "168", "2324", "50000", "F", "A", "East", "Hill", 1000, 1000, 0),
    ("2", "168", "2324", "300000", "f", "A", "East", "Hill", 2000, 1500, -500),
    ("3", "168", "2324", "300000", "N", "B", "East", "Lake", 3000, 3200, 200),
    (None, "192", "2324", "200000", None, "B", "West", "Hill", None, 0, None),
    ("5", "192", "2425", "0", "O", "C", "West", "Hill", 4000, 3000, -1000),
    ("6", "305", "2425", "75000", "z", "D", "West", "Port", 1000, 1000, 0),
    ("7", "219", "2425", "gratis", "N", None, None, None, 1000, 700, -300),
    ("8", "168", None, "50000", "N", "A", "East", "Lake", 4000, 4000, 0),
]


@pytest.fixture(scope="module")
def students(spark):
    import datetime
    from decimal import Decimal

    def money(v):
        return None if v is None else Decimal(v)

    rows = [
        (f"R{i}", "golden.xlsx", i + 2, datetime.datetime(2024, 1, 1), no, lb, ta, fee, grade, school, kec, kel,
         money(pkg), money(paid), money(bal))
        for i, (no, lb, ta, fee, grade, school, kec, kel, pkg, paid, bal) in enumerate(ROWS)
    ]
    return prepare_students(spark.createDataFrame(rows, ENROLLMENTS))


def test_executive_kpis(students):
    assert tuple(executive.executive_kpis(students).first()) == (8, 16000.0, 14400.0, 1600.0, 90.0)


def test_enrollment_by_year_drops_null_year(students):
    assert [tuple(r) for r in yearly.enrollment_by_year(students).collect()] == [("2324", 4), ("2425", 3)]


def test_year_recap(students):
    assert [tuple(r) for r in yearly.year_recap(students).collect()] == [
        ("2324", 3, 6000.0, 5700.0, -300.0, 2000.0),
        ("2425", 3, 6000.0, 4700.0, -1300.0, 2000.0),
    ]


def test_payment_status_kpis(students):
    assert tuple(receivables.payment_status_kpis(students).first()) == (8, 4, 4, 50.0, 50.0, 3)


def test_payment_status_by_district(students):
    got = sorted(tuple(r) for r in receivables.payment_status_by_district(students).collect())
    assert got == [
        ("2324", "NF Condet", "West", 0, 1, 1, 0.0, 100.0),
        ("2324", "NF Halim", "East", 2, 1, 3, 66.7, 33.3),
        ("2425", "305", "West", 1, 0, 1, 100.0, 0.0),
        ("2425", "NF Condet", "West", 0, 1, 1, 0.0, 100.0),
    ]


def test_grade_share_by_village_merges_namesakes(students):
    got = sorted(tuple(r)[:4] for r in schools.grade_share_by_village(students).collect())
    assert got == [
        ("Hill", "4 SD", 2, 66.7), ("Hill", "RONIN", 1, 33.3),
        ("Lake", "12 SMA", 2, 100.0), ("Port", "Z", 1, 100.0),
    ]


def test_top_schools_breaks_ties_by_name(students):
    assert [tuple(r) for r in schools.top_schools(students, 3).collect()] == [("A", 3, 1), ("B", 2, 2), ("C", 1, 3)]


def test_segment_rows_equal_filtered_kpis(students):
    from pyspark.sql import functions as F

    from branchlens.selection import Selection

    segments = executive.segment_kpis(students).collect()
    assert len({(r.academic_year, r.branch, r.district, r.village) for r in segments}) == len(segments)
    for r in segments:
        sel = Selection(r.academic_year, r.branch, r.district, r.village)
        expected = executive.executive_kpis(sel.students(students)).first()
        assert tuple(r)[5:] == tuple(expected)
        gid = sum(w for w, v in zip((8, 4, 2, 1), tuple(r)[:4]) if v is None)
        assert r.grouping_id == gid
    assert students.where(F.col("academic_year").isNull()).count() == 1
