"""Exports to reports in one job: uploads, unreadable files, all or nothing.

The workbooks are generated here; their rows are made up for the test.
"""

from __future__ import annotations

import json
import os

import pytest

from branchlens.plans import exports, reports
from branchlens.schema import UPLOADED_WORKBOOKS, WORKBOOK_FILES
from branchlens.sources import versions
from tests.test_plans import plan
from tests.workbooks import make_workbook

STUDENTS = dict(zip("ABCDEFGHIJK", ["No", "lb", "TA", "Biaya Formulir", "Jenjang", "Asal Sekolah", "Kec Tinggal",
                                    "Kel Tinggal", "Biaya Paket", "Total Bayar", "Tagihan"]))


def students(*rows):
    return make_workbook([{1: STUDENTS} | {i: dict(zip("ABCDEFGHIJK", row)) for i, row in enumerate(rows, 2)}])


def payments(*amounts):
    header = dict(zip("ABCDEF", ["Lb", "Idtahun", "Biaya F", "Jumlah", "Tanggal", "Type Bayar"]))
    return make_workbook([{1: header} | {i: dict(zip("ABCDEF", [168, 2425, 50000, a, "2024-08-01", "Cash"])) for i, a in enumerate(amounts, 2)}])


ANI = (1, 168, 2425, 50000, "F", "SDN 1", "Tebet", "Menteng", 1000, 400, -600)
BUDI = (2, 168, 2425, 300000, "G", "SDN 1", "Tebet", "Manggarai", 2000, 2000, 0)
CICI = (3, "192", "2526", 0, "O", "SMA 8", "Condet", "Batu", 500, 0, -500)


@pytest.fixture
def tables(spark, tmp_path):
    """Writes the two tables of workbooks, given as (name, content) and (name, dataset, content)."""

    def write(listed, uploaded=()):
        listing = [(f"/data/exports/{name}", None, len(data), data) for name, data in listed]
        uploads = [(f"/data/uploads/{name}", dataset, None, len(data), data) for name, dataset, data in uploaded]
        for name, rows, schema in (("workbook_files", listing, WORKBOOK_FILES), ("uploaded_workbooks", uploads, UPLOADED_WORKBOOKS)):
            spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / f"{name}.parquet"))
        return str(tmp_path)

    return write


def report(rows, name):
    return [json.loads(r.row) for r in rows.where(f"report = '{name}'").collect()]


def test_reports_have_the_figures_of_the_workbooks(spark, tables, scratch_dir):
    folder = tables([("siswa_a.xlsx", students(ANI, BUDI)), ("siswa_b.xlsx", students(CICI, ANI)),
                     ("trx.xlsx", payments(100, 250.5)), ("siswa_bad.xlsx", b"no workbook"), ("notes.xlsx", payments(7))])
    rows = exports.dashboard_from_exports(spark, folder, output=scratch_dir)
    status = {(r["academic_year"], r["district"]): (r["paid"], r["instalment"], r["pct_paid"]) for r in report(rows, "payment_status_by_district")}
    assert status == {("2425", "Tebet"): (1, 2, 33.3), ("2526", "Condet"): (0, 1, 0.0)}
    assert {r["academic_year"]: (r["students"], r["balance"]) for r in report(rows, "year_recap")} == {"2425": (3, -1200), "2526": (1, -500)}
    assert report(rows, "revenue_by_payment_method") == [{"payment_method": "Cash", "revenue": 350.5, "pct": 100}]
    stored = versions.current_folders(spark, scratch_dir)
    log = {os.path.basename(r.path): (r.dataset, r.status, r.rows) for r in spark.read.parquet(stored["files"]).collect()}
    assert log == {"siswa_a.xlsx": ("students", "loaded", 2), "siswa_b.xlsx": ("students", "loaded", 2),
                   "trx.xlsx": ("transactions", "loaded", 2), "siswa_bad.xlsx": ("students", "rejected", 0)}
    assert [r.path for r in spark.read.parquet(stored["rejects"]).collect()] == ["/data/exports/siswa_bad.xlsx"]


def test_any_report_runs_on_the_stored_tables_and_reads_one_year(spark, tables, scratch_dir):
    exports.dashboard_from_exports(spark, tables([("siswa.xlsx", students(ANI, BUDI, CICI))]), output=scratch_dir)
    one_year = reports.student_kpis(spark, scratch_dir, year="2526")
    assert [r.students for r in one_year.collect()] == [1]
    assert "PartitionFilters: [isnotnull(academic_year_key" in plan(one_year)
    assert [r.academic_year for r in reports.year_options(spark, scratch_dir).collect()] == ["2425", "2526"]


def test_uploads_replace_the_discovered_files_of_their_dataset(spark, tables):
    listed = [("siswa.xlsx", students(ANI, BUDI)), ("trx.xlsx", payments(100))]
    rows = exports.dashboard_from_exports(spark, tables(listed, [("trx diskon.xlsx", "students", students(CICI))]))
    assert [r["academic_year"] for r in report(rows, "year_recap")] == ["2526"]
    assert len(report(rows, "revenue_by_payment_method")) == 1


def test_a_stopped_run_changes_nothing_for_readers(spark, tables, scratch_dir, monkeypatch):
    exports.dashboard_from_exports(spark, tables([("siswa.xlsx", students(ANI))]), output=scratch_dir)
    seen = versions.current_folders(spark, scratch_dir)
    with pytest.raises(ValueError, match="cannot read workbook"):
        exports.dashboard_from_exports(spark, tables([], [("x.xlsx", "students", b"broken")]), output=scratch_dir)
    folder = tables([("siswa.xlsx", students(ANI, BUDI))])
    for step in ("write_prepared", "refresh"):
        with monkeypatch.context() as stopped:
            stopped.setattr(exports, step, lambda *_: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                exports.dashboard_from_exports(spark, folder, output=scratch_dir)
        assert versions.current_folders(spark, scratch_dir) == seen
        assert reports.student_kpis(spark, scratch_dir).first().students == 1
    exports.dashboard_from_exports(spark, folder, output=scratch_dir)
    assert reports.student_kpis(spark, scratch_dir).first().students == 2
