"""Workbook decoding, routing, conforming and the restartable ingest.

The workbooks are generated here; their rows are made up for the test.
"""

from __future__ import annotations

import datetime
import io
import zipfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchlens.schema import WORKBOOK_FILES
from branchlens.sources import ingest
from tests.workbooks import make_workbook

TRX_HEADER = {"A": "Lb", "B": "Idtahun", "C": "Biaya F", "D": "Jumlah", "E": "Tanggal", "F": "Type Bayar", "G": "Catatan"}


def listing(spark, files):
    rows = [(p, datetime.datetime(2024, 1, 1), len(b), b) for p, b in files.items()]
    return spark.createDataFrame(rows, WORKBOOK_FILES)


@pytest.fixture
def exports(spark):
    trx_a = make_workbook([{
        1: TRX_HEADER,
        2: {"A": 168.9, "B": 2425.0, "C": "50000", "D": 1500000, "E": 44378, "F": "Transfer", "G": "x"},
        3: {"A": " 192 ", "B": "2425", "D": "2500.50", "E": "2024-07-01 10:30:00", "F": "Cash"},
    }])
    # reordered columns, one header missing (Biaya F)
    trx_b = make_workbook([{
        1: {"A": "Type Bayar", "B": "Jumlah", "C": "Lb", "D": "Idtahun", "E": "Tanggal"},
        2: {"A": "Debit", "B": "abc", "C": "219", "D": "2526", "E": "soon"},
    }])
    students = make_workbook([{
        1: {"A": "No", "B": "lb", "C": "TA", "D": "Tagihan", "E": "Lb", "F": "Jumlah"},
        2: {"A": 1, "B": 168, "C": 2425, "D": -1500, "E": 168, "F": 10},
    }])
    files = {
        "/x/exports/TRX_2324.xlsx": trx_a,
        "/x/exports/transaksi_2425.xlsx": trx_b,
        "/x/exports/laporan_siswa.xlsx": students,
        "/x/exports/notes.xlsx": trx_a,
        "/x/exports/siswa.csv": students,
        "/x/exports/old/siswa.xlsx": students,
        "/x/exports/siswa_broken.xlsx": b"\x00\x01broken",
        "/x/exports/_siswa_tmp.xlsx": students,
    }
    return listing(spark, files)


def test_ingest_conforms_and_logs(spark, exports, scratch_dir):
    log = {(r.path.rsplit("/", 1)[1], r.dataset): (r.status, r.rows, list(r.missing))
           for r in ingest.run_ingest(spark, exports, scratch_dir, "/x/exports").collect()}
    assert log[("TRX_2324.xlsx", "transactions")] == ("loaded", 2, [])
    assert log[("transaksi_2425.xlsx", "transactions")] == ("loaded", 1, ["form_fee"])
    assert log[("siswa_broken.xlsx", "students")] == ("rejected", 0, [])
    assert log[("laporan_siswa.xlsx", "transactions")] == ("loaded", 1, ["form_fee", "paid_at", "payment_method", "year_code"])
    trx = {(r.path.rsplit("/", 1)[1], r.row_no): r for r in ingest.committed_table(spark, scratch_dir, "transactions").collect()}
    first = trx[("TRX_2324.xlsx", 2)]
    assert (first.branch_code, first.year_code, first.form_fee, first.amount) == ("168", "2425", "50000", Decimal("1500000.00"))
    assert first.paid_at == datetime.datetime(2021, 7, 1)
    second = trx[("TRX_2324.xlsx", 3)]
    assert (second.branch_code, second.amount, second.paid_at) == (" 192 ", Decimal("2500.50"), datetime.datetime(2024, 7, 1, 10, 30))
    other = trx[("transaksi_2425.xlsx", 2)]
    assert (other.amount, other.paid_at, other.form_fee) == (None, None, None)
    both = trx[("laporan_siswa.xlsx", 2)]
    assert (both.branch_code, both.amount) == ("168", Decimal("10.00"))
    stu = ingest.committed_table(spark, scratch_dir, "students").collect()
    assert sorted((r.path.rsplit("/", 1)[1], r.student_no, r.balance) for r in stu) == [
        ("_siswa_tmp.xlsx", "1", Decimal("-1500.00")), ("laporan_siswa.xlsx", "1", Decimal("-1500.00"))
    ]


def test_rerun_and_interrupted_run_load_each_file_once(spark, exports, scratch_dir):
    first = ingest.run_ingest(spark, exports, scratch_dir, "/x/exports").count()
    assert first == 6
    assert ingest.run_ingest(spark, exports, scratch_dir, "/x/exports").count() == 0
    before = sorted(tuple(r) for r in ingest.committed_table(spark, scratch_dir, "transactions").collect())

    # an interrupted run: its table rows were written but its record was not
    import os
    orphan = os.path.join(scratch_dir, "tables", "transactions", "run_id=rcrashed")
    spark.createDataFrame([("/x/exports/TRX_2324.xlsx", 99)], "path string, row_no bigint").write.parquet(orphan)
    after = sorted(tuple(r) for r in ingest.committed_table(spark, scratch_dir, "transactions").collect())
    assert after == before and len(before) == 4


def test_unreadable_explicit_file_fails(spark, exports, scratch_dir):
    with pytest.raises(ValueError):
        ingest.run_ingest(spark, exports, scratch_dir, "/x/exports", explicit={"students": ["/x/exports/siswa_broken.xlsx"]})
    assert ingest.load_record(spark, scratch_dir) is None


def test_empty_folder_gives_empty_tables(spark, scratch_dir):
    empty = spark.createDataFrame([], WORKBOOK_FILES)
    assert ingest.run_ingest(spark, empty, scratch_dir, "/x/exports").count() == 0
    assert ingest.committed_table(spark, scratch_dir, "students").count() == 0


def test_damaged_workbooks_are_rejected_not_raised(spark, scratch_dir):
    good = make_workbook([{1: {"A": "No", "B": "lb"}, 2: {"A": 1, "B": "168"}}])
    damaged = {f"/x/exports/siswa_{i}.xlsx": good[:i] + bytes([good[i] ^ 0xFF]) + good[i + 1 :] for i in range(0, len(good), 5)}
    log = ingest.run_ingest(spark, listing(spark, damaged), scratch_dir, "/x/exports").collect()
    assert len(log) == len(damaged) and {r.status for r in log} == {"loaded", "rejected"}


def test_a_finished_run_is_not_done_again(spark, exports, scratch_dir):
    first = ingest.run_ingest(spark, exports, scratch_dir, "/x/exports", run_id="b1").collect()
    rows = ingest.committed_table(spark, scratch_dir, "transactions").count()
    assert sorted(map(str, ingest.run_ingest(spark, exports, scratch_dir, "/x/exports", run_id="b1").collect())) == sorted(map(str, first))
    assert ingest.committed_table(spark, scratch_dir, "transactions").count() == rows > 0


def test_missing_explicit_file_fails(spark, exports, scratch_dir):
    with pytest.raises(ValueError, match="no such workbook"):
        ingest.run_ingest(spark, exports, scratch_dir, "/x/exports", explicit={"students": ["/x/exports/none.xlsx"]})
