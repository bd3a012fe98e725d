"""The stored current student table, receivables over time, answers kept with their requests, tables for readers.

Rows and replies are made up for the test.
"""

from __future__ import annotations

import csv
import datetime
import json
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from branchlens.operators import collection
from branchlens.operators.prepare import prepare_students
from branchlens.plans import reports
from branchlens.schema import ENROLLMENTS
from branchlens.sources import versions
from tests.conftest import data_dir
from tests.test_plans import plan


def exported(day, reg_no, paid, balance, file="a.xlsx", row=2, code="168"):
    when = datetime.datetime.fromisoformat(day)
    return (reg_no, file, row, when, "1", code, "2425", "50000", "F", "SDN 1", "Tebet", "Menteng", *map(Decimal, (1000, paid, balance)))


def test_history_follows_each_registration(spark):
    rows = [
        exported("2024-08-03", "A", 100, -900), exported("2024-08-20", "A", 200, -800), exported("2024-10-01", "A", 1000, 0),
        exported("2024-09-05", "B", 0, -1000), exported("2024-10-02", "B", 0, -1000, code="192"),  # moves to another branch
        exported("2024-09-05", "B", 0, -1000),
    ]
    history = collection.receivables_history(prepare_students(spark.createDataFrame(rows, ENROLLMENTS)))
    found = {(str(r.month), r.branch): (r.students, r.cash_in, r.outstanding, r.collection_pct) for r in history.collect()}
    assert found == {
        ("2024-08-01", "NF Halim"): (1, 200, 800, 20), ("2024-09-01", "NF Halim"): (2, 200, 1800, 10),
        ("2024-10-01", "NF Halim"): (1, 1000, 0, 100), ("2024-10-01", "NF Condet"): (1, 0, 1000, 0),
    }


def test_reconciliation_joins_sums_only(spark):
    text = plan(reports.payment_reconciliation(spark, data_dir("sf0.01")))
    tree = text[: text.index("\n\n\n")].splitlines()
    join = next(i for i, line in enumerate(tree) if "Join" in line)
    below = [line for line in tree[join:] if "Scan" in line or "Aggregate" in line]
    assert "Aggregate" in below[0]


def test_answers_survive_restarts_and_failures(spark, scratch_dir, tmp_path):
    odd = data_dir("odd")
    for name in ("enrollments", "analyst_questions"):
        os.symlink(os.path.join(odd, f"{name}.parquet"), tmp_path / f"{name}.parquet")
    good = json.dumps({"candidates": [{"content": {"parts": [{"text": "made-up report"}]}}]})

    def answers(*replies):
        rows = [(i, datetime.datetime(2025, 1, day), None, code, status, body) for i, day, code, status, body in replies]
        schema = "reply_id long, requested_at timestamp_ntz, question_id long, branch_code string, status int, body string"
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(str(tmp_path / "request_replies.parquet"))
        rows = reports.assistant_answers(spark, str(tmp_path), store=scratch_dir).where("question_id IS NULL").collect()
        outbox = spark.read.parquet(versions.current_folders(spark, scratch_dir)["outbox"]).where("question_id IS NULL")
        assert {r.branch for r in rows if r.answer is None} == {r.branch for r in outbox.collect() if "Rp" in r.prompt}
        return {r.branch: tuple(r)[2:] for r in rows}

    first = answers((1, 1, " 168 ", 200, good), (2, 1, None, 500, "{}"))
    assert first["NF Halim"] == (1, "made-up report", None) and first[None] == (1, None, "HTTP 500: {}")
    assert first["NF Condet"] == (0, None, None)
    later = answers((3, 2, "168", 429, "busy"), (4, 2, None, None, None))
    assert later["NF Halim"] == (2, "made-up report", None) and later[None] == (2, None, "no response")
    assert answers((3, 2, "168", 429, "busy")) == later


def test_tables_for_readers(spark, scratch_dir):
    rows = reports.display_tables(spark, data_dir("sf0.001"), year="2425", branch="NF Halim", output=scratch_dir)
    shown = [json.loads(r.row) for r in rows.where(F.col("report") == "payment_status_by_village").collect()]
    figures = reports.payment_status_by_village(spark, data_dir("sf0.001"), year="2425", branch="NF Halim").collect()
    row = lambda r: (r.district, r.village, r.paid, r.students, f"{r.pct_paid:.1f}%", f"{r.pct_instalment:.1f}%")
    headings = ("Kecamatan", "Kelurahan Domisili", "Jumlah Lunas", "Total Siswa", "% Lunas", "% Angsuran")
    assert sorted(tuple(r[h] for h in headings) for r in shown) == sorted(map(row, figures))
    files = [f for f in os.listdir(os.path.join(scratch_dir, "year_recap")) if f.endswith(".csv")]
    with open(os.path.join(scratch_dir, "year_recap", files[0]), encoding="utf-8") as file:
        assert next(csv.reader(file))[0] == "Tahun Ajaran (TA)"
