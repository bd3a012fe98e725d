"""Plan shape: filters reach the Parquet scan, only used columns are read,
no row-at-a-time Python runs in the reports, and top-k is cut per partition."""

from __future__ import annotations

import io
import re
from contextlib import redirect_stdout

from branchlens.plans import reports
from branchlens.plans.prepared import read_prepared, write_prepared, prepared_students
from tests.conftest import data_dir


def plan(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_report_reads_only_needed_columns(spark):
    text = plan(reports.payment_status_by_village(spark, data_dir("sf0.01")))
    scan = [line for line in text.splitlines() if "ReadSchema" in line]
    assert scan and all("note" not in line and "reg_no" not in line for line in scan)
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_year_selection_prunes_prepared_partitions(spark, scratch_dir):
    stu = prepared_students(spark, data_dir("sf0.01"))
    write_prepared(stu, scratch_dir + "/students")
    df = read_prepared(spark, scratch_dir + "/students", stu.columns, year="2425")
    text = plan(df)
    assert "PartitionFilters: [isnotnull(academic_year_key" in text
    assert df.count() == stu.where("academic_year = '2425'").count()


def test_branch_filter_is_pushed_to_prepared_scan(spark, scratch_dir):
    stu = prepared_students(spark, data_dir("sf0.01"))
    write_prepared(stu, scratch_dir + "/students")
    df = read_prepared(spark, scratch_dir + "/students", stu.columns).where("branch = 'NF Halim'")
    assert "PushedFilters: [IsNotNull(branch), EqualTo(branch,NF Halim)]" in plan(df)


def test_top_k_keeps_k_rows_per_partition_before_shuffle(spark):
    text = plan(reports.top_k_text(spark, data_dir("sf0.01")))
    assert "WindowGroupLimit" in text


def test_payment_status_crosstab_needs_one_shuffle(spark):
    from branchlens.operators.receivables import payment_status_by_district
    from branchlens.plans.prepared import prepared_students as ps

    text = plan(payment_status_by_district(ps(spark, data_dir("sf0.01"))))
    exchanges = [line for line in text.splitlines() if re.match(r"^\(\d+\) Exchange", line)]
    assert len(exchanges) == 1
