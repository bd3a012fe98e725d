"""The dashboard from stored sums: equal to the reports over all rows, whatever way the exports arrive."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from branchlens.operators import availability
from branchlens.operators.common import partial_sums
from branchlens.plans import dashboard, reports
from branchlens.plans.dashboard import dashboard_refresh, incremental_dashboard
from branchlens.plans.prepared import RAW_NAMES, Prepared
from branchlens.plans.sums import SUMS, DashboardSums, write_sums
from branchlens.selection import Selection
from branchlens.sources import versions
from branchlens.sources.tables import read_table
from tests.compare import same_value
from tests.conftest import data_dir
from tests.test_plans import plan

SELECTIONS = [{}, {"year": "2425", "branch": "NF Halim"}]
SCOPES = {"transactions": ["year", "branch"], "discounts": ["branch", "discount"], "year_comparison": ["branch", "district", "village"]}


def as_rows(df):
    """Rows of ``(tab, report, row)``, parsed, in a fixed order."""
    return sorted(((r.tab, r.report, json.loads(r.row)) for r in df.collect()), key=lambda r: (r[:2], json.dumps(r[2], sort_keys=True)))


def assert_same(found, wanted):
    assert [r[:2] for r in found] == [r[:2] for r in wanted]
    for (_, name, a), (_, _, b) in zip(found, wanted):
        assert a.keys() == b.keys() and all(same_value(a[k], b[k]) for k in a), f"{name}: {a} is not {b}"


@pytest.mark.parametrize("selection", SELECTIONS)
def test_every_tab_equals_its_report_over_all_rows(spark, selection):
    rows = as_rows(dashboard_refresh(spark, data_dir("odd"), **selection))
    special = {"available_reports", "executive_summary", "summary_context"}
    for tab, name in sorted({r[:2] for r in rows} - {r[:2] for r in rows if r[1] in special}):
        scope = {k: v for k, v in selection.items() if k in SCOPES.get(tab, ["year", "branch", "district", "village"])}
        frame = getattr(reports, name)(spark, data_dir("odd"), **scope)
        want = frame.select(F.lit(tab).alias("tab"), F.lit(name).alias("report"), F.to_json(F.struct(*frame.columns)).alias("row"))
        assert_same([r for r in rows if r[1] == name], as_rows(want))
    named = {"year": None, "branch": None} | selection
    context = reports.summary_context_for_selection(spark, data_dir("odd"), **named).first().context
    assert [r[2]["context"] for r in rows if r[1] == "summary_context"] == [context]
    findings = reports.executive_summary_for_selection(spark, data_dir("odd"), **named).orderBy("position").collect()
    assert [r[2]["text"] for r in rows if r[1] == "executive_summary"] == [r.text for r in findings]
    assert {r[2]["report"] for r in rows if r[1] == "available_reports"} == set(availability.TAB_SCOPES)


def test_stored_sums_of_other_sources_are_replaced(spark, scratch_dir):
    count = lambda name: json.loads(
        dashboard_refresh(spark, data_dir(name), prepared_dir=scratch_dir).where("report = 'summary_context'").first().row
    )["context"].split("\n")[2]
    small = count("sf0.001")
    assert count("sf0.01") != small == count("sf0.001")
    out = dashboard_refresh(spark, data_dir("sf0.001"), year="2425", prepared_dir=scratch_dir)
    assert out.where("report = 'executive_summary'").count() == 4


def test_exports_that_arrive_in_turn_give_the_whole_dashboard(spark, tmp_path, monkeypatch):
    store, whole = str(tmp_path / "store"), dashboard_refresh(spark, data_dir("odd"), branch="NF Halim")
    for name in RAW_NAMES.values():
        rows = read_table(spark, data_dir("odd"), name).withColumn("part", F.pmod(F.xxhash64("source_file"), F.lit(2)))
        for part in range(2):
            rows.where(F.col("part") == part).drop("part").write.parquet(str(tmp_path / str(part) / f"{name}.parquet"))
    first, second = str(tmp_path / "0"), str(tmp_path / "1")
    incremental_dashboard(spark, second, store)
    seen = versions.current_folders(spark, store)
    with monkeypatch.context() as stopped:
        stopped.setattr(dashboard, "refresh", lambda *_: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            incremental_dashboard(spark, first, store)
    assert versions.current_folders(spark, store) == seen
    assert_same(as_rows(incremental_dashboard(spark, first, store, branch="NF Halim")), as_rows(whole))
    again = incremental_dashboard(spark, second, store, branch="NF Halim")
    assert_same(as_rows(again), as_rows(whole))
    assert os.path.exists(versions.current_folders(spark, store)["reports"])


def test_first_exports_are_summed_where_they_are_read(spark, tmp_path, monkeypatch):
    seen = []
    monkeypatch.setattr(dashboard, "write_sums", lambda prepared, _: seen.append(prepared) or 1 / 0)
    with pytest.raises(ZeroDivisionError):
        incremental_dashboard(spark, data_dir("odd"), str(tmp_path / "store"))
    assert all("Exchange" not in plan(getattr(seen[0], dataset)) for dataset in RAW_NAMES)


def test_only_reports_that_need_times_or_grades_read_them(spark, tmp_path):
    folders = {name: str(tmp_path / name) for name in SUMS}
    write_sums(Prepared.load(spark, data_dir("odd")), folders)
    reports_of = dashboard.tab_reports(DashboardSums.read(spark, [folders]), Selection())
    reading = lambda table: {name for _, name, frame in reports_of if any(f"/{table}/" in file for file in frame.inputFiles())}
    assert reading("payment_times") == {"daily_revenue"}
    assert reading("grades") == {
        "students_by_category", "students_by_grade", "grade_share_by_district", "grade_share_by_village", "category_by_year",
    }
    assert "paid_at" not in spark.read.parquet(folders["transactions"]).columns


def test_loads_stored_with_times_and_grades_in_one_table_still_count(spark, tmp_path):
    store, prepared = str(tmp_path / "store"), Prepared.load(spark, data_dir("odd"))
    more, held = {"transactions": ["paid_at"], "students": ["grade", "category"]}, {}
    for name in ("transactions", "students", "schools", "discounts"):
        source, keys, *columns = SUMS[name]
        held[f"first/{name}"] = versions.new_folder(name)
        rows = partial_sums(getattr(prepared, source), [*keys, *more.get(name, [])], *columns)
        rows.write.parquet(os.path.join(store, held[f"first/{name}"]))
    held["first/files"] = versions.new_folder("files")
    for dataset, raw in RAW_NAMES.items():
        files = read_table(spark, data_dir("odd"), raw).select(F.lit(dataset).alias("dataset"), "source_file").distinct()
        files.write.mode("append").parquet(os.path.join(store, held["first/files"]))
    versions.commit(spark, store, held)
    again = incremental_dashboard(spark, data_dir("odd"), store)
    assert_same(as_rows(again), as_rows(dashboard_refresh(spark, data_dir("odd"))))


def test_each_tab_is_stored_by_a_job_of_its_own(spark, tmp_path):
    row = lambda tab: spark.createDataFrame([(tab, "report", "{}")], "tab string, report string, row string")
    stored = dashboard.write_reports({tab: row(tab) for tab in ("students", "discounts")}, str(tmp_path / "reports"))
    tabs = stored.groupBy(F.input_file_name()).agg(F.collect_set("tab").alias("tabs")).where("size(tabs) > 0").collect()
    assert sorted(r.tabs for r in tabs) == [["discounts"], ["students"]]
