"""All seven dashboard tabs for one selection, from stored partial sums.

The exports are cleaned and summed up once. All reports of all selections then read
only the sums. New exports add sums of their own, so earlier exports are never read
again. The result is one long table: ``(tab, report, row)`` with each report row
encoded as JSON text.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.operators import (
    availability,
    cards,
    discounts,
    enrollment,
    executive,
    narrative,
    receivables,
    revenue,
    schools,
    yearly,
)
from branchlens.plans.prepared import PREPARE, RAW_NAMES, Prepared
from branchlens.plans.sums import SPLIT_FROM, SUMS, DashboardSums, write_sums
from branchlens.selection import Selection
from branchlens.sources import versions
from branchlens.sources.tables import read_table, table_path
from branchlens.workdir import run_folder

FILES = "dataset string, source_file string"


def tab_reports(sums: DashboardSums, sel: Selection) -> list[tuple[str, str, DataFrame]]:
    """Every report of the seven tabs as ``(tab, report, frame)``."""
    trx = sel.transactions(sums.transactions)
    by_time = sel.transactions(sums.payment_times)
    stu = sel.students(sums.students)
    by_grade = sel.students(sums.grades)
    by_school = sel.students(sums.schools)
    dis = sel.discounts(sums.discounts)
    years = sel.students_all_years(sums.students)
    trx_kpis = revenue.transaction_kpis(trx)
    stu_kpis = enrollment.student_kpis(stu)
    dis_kpis = discounts.discount_kpis(dis)
    status_kpis = receivables.payment_status_kpis(stu)
    exec_kpis = executive.executive_kpis(stu)
    return [
        ("all", "available_reports", availability.available_reports(sums.transactions, sums.students, sums.discounts, sel)),
        ("transactions", "transaction_cards", cards.transaction_cards(trx_kpis, sel.year)),
        ("transactions", "daily_revenue", revenue.daily_revenue(by_time)),
        ("transactions", "revenue_by_payment_method", revenue.revenue_by_payment_method(trx)),
        ("transactions", "transactions_by_category", revenue.transactions_by_category(trx)),
        ("students", "student_cards", cards.student_cards(stu_kpis)),
        ("students", "students_by_category", enrollment.students_by_category(by_grade)),
        ("students", "students_by_grade", enrollment.students_by_grade(by_grade)),
        ("schools_areas", "top_schools", schools.top_schools(by_school, 10)),
        ("schools_areas", "students_by_school_branch", schools.students_by_school_branch(by_school)),
        ("schools_areas", "grade_share_by_district", schools.grade_share_by_district(by_grade)),
        ("schools_areas", "grade_share_by_village", schools.grade_share_by_village(by_grade)),
        ("discounts", "discount_cards", cards.discount_cards(dis_kpis)),
        ("discounts", "discounts_by_type", discounts.discounts_by_type(dis)),
        ("discounts", "discounts_by_branch", discounts.discounts_by_branch(dis)),
        ("year_comparison", "enrollment_by_year", yearly.enrollment_by_year(years)),
        ("year_comparison", "finance_by_year_long", yearly.finance_by_year_long(years)),
        ("year_comparison", "category_by_year", yearly.category_by_year(sel.students_all_years(sums.grades))),
        ("year_comparison", "year_recap", yearly.year_recap(years)),
        ("payment_status", "payment_status_cards", cards.payment_status_cards(status_kpis)),
        ("payment_status", "payment_status_drilldown", receivables.payment_status_drilldown(stu, sel)),
        ("payment_status", "payment_status_by_district", receivables.payment_status_by_district(stu)),
        ("payment_status", "payment_status_by_village", receivables.payment_status_by_village(stu)),
        ("executive", "executive_cards", cards.executive_cards(exec_kpis)),
        ("executive", "executive_summary", narrative.executive_summary_for_selection(by_school, sel)),
        ("executive", "summary_context", narrative.summary_context_for_selection(by_school, sel)),
    ]


def refresh(sums: DashboardSums, sel: Selection) -> dict[str, DataFrame]:
    """All reports of a selection, per tab as one ``(tab, report, row)`` table."""
    tabs: dict[str, DataFrame] = {}
    for tab, name, frame in tab_reports(sums, sel):
        rows = frame.select(
            F.lit(tab).alias("tab"), F.lit(name).alias("report"),
            F.to_json(F.struct(*frame.columns)).alias("row"),
        )
        tabs[tab] = tabs[tab].unionByName(rows) if tab in tabs else rows
    return tabs


def write_reports(tabs: Mapping[str, DataFrame], path: str) -> DataFrame:
    """Store the reports in a new folder and read them from there.

    Each tab is a job of its own: whenever a stage ends, Spark plans the rest of its job
    anew, which for all reports at once takes more of the driver than the reports themselves.
    """
    for rows in tabs.values():
        rows.write.mode("append").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def source_state(spark: SparkSession, tables_dir: str) -> str:
    """Location, size and time of the raw tables, to tell when they have changed."""
    found = []
    for name in ("payments", "enrollments", "discount_grants"):
        path = spark._jvm.org.apache.hadoop.fs.Path(table_path(tables_dir, name))
        files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        found.append(f"{path} {files.getContentSummary(path).getLength()} {files.getFileStatus(path).getModificationTime()}")
    return "\n".join(found)


def _built_from(spark: SparkSession, path: str) -> str | None:
    """What the stored tables were made from; None if they aren't complete."""
    try:
        return "\n".join(row.value for row in spark.read.text(path).collect())
    except AnalysisException:
        return None


def dashboard_refresh(
    spark: SparkSession, tables_dir: str, year: str | None = None, branch: str | None = None,
    district: str | None = None, village: str | None = None, discount: str | None = None,
    prepared_dir: str | None = None,
) -> DataFrame:
    """Recompute every tab for the selection.

    The sums are taken from ``prepared_dir`` when complete ones of the same sources
    are stored there; otherwise they are made first (default: in a new run folder).
    The note of their sources is written last.
    """
    base = prepared_dir or run_folder(spark, "dashboard_refresh")
    marker, state = os.path.join(base, "built_from"), "\n".join([source_state(spark, tables_dir), *SUMS])
    folders = {name: os.path.join(base, name) for name in SUMS}
    if _built_from(spark, marker) != state:
        spark.createDataFrame([("",)], "value string").coalesce(1).write.mode("overwrite").text(marker)
        write_sums(Prepared.load(spark, tables_dir), folders)
        spark.createDataFrame([(state,)], "value string").coalesce(1).write.mode("overwrite").text(marker)
    tabs = refresh(DashboardSums.read(spark, [folders]), Selection(year, branch, district, village, discount))
    return reduce(DataFrame.unionByName, tabs.values())


def incremental_dashboard(
    spark: SparkSession, tables_dir: str, store: str, year: str | None = None, branch: str | None = None,
    district: str | None = None, village: str | None = None, discount: str | None = None,
) -> DataFrame:
    """Add the new exports in ``tables_dir`` to ``store`` and return every tab over all exports received so far.

    An export file counts once: all its rows must come together, and a file that
    comes again changes nothing. Earlier exports are not read, only their sums. The
    new sums, the list of counted files and the reports become visible together.
    """
    known = versions.current_folders(spark, store)
    batches = {name.split("/")[0] for name in known if "/" in name}
    counted = [known[f"{batch}/files"] for batch in batches]
    counted = spark.read.schema(FILES).parquet(*counted) if counted else None
    new, files = {}, None
    for dataset, raw in RAW_NAMES.items():
        new[dataset] = read_table(spark, tables_dir, raw)
        if counted is not None:  # without counted files, a join would only gather each file's rows in one task
            done = counted.where(F.col("dataset") == dataset).select("source_file")
            new[dataset] = new[dataset].join(done, "source_file", "left_anti")
        part = new[dataset].select(F.lit(dataset).alias("dataset"), "source_file").distinct()
        files = part if files is None else files.union(part)

    batch = uuid.uuid4().hex
    added = {f"{batch}/{name}": versions.new_folder(name) for name in (*SUMS, "files")}
    path = lambda name: os.path.join(store, added[f"{batch}/{name}"])
    files.write.parquet(path("files"))
    write_sums(Prepared(**{dataset: PREPARE[dataset](rows) for dataset, rows in new.items()}), {name: path(name) for name in SUMS})
    held = lambda earlier, name: known.get(f"{earlier}/{name}") or known[f"{earlier}/{SPLIT_FROM[name]}"]
    parts = [{name: held(earlier, name) for name in SUMS} for earlier in batches]
    sums = DashboardSums.read(spark, [*parts, {name: path(name) for name in SUMS}])
    added["reports"] = versions.new_folder("reports")
    reports = write_reports(refresh(sums, Selection(year, branch, district, village, discount)), os.path.join(store, added["reports"]))
    versions.commit(spark, store, added)
    return reports
