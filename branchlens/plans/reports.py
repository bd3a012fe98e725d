"""One job per dashboard report.

Each job reads the raw export tables from ``tables_dir``, prepares them,
applies the report's selection scope and returns the report. Selection
fields default to ``None`` (all).
"""

from __future__ import annotations

import os
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.functions.codes import branch_name
from branchlens.functions.formatting import percent_label
from branchlens.operators import (
    assistant,
    availability,
    cards,
    collection,
    data_checks,
    discounts,
    enrollment,
    executive,
    forecast,
    narrative,
    options,
    receivables,
    revenue,
    schools,
    snapshots,
    yearly,
)
from branchlens.operators.display import with_display_names
from branchlens.operators.prepare import prepare_students as prepare_student_rows
from branchlens.plans.prepared import (
    Prepared,
    prepared_discounts,
    prepared_students,
    prepared_transactions,
    read_prepared,
    write_prepared,
)
from branchlens.schema import ENROLLMENTS
from branchlens.selection import Selection
from branchlens.sources.buckets import merge_batch, read_buckets
from branchlens.sources.tables import read_table
from branchlens.sources.versions import commit, new_folder
from branchlens.workdir import run_folder


def _stored(spark: SparkSession, df: DataFrame, job: str) -> DataFrame:
    path = os.path.join(run_folder(spark, job), "table")
    write_prepared(df, path)
    return read_prepared(spark, path, df.columns)


# ---- prepared tables -------------------------------------------------------

def prepare_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared payments table (partitioned by year) and return it."""
    return _stored(spark, prepared_transactions(spark, tables_dir), "prepared_transactions")


def prepare_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared students table (partitioned by year) and return it."""
    return _stored(spark, prepared_students(spark, tables_dir), "prepared_students")


def prepare_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the prepared discounts table and return it."""
    return _stored(spark, prepared_discounts(spark, tables_dir), "prepared_discounts")


# ---- selection choices -----------------------------------------------------

def year_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return options.year_options(prepared_transactions(spark, tables_dir), prepared_students(spark, tables_dir))


def branch_options(spark: SparkSession, tables_dir: str) -> DataFrame:
    return options.branch_options(
        prepared_transactions(spark, tables_dir),
        prepared_students(spark, tables_dir),
        prepared_discounts(spark, tables_dir),
    )


def district_options(spark: SparkSession, tables_dir: str, branch: str | None = None) -> DataFrame:
    return options.district_options(prepared_students(spark, tables_dir), Selection(branch=branch))


def village_options(
    spark: SparkSession, tables_dir: str, branch: str | None = None, district: str | None = None
) -> DataFrame:
    return options.village_options(prepared_students(spark, tables_dir), Selection(branch=branch, district=district))


def discount_options(spark: SparkSession, tables_dir: str, branch: str | None = None) -> DataFrame:
    return options.discount_options(prepared_discounts(spark, tables_dir), Selection(branch=branch))


def available_reports(
    spark: SparkSession, tables_dir: str, year: str | None = None, branch: str | None = None,
    district: str | None = None, village: str | None = None, discount: str | None = None,
) -> DataFrame:
    p = Prepared.load(spark, tables_dir)
    sel = Selection(year, branch, district, village, discount)
    return availability.available_reports(p.transactions, p.students, p.discounts, sel)


# ---- transactions tab ------------------------------------------------------

def _trx(spark: SparkSession, tables_dir: str, year: str | None, branch: str | None) -> DataFrame:
    return Selection(year=year, branch=branch).transactions(prepared_transactions(spark, tables_dir))


def transaction_kpis(spark, tables_dir, year=None, branch=None) -> DataFrame:
    return revenue.transaction_kpis(_trx(spark, tables_dir, year, branch))


def daily_revenue(spark, tables_dir, year=None, branch=None) -> DataFrame:
    return revenue.daily_revenue(_trx(spark, tables_dir, year, branch))


def revenue_by_payment_method(spark, tables_dir, year=None, branch=None) -> DataFrame:
    return revenue.revenue_by_payment_method(_trx(spark, tables_dir, year, branch))


def transactions_by_category(spark, tables_dir, year=None, branch=None) -> DataFrame:
    return revenue.transactions_by_category(_trx(spark, tables_dir, year, branch))


def transaction_cards(spark, tables_dir, year=None, branch=None) -> DataFrame:
    return cards.transaction_cards(transaction_kpis(spark, tables_dir, year, branch), year)


# ---- students in the selection ----------------------------------------------

def _stu(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return Selection(year, branch, district, village).students(prepared_students(spark, tables_dir))


def _stu_years(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return Selection(None, branch, district, village).students_all_years(prepared_students(spark, tables_dir))


def student_kpis(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return enrollment.student_kpis(_stu(spark, tables_dir, year, branch, district, village))


def students_by_category(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return enrollment.students_by_category(_stu(spark, tables_dir, year, branch, district, village))


def students_by_grade(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return enrollment.students_by_grade(_stu(spark, tables_dir, year, branch, district, village))


def student_cards(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return cards.student_cards(student_kpis(spark, tables_dir, year, branch, district, village))


def top_schools(spark, tables_dir, year=None, branch=None, district=None, village=None, k: int = 10) -> DataFrame:
    return schools.top_schools(_stu(spark, tables_dir, year, branch, district, village), k)


def top_districts(spark, tables_dir, year=None, branch=None, district=None, village=None, k: int = 3) -> DataFrame:
    return schools.top_districts(_stu(spark, tables_dir, year, branch, district, village), k)


def students_by_school_branch(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return schools.students_by_school_branch(_stu(spark, tables_dir, year, branch, district, village))


def grade_share_by_district(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return schools.grade_share_by_district(_stu(spark, tables_dir, year, branch, district, village))


def grade_share_by_village(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return schools.grade_share_by_village(_stu(spark, tables_dir, year, branch, district, village))


def top_k_text(spark, tables_dir, column: str = "school", k: int = 3, style: str = "summary") -> DataFrame:
    return narrative.top_k_text(prepared_students(spark, tables_dir), column, k, style, ["branch"])


# ---- discounts tab ---------------------------------------------------------

def _dis(spark, tables_dir, branch=None, discount=None) -> DataFrame:
    return Selection(branch=branch, discount=discount).discounts(prepared_discounts(spark, tables_dir))


def discount_kpis(spark, tables_dir, branch=None, discount=None) -> DataFrame:
    return discounts.discount_kpis(_dis(spark, tables_dir, branch, discount))


def discounts_by_type(spark, tables_dir, branch=None, discount=None) -> DataFrame:
    return discounts.discounts_by_type(_dis(spark, tables_dir, branch, discount))


def discounts_by_branch(spark, tables_dir, branch=None, discount=None) -> DataFrame:
    return discounts.discounts_by_branch(_dis(spark, tables_dir, branch, discount))


def discount_cards(spark, tables_dir, branch=None, discount=None) -> DataFrame:
    return cards.discount_cards(discount_kpis(spark, tables_dir, branch, discount))


# ---- year comparison tab -----------------------------------------------------

def enrollment_by_year(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return yearly.enrollment_by_year(_stu_years(spark, tables_dir, branch, district, village))


def finance_by_year(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return yearly.finance_by_year(_stu_years(spark, tables_dir, branch, district, village))


def finance_by_year_long(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return yearly.finance_by_year_long(_stu_years(spark, tables_dir, branch, district, village))


def category_by_year(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return yearly.category_by_year(_stu_years(spark, tables_dir, branch, district, village))


def year_recap(spark, tables_dir, branch=None, district=None, village=None) -> DataFrame:
    return yearly.year_recap(_stu_years(spark, tables_dir, branch, district, village))


# ---- payment status tab ------------------------------------------------------

def payment_status_kpis(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return receivables.payment_status_kpis(_stu(spark, tables_dir, year, branch, district, village))


def payment_status_cards(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return cards.payment_status_cards(payment_status_kpis(spark, tables_dir, year, branch, district, village))


def payment_status_drilldown(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    sel = Selection(year, branch, district, village)
    return receivables.payment_status_drilldown(sel.students(prepared_students(spark, tables_dir)), sel)


def payment_status_by_district(
    spark, tables_dir, year=None, branch=None, district=None, village=None, output: str | None = None
) -> DataFrame:
    """Flagship receivables report. Written to ``output`` (default: a new run
    folder under the checkpoint folder) and returned from there."""
    report = receivables.payment_status_by_district(_stu(spark, tables_dir, year, branch, district, village))
    path = output or os.path.join(run_folder(spark, "payment_status_by_district"), "report")
    report.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def payment_status_by_village(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return receivables.payment_status_by_village(_stu(spark, tables_dir, year, branch, district, village))


def segment_payment_status(spark, tables_dir) -> DataFrame:
    return receivables.segment_payment_status(prepared_students(spark, tables_dir))


def status_crosstab_by_branch(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return receivables.status_crosstab_by_branch(_stu(spark, tables_dir, year, branch, district, village))


def approx_distinct_villages(spark, tables_dir) -> DataFrame:
    return receivables.approx_distinct_villages(prepared_students(spark, tables_dir))


# ---- executive tab -----------------------------------------------------------

def executive_kpis(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return executive.executive_kpis(_stu(spark, tables_dir, year, branch, district, village))


def executive_cards(spark, tables_dir, year=None, branch=None, district=None, village=None) -> DataFrame:
    return cards.executive_cards(executive_kpis(spark, tables_dir, year, branch, district, village))


def segment_kpis(spark, tables_dir) -> DataFrame:
    return executive.segment_kpis(prepared_students(spark, tables_dir))


def segment_labels(spark, tables_dir) -> DataFrame:
    return narrative.segment_labels(segment_kpis(spark, tables_dir))


def branch_year_scorecard(spark, tables_dir) -> DataFrame:
    p = Prepared.load(spark, tables_dir)
    return executive.branch_year_scorecard(p.transactions, p.students, p.discounts)


def executive_summary(spark, tables_dir) -> DataFrame:
    return narrative.executive_summary(prepared_students(spark, tables_dir))


def executive_summary_for_selection(
    spark, tables_dir, year="2425", branch="NF Halim", district=None, village=None
) -> DataFrame:
    """Key findings of one selection; ``None`` selects everything."""
    selection = Selection(year, branch, district, village)
    return narrative.executive_summary_for_selection(prepared_students(spark, tables_dir), selection)


def summary_context_for_selection(
    spark, tables_dir, year="2425", branch="NF Halim", district=None, village=None
) -> DataFrame:
    """Assistant data context of one selection; ``None`` selects everything."""
    selection = Selection(year, branch, district, village)
    return narrative.summary_context_for_selection(prepared_students(spark, tables_dir), selection)


def summary_context(spark, tables_dir) -> DataFrame:
    return narrative.summary_context(prepared_students(spark, tables_dir))


def report_prompts(spark, tables_dir) -> DataFrame:
    return narrative.report_prompts(summary_context(spark, tables_dir))


def _questions(spark, tables_dir) -> DataFrame:
    q = read_table(spark, tables_dir, "analyst_questions")
    return q.withColumn("branch", branch_name("branch_code"))


def question_prompts(spark, tables_dir) -> DataFrame:
    return narrative.question_prompts(_questions(spark, tables_dir), summary_context(spark, tables_dir))


def request_payloads(spark, tables_dir) -> DataFrame:
    return assistant.request_payloads(report_prompts(spark, tables_dir))


def parse_responses(spark, tables_dir) -> DataFrame:
    replies = read_table(spark, tables_dir, "model_replies")
    return assistant.parse_responses(replies).select("reply_id", "answer", "error")


def _stored_replies(replies: DataFrame, name: str) -> DataFrame:
    """Send the requests once and keep the replies, so that using the result doesn't send them again."""
    folder = run_folder(replies.sparkSession, name)
    replies.write.parquet(folder)
    return replies.sparkSession.read.schema(replies.schema).parquet(folder)


def ai_executive_report(spark, tables_dir, transport: assistant.Transport = assistant.offline_transport) -> DataFrame:
    """Ask the model for the executive report of every branch context.

    Without a transport to a model service every request is unanswered and
    gets the error ``no response``.
    """
    sent = assistant.ask_model(request_payloads(spark, tables_dir), transport)
    return _stored_replies(sent.select("branch", "status", F.col("answer").alias("report"), "error"), "executive-report")


def ai_question_answers(spark, tables_dir, transport: assistant.Transport = assistant.offline_transport) -> DataFrame:
    """Answer every manager question through the model (see ``ai_executive_report``)."""
    payloads = assistant.request_payloads(question_prompts(spark, tables_dir))
    sent = assistant.ask_model(payloads, transport)
    return _stored_replies(sent.select("question_id", "branch", "status", "answer", "error"), "question-answers")


def assistant_answers(spark, tables_dir, store: str | None = None) -> DataFrame:
    """The answer to each report and question request, with all replies received so far.

    ``store`` keeps the replies between runs (default: a new run folder), so a run
    may bring new replies only, or the same ones again. It also holds the tables
    ``answers`` and ``outbox``: the requests without an answer, with their prompts,
    to be sent next.
    """
    base = store or run_folder(spark, "assistant_answers")
    replies = assistant.parse_responses(read_table(spark, tables_dir, "request_replies"))
    received = replies.select("reply_id", "requested_at", "question_id", branch_name("branch_code").alias("branch"), "answer", "error")
    merge_batch(received, os.path.join(base, "replies"), "reply_id", ("requested_at",))
    stored = read_buckets(spark, os.path.join(base, "replies"), received.schema)
    reports_asked = report_prompts(spark, tables_dir).select(F.lit(None).cast("long").alias("question_id"), "branch", "prompt")
    requests = reports_asked.unionByName(question_prompts(spark, tables_dir))
    folders = {name: new_folder(name) for name in ("answers", "outbox")}
    path = os.path.join(base, folders["answers"])
    answered = assistant.answer_requests(requests, stored)
    answered.write.parquet(path)
    answered = spark.read.schema(answered.schema).parquet(path)
    answered.where("answer IS NULL").select("question_id", "branch", "prompt").write.parquet(os.path.join(base, folders["outbox"]))
    commit(spark, base, folders)
    return answered.drop("prompt")


# ---- collection ----------------------------------------------------------------

def current_enrollments(spark, tables_dir, store: str | None = None) -> DataFrame:
    """Merge the student exports of ``tables_dir`` into the stored current table and return it.

    ``store`` keeps the newest row per registration number between runs (default: a
    new run folder). Only the buckets that the exports touch are read and rewritten.
    """
    base = store or run_folder(spark, "current_enrollments")
    merge_batch(read_table(spark, tables_dir, "enrollments"), base)
    return read_buckets(spark, base, ENROLLMENTS)


def _current(spark, tables_dir) -> DataFrame:
    return snapshots.latest_per_key(read_table(spark, tables_dir, "enrollments"))


def receivables_history(spark, tables_dir) -> DataFrame:
    return collection.receivables_history(prepare_student_rows(read_table(spark, tables_dir, "enrollments")))


def payment_reconciliation(spark, tables_dir) -> DataFrame:
    return collection.payment_reconciliation(read_table(spark, tables_dir, "payments"), _current(spark, tables_dir))


def open_balances(spark, tables_dir) -> DataFrame:
    payments, discounts_given = (read_table(spark, tables_dir, name) for name in ("payments", "discount_grants"))
    return collection.open_balances(_current(spark, tables_dir), payments, discounts_given)


def collection_forecast(spark, tables_dir, as_of: datetime = datetime(2025, 10, 1)) -> DataFrame:
    """Chance that each debt known at ``as_of`` will be settled, for branches to decide whom to approach first."""
    states = forecast.debt_states(read_table(spark, tables_dir, "enrollments"), as_of)
    folder = run_folder(spark, "collection_forecast")
    states.write.parquet(folder)
    return forecast.collection_forecast(spark.read.schema(states.schema).parquet(folder))


# ---- checks of the exports -------------------------------------------------------

def unrecognised_codes(spark, tables_dir) -> DataFrame:
    p = Prepared.load(spark, tables_dir)
    found = data_checks.unrecognised_codes(p.transactions, "payments")
    found = found.union(data_checks.unrecognised_codes(p.students, "enrollments"))
    return found.union(data_checks.unrecognised_codes(p.discounts, "discount_grants"))


def name_spellings(spark, tables_dir) -> DataFrame:
    fields = {"enrollments": ["school", "district", "village"], "discount_grants": ["discount_name"], "payments": ["payment_method"]}
    found = [data_checks.name_spellings(read_table(spark, tables_dir, name), name, of) for name, of in fields.items()]
    return found[0].union(found[1]).union(found[2])


def overlapping_exports(spark, tables_dir) -> DataFrame:
    students = data_checks.overlapping_exports(read_table(spark, tables_dir, "enrollments"), "enrollments", "reg_no")
    return students.union(data_checks.overlapping_exports(read_table(spark, tables_dir, "payments"), "payments", "receipt_no"))


# ---- tables for readers ------------------------------------------------------------

def display_tables(
    spark, tables_dir, year=None, branch=None, district=None, village=None, output: str | None = None
) -> DataFrame:
    """The four on-screen tables with their readers' headings and percent texts.

    Each is written as CSV to a folder of its name under ``output`` (default: a new
    run folder). Returns all rows as JSON under ``report`` and ``row``.
    """
    stu, years = _stu(spark, tables_dir, year, branch, district, village), _stu_years(spark, tables_dir, branch, district, village)
    tables = {
        "students_by_school_branch": schools.students_by_school_branch(stu),
        "year_recap": yearly.year_recap(years),
        "payment_status_by_district": receivables.payment_status_by_district(stu),
        "payment_status_by_village": receivables.payment_status_by_village(stu),
    }
    base, rows = output or run_folder(spark, "display_tables"), None
    for name, table in tables.items():
        texts = {c: percent_label(c) for c in ("pct_paid", "pct_instalment") if c in table.columns}
        shown = with_display_names(table.withColumns(texts) if texts else table, name)
        shown.write.mode("overwrite").option("header", True).csv(os.path.join(base, name))
        part = shown.select(F.lit(name).alias("report"), F.to_json(F.struct(*[F.col(f"`{c}`") for c in shown.columns])).alias("row"))
        rows = part if rows is None else rows.union(part)
    return rows
