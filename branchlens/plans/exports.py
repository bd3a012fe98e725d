"""From spreadsheet exports to reports in one job.

Files that an administrator uploads replace the discovered files of their dataset.
The cleaned tables, a log of all files, the unreadable ones and the reports become
visible together, when all of them are written.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.plans.dashboard import refresh, write_reports
from branchlens.plans.ingest_jobs import EXPORT_FOLDER
from branchlens.plans.prepared import PREPARE, Prepared, write_prepared
from branchlens.plans.sums import SUMS, DashboardSums, write_sums
from branchlens.selection import Selection
from branchlens.sources import ingest, versions
from branchlens.sources.conform import conform_rows
from branchlens.sources.routing import DATASET_KEYWORDS, route_files, routed_datasets
from branchlens.sources.tables import read_table
from branchlens.sources.workbook import DECODED_SCHEMA, decode_files
from branchlens.workdir import run_folder


def _staged(files: DataFrame, folder: str) -> DataFrame:
    """Decoded rows, stored so that each file is decoded once however many tables use it."""
    decode_files(files).write.parquet(folder)
    return files.sparkSession.read.schema(DECODED_SCHEMA).parquet(folder)


def load_exports(listing: DataFrame, uploads: DataFrame, base: str, folder: str = EXPORT_FOLDER) -> dict[str, str]:
    """Clean and store the datasets of both kinds of files under ``base``; returns the new tables' folders.

    An unreadable upload fails the job; an unreadable discovered file goes to the
    table ``rejects``. ``files`` logs each file per dataset with its status and rows.
    """
    spark = listing.sparkSession
    uploaded = {row.dataset for row in uploads.select("dataset").distinct().collect()}
    if uploaded - set(PREPARE):
        raise ValueError(f"no such dataset: {min(uploaded - set(PREPARE))}")
    discovered = {dataset: words for dataset, words in DATASET_KEYWORDS.items() if dataset not in uploaded}
    folders = {name: versions.new_folder(name) for name in (*PREPARE, "files", "rejects")}
    staging = os.path.join(base, versions.new_folder("staging"))

    given = _staged(uploads, os.path.join(staging, "uploads"))
    bad = given.where(F.col("error").isNotNull()).first()
    if bad:
        raise ValueError(f"cannot read workbook {bad.path}: {bad.error}")
    sources = [(given, uploads.select("path", "dataset"))]
    if discovered:
        routed = listing.where(F.size(routed_datasets(folder, discovered)) > 0)
        found = _staged(routed, os.path.join(staging, "discovered"))
        sources.append((found, route_files(listing, folder, discovered).select("path", "dataset")))

    for dataset, prepare in PREPARE.items():
        decoded, routes = sources[0] if dataset in uploaded else sources[-1]
        rows = conform_rows(ingest.keep_paths(decoded, routes.where(F.col("dataset") == dataset)), dataset)
        write_prepared(prepare(rows), os.path.join(base, folders[dataset]))
    log = rejects = None
    for decoded, routes in sources:
        part, bad_files = ingest.ingest_log(decoded, routes), ingest.export_rejects(decoded, routes)
        log, rejects = (part, bad_files) if log is None else (log.union(part), rejects.union(bad_files))
    log.write.parquet(os.path.join(base, folders["files"]))
    rejects.write.parquet(os.path.join(base, folders["rejects"]))
    return folders


def dashboard_from_exports(
    spark: SparkSession, tables_dir: str, year: str | None = None, branch: str | None = None,
    district: str | None = None, village: str | None = None, discount: str | None = None,
    folder: str = EXPORT_FOLDER, output: str | None = None,
) -> DataFrame:
    """Load all exports and return every report of the selection, as ``dashboard_refresh`` does.

    The result is stored in ``output`` (default: a new run folder). Every report of
    ``branchlens.plans.reports`` can then be run on that folder for any selection.
    """
    base = output or run_folder(spark, "dashboard_from_exports")
    listing, uploads = read_table(spark, tables_dir, "workbook_files"), read_table(spark, tables_dir, "uploaded_workbooks")
    folders = load_exports(listing, uploads, base, folder)
    prepared = Prepared.read(spark, {name: os.path.join(base, folders[name]) for name in PREPARE})
    folders["reports"] = versions.new_folder("reports")
    folders |= {f"{name}_sums": versions.new_folder(f"{name}_sums") for name in SUMS}
    sums = {name: os.path.join(base, folders[f"{name}_sums"]) for name in SUMS}
    write_sums(prepared, sums)
    tabs = refresh(DashboardSums.read(spark, [sums]), Selection(year, branch, district, village, discount))
    reports = write_reports(tabs, os.path.join(base, folders["reports"]))
    versions.commit(spark, base, folders)
    return reports
