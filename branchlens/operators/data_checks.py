"""Checks of the exports: entries that cleaning doesn't know, names in several spellings, files that overlap.

Sheet rows that were loaded again count once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from branchlens import defaults
from branchlens.functions.codes import WHITESPACE, strip_space

# Per checked entry, the derived column that cleaning makes of it and the values it gives for known entries.
KNOWN = {
    "branch_code": ("branch", list(defaults.BRANCH_NAMES.values())),
    "grade_code": ("grade", list(defaults.GRADE_LABELS.values())),
}


def _sheet_rows(df: DataFrame, entries: Sequence[Column]) -> DataFrame:
    """``field`` and ``value`` of each sheet row's entries, all from one scan; null entries of the list are left out."""
    found = df.select("source_file", "row_no", F.inline(F.array_compact(F.array(*entries))))
    return found.dropDuplicates(["field", "source_file", "row_no"])


def _entry(field: str) -> Column:
    return F.struct(F.lit(field).alias("field"), F.col(field).alias("value"))


def unrecognised_codes(prepared: DataFrame, dataset: str) -> DataFrame:
    """Entries of a prepared table that cleaning doesn't recognise, missing ones included, with their rows and files."""
    wrong = {
        field: ~F.coalesce(F.col(derived).isin(known), F.lit(False))
        for field, (derived, known) in KNOWN.items() if field in prepared.columns
    }
    if "form_fee" in prepared.columns:
        wrong["form_fee"] = F.col("category") == defaults.UNKNOWN_FEE
    rows = _sheet_rows(prepared, [F.when(condition, _entry(field)) for field, condition in wrong.items()])
    per_file = rows.groupBy("field", "value", "source_file").agg(F.count("*").alias("n"))
    counts = per_file.groupBy("field", "value").agg(F.sum("n").alias("sheet_rows"), F.count("*").alias("files"))
    return counts.select(F.lit(dataset).alias("dataset"), "field", "value", "sheet_rows", "files")


def tidied(name: Column) -> Column:
    """A name without white space at its ends and with single spaces inside."""
    return F.regexp_replace(strip_space(name), f"[{WHITESPACE}]+", " ")


def name_spellings(df: DataFrame, dataset: str, fields: Sequence[str]) -> DataFrame:
    """Spellings of names that were typed in several, and the most frequent one, tidied, as a proposal."""
    rows = _sheet_rows(df, [F.when(strip_space(field) != "", _entry(field)) for field in fields])
    counts = rows.groupBy("field", "value").agg(F.count("*").alias("sheet_rows"))
    name = Window.partitionBy("field", F.lower(tidied(F.col("value"))))
    best = F.first("value").over(name.orderBy(F.desc("sheet_rows"), "value"))
    spelled = counts.withColumns({"best": best, "spellings": F.count("*").over(name)}).where("spellings > 1")
    return spelled.select(F.lit(dataset).alias("dataset"), "field", "value", "sheet_rows", tidied(F.col("best")).alias("proposed"))


def overlapping_exports(df: DataFrame, dataset: str, item: str) -> DataFrame:
    """Pairs of files that hold the same items, with the sizes of both and of their overlap.

    The rows are shuffled once, to find the files of each item. Items that lie in exactly
    the same files are then counted. Sizes and pairs are made once for each such set of
    files, not for each item.
    """
    held = df.where(F.col(item).isNotNull()).groupBy(item).agg(F.sort_array(F.collect_set("source_file")).alias("files"))
    sets = held.groupBy("files").agg(F.count("*").alias("n"))
    each = sets.select("n", "files", F.posexplode("files").alias("at", "file_a"))
    later = F.slice("files", F.col("at") + 2, F.size("files"))
    pairs = each.select("n", "file_a", F.explode(later).alias("file_b"))
    shared = pairs.groupBy("file_a", "file_b").agg(F.sum("n").alias("shared"))
    sizes = each.groupBy("file_a").agg(F.sum("n").alias("items"))
    of = lambda side: sizes.select(F.col("file_a").alias(f"file_{side}"), F.col("items").alias(f"items_{side}"))
    return shared.join(of("a"), "file_a").join(of("b"), "file_b").select(
        F.lit(dataset).alias("dataset"), "file_a", "file_b", "items_a", "items_b", "shared",
        (F.col("shared") / F.least("items_a", "items_b") * 100.0).alias("overlap_pct"),
    )
