"""The corpus jobs on a folder of Parquet tables.

Each job takes ``(spark, tables_dir)``, reads whole tables and returns one row per
document, with digests in place of long texts where those are only compared.
"""

from __future__ import annotations

from secrets import token_hex

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import (
    bpe,
    exact_copies,
    licenses,
    middle_filling,
    mixing,
    pseudonyms,
    quality_rules,
    simhash,
    site_quality,
    token_alignment,
    wordpieces,
)
from branchlens.sources.tables import table_path

PSEUDONYM_KEY = "branchlens.pseudonym.key"  # Spark setting that holds the secret


def read_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents table."""
    return spark.read.parquet(table_path(tables_dir, "documents"))


def sha256(text: Column) -> Column:
    """SHA-256 of a text's UTF-8 bytes, or of binary data, in lower-case hex."""
    return F.sha2(text.cast("binary"), 256)


def pseudonym_key(spark: SparkSession) -> str:
    """Secret for pseudonyms from the session's settings; if unset, a random one that holds for the session."""
    if not spark.conf.get(PSEUDONYM_KEY, ""):
        spark.conf.set(PSEUDONYM_KEY, token_hex(32))
    return spark.conf.get(PSEUDONYM_KEY)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near-duplicates."""
    groups = simhash.near_duplicates(read_documents(spark, tables_dir))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    assigned = mixing.assign_documents(read_documents(spark, tables_dir))
    return assigned.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"), "source", "shards"
    )


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token count of each document, with digests of its token ids and of the text decoded from them."""
    done = read_documents(spark, tables_dir).select("doc_id", bpe.encode_and_decode(F.col("text")).alias("done"))
    return done.select(
        "doc_id", bpe.token_count(F.col("done.ids")).alias("n_tokens"),
        F.sha2("done.ids", 256).alias("ids_sha256"), sha256(F.col("done.text")).alias("decoded_sha256"),
    )


def pseudonymised_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents with pseudonyms in place of personal data."""
    docs = read_documents(spark, tables_dir)
    done = docs.select("doc_id", pseudonyms.with_pseudonyms(F.col("text"), pseudonym_key(spark)).alias("done"))
    return done.select("doc_id", "done.text", "done.n_replaced")


def license_statements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licenses and copyright notices each document states."""
    scanned = read_documents(spark, tables_dir).select("doc_id", licenses.license_scan(F.col("text")).alias("scan"))
    notices, more = F.col("scan.notices"), F.col("scan.licenses")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return scanned.select(
        "doc_id", "scan.n_words", F.size(notices).cast("long").alias("n_base"),
        F.array_min(notices["start"]).alias("first_word"), F.array_max(notices["start"]).alias("last_word"),
        joined(notices["label"]).alias("base_labels"), joined(F.concat(notices["label"], more["label"])).alias("labels"),
        "scan.score",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality and toxicity of each document, with its source as host and its language section as path."""
    labels = spark.read.parquet(table_path(tables_dir, "labels"))
    return site_quality.classify(read_documents(spark, tables_dir), labels, F.col("source"), F.col("lang"))


def rule_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measures and verdict of the quality rules for each document."""
    return quality_rules.check_quality(read_documents(spark, tables_dir)).select(
        "doc_id", *[f"quality.{name}" for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_words_left"
        )],
    )


def word_piece_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and greedy word pieces of each document."""
    counted = read_documents(spark, tables_dir).select("doc_id", wordpieces.piece_counts(F.col("text")).alias("counts"))
    return counted.select("doc_id", "counts.n_words", "counts.n_tokens")


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The copy that stays for each document, with the size of its group."""
    return exact_copies.find_copies(read_documents(spark, tables_dir))


def filled_middles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each document is cut for fill-in-the-middle training, with digests of the result and of the text restored from it."""
    done = middle_filling.fill_in_middle(F.col("text"), F.col("doc_id"))
    done = read_documents(spark, tables_dir).select("doc_id", done.alias("done")).select("doc_id", "done.*")
    return done.select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", sha256(F.col("text")).alias("output_sha256"),
        sha256(middle_filling.restore(F.col("text"), F.col("form"))).alias("restored_sha256"),
    )


def aligned_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the tokens of two tokenizers line up in each document."""
    return token_alignment.align_tokens(read_documents(spark, tables_dir))
