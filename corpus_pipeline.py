"""Prepares a document corpus for training, stage by stage.

Each stage takes all documents that the one before it kept and returns the columns
of the documents table; the last returns token ids and the text they decode to.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from branchlens.llm import bpe, jobs, mixing, pseudonyms, quality_rules, simhash
from branchlens.workdir import run_folder


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove boilerplate lines and documents that the quality rules reject."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near-duplicates."""
    return simhash.keep_one_per_group(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put pseudonyms in place of personal data; lengths stay the same."""
    return docs.withColumn("text", pseudonyms.with_pseudonyms(F.col("text"), jobs.pseudonym_key(spark))["text"])


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Mix the sources by weight; documents appear as often as the mix takes them."""
    return mixing.mix(docs)


def tokenise(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Encode the texts, and decode them again as a check on the ids."""
    done = docs.select("doc_id", "source", bpe.encode_and_decode(F.col("text")).alias("done"))
    return done.select("doc_id", "source", "done.ids", bpe.token_count(F.col("done.ids")).alias("n_tokens"), "done.text")


STAGES = [
    ("quality rules", drop_low_quality),
    ("near-duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("source mix", mix_sources),
    ("tokens", tokenise),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents table; each result is stored and read again."""
    docs = jobs.read_documents(spark, tables_dir)
    folder = run_folder(spark, "corpus-pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = os.path.join(folder, str(number))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
