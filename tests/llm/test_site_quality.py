"""Held-out accuracy of the classifier, and shrinking of sparse sites."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from branchlens.llm import site_quality
from tests.conftest import data_dir


def test_held_out_accuracy(spark):
    read = lambda name: spark.read.parquet(os.path.join(data_dir("sf0.1"), f"{name}.parquet"))
    docs, labels = read("documents"), read("labels")
    held = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    done = site_quality.classify(docs, labels.where(~held), F.col("source"), F.col("lang"))
    assert done.count() == docs.count()
    right = {x: F.avg(((F.col(f"p.{x}") >= 0.5).cast("int") == F.col(f"l.{x}")).cast("double")).alias(x) for x in ("quality", "toxic")}
    found = done.alias("p").join(labels.where(held).alias("l"), "doc_id")
    scores = found.agg(*right.values(), F.avg(F.when(F.col("l.toxic") == 1, (F.col("p.toxic") >= 0.5).cast("int"))).alias("caught")).first()
    assert scores.quality > 0.98 and scores.toxic > 0.97 and scores.caught > 0.8


def test_sparse_sites_lean_on_their_host(spark):
    rows = [("a", "big", 0.9)] * 200 + [("a", "new", 0.1)] + [("b", "big", 0.2)] * 200 + [("b", None, 0.1)] + [(None, None, 0.5)]
    scored = spark.createDataFrame([(*r, 0.1) for r in rows], "host string, path string, quality double, toxic double")
    rate = {(r.host, r.path): r.quality_rate for r in site_quality.site_rates(scored).collect()}
    assert rate["a", "big"] > 0.85 and rate["b", "big"] < 0.25
    assert rate["a", "new"] > 0.5 and rate["b", None] < 0.3
    assert len(rate) == 5


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, None), (2, "", "s"), (2, "", "s"), (3, "x " * 50_000, "s"), (None, "y", "s")], "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, 0), (1, 1, 0), (2, None, 1), (3, 0, 1), (9, 1, 1)], "doc_id long, quality int, toxic int")
    host = F.col("source")
    assert site_quality.classify(docs, labels, host, host).count() == 5
    assert site_quality.classify(docs, labels.limit(0), host, host).count() == 5
    assert site_quality.classify(docs.limit(0), labels, host, host).count() == 0
