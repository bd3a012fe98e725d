"""Targets, exact quotas and what is taken of each document."""

from __future__ import annotations

import os
from collections import Counter

import numpy as np
import pytest

from branchlens.llm import mixing
from tests.conftest import data_dir


def test_targets_are_shared_by_weight_up_to_the_limit():
    assert mixing.source_targets({"a": 100, "b": 100}) == pytest.approx({"a": 200 / 3, "b": 400 / 3})
    # c stops at 3 times its size; the other two share what is left, 1 to 2
    assert mixing.source_targets({"b": 100, "a": 100, "c": 1}) == pytest.approx({"c": 3, "a": 66, "b": 132})
    assert mixing.source_targets({None: 5, "a": 0}) == {"a": 0.0, None: 5.0}
    assert mixing.source_targets({}) == {}


def test_shards_share_out_the_exact_quotas():
    quotas = [100, 0, 37, 4096]
    parts = [mixing.shard_quota(s, 13, quotas) for s in range(13)]
    assert sum(count for _, count in parts).tolist() == quotas
    assert {int(count.sum()) for _, count in parts} <= {325, 326}
    for source, quota in enumerate(quotas):
        ranges = sorted((int(first[source]), int(count[source])) for first, count in parts)
        covered = [x for first, count in ranges for x in range(first, first + count)]
        assert covered == list(range(quota))


def test_documents_fill_their_source_targets(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    rows = mixing.assign_documents(docs, shard_words=20_000).collect()
    assert len(rows) == docs.count()
    taken, smallest = Counter(), {}
    for r in rows:
        taken[r.source] += r.size * len(r.shards)
        assert len(r.shards) <= 3
    for r in rows:
        smallest[r.source] = min(smallest.get(r.source, r.size), r.size)
        assert 0 <= r.target - taken[r.source] < 0.01 * r.target + 20
    again = mixing.assign_documents(docs.repartition(7), shard_words=20_000).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))
    mixed = mixing.mix(docs, shard_words=20_000)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({r.doc_id: len(r.shards) for r in rows if len(r.shards)})


def test_odd_rows(spark):
    rows = [(1, "a b c", None, 1), (1, "a b c", None, 1), (None, None, "s", 2), (3, "", "s", 3), (4, "x " * 9000, "", 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, block int")
    sizes = {(r.doc_id, r.source): (r.size, r.source_size) for r in mixing.assign_documents(docs).collect()}
    assert sizes == {(1, None): (3, 6), (None, "s"): (0, 0), (3, "s"): (0, 0), (4, ""): (9000, 9000)}
    assert mixing.mix(docs).columns == docs.columns
    assert mixing.assign_documents(docs.limit(0)).count() == mixing.mix(docs.limit(0)).count() == 0
