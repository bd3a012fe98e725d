"""Exact duplicates against a plain grouping, and lossless merging of the partitions' filters."""

from __future__ import annotations

import os
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow as pa

from branchlens.llm import exact_copies
from tests.conftest import data_dir


def plain_copies(rows):
    """(id, text) rows grouped by normalised text."""
    plain = [(i, re.sub(r"[\x20\x09-\x0D]+", " ", text or "")) for i, text in rows]
    ids = {}
    for i, text in plain:
        ids.setdefault(text, []).append(i)
    keep = {text: min((i for i in found if i is not None), default=None) for text, found in ids.items()}
    return sorted(
        ((i, keep[t], len(ids[t]), i == keep[t], sha256(t.encode()).hexdigest()) for i, t in plain), key=repr
    )


def found_copies(docs, **names):
    return sorted((tuple(row) for row in exact_copies.find_copies(docs, **names).collect()), key=repr)


def test_copies_equal_a_plain_grouping(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    assert found_copies(docs.repartition(5)) == plain_copies([(r.doc_id, r.text) for r in docs.collect()])


def test_odd_rows_and_clashing_columns(spark):
    rows = [(5, None), (4, ""), (7, " "), (8, "\t\n "), (1, "a  b"), (2, "a\x0bb"), (2, "a\x0bb"), (3, "a\xa0b"),
            (None, "a b"), (None, "only"), (9, "word " * 200_000)]
    rows += [(100 + i, "the same text") for i in range(3000)]  # a group too large for one task
    docs = spark.createDataFrame([(i, t, "x", 1, 2) for i, t in rows], "i long, t string, fingerprint string, copies int, content int")
    assert found_copies(docs.repartition(6), text="t", doc_id="i") == plain_copies(rows)
    assert found_copies(docs.limit(0), text="t", doc_id="i") == []


def test_filters_merge_without_loss():
    rng = np.random.default_rng(3)
    parts = [rng.choice(rng.integers(-(2**63), 2**63, 5000), 4000) for _ in range(4)]
    parts[1][:3000] = parts[0][:3000]
    runs = [exact_copies.build_filter([pa.record_batch([pa.array(part)], ["x"])]) for part in parts]
    rows = pa.Table.from_batches([batch for part in runs for batch in part]).sort_by("quotient")
    merged = pa.Table.from_batches(list(exact_copies.merge_filters(iter(rows.to_batches(max_chunksize=7)))))
    want = {value: n for value, n in Counter(np.concatenate(parts).tolist()).items() if n > 1}
    assert dict(zip(*(column.to_pylist() for column in merged.columns))) == want


def test_equal_fingerprints_of_different_texts_are_told_apart(spark, monkeypatch):
    few = lambda text: exact_copies.F.length(text).cast("long")
    monkeypatch.setattr(exact_copies.F, "xxhash64", few)
    rows = [(1, "aaa"), (2, "bbb"), (3, "aaa"), (4, "c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found_copies(docs) == plain_copies(rows)
