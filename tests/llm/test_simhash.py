"""Near-duplicate groups against all pairs, and the masks' promise."""

from __future__ import annotations

import os
from itertools import combinations

import numpy as np
import pytest
import xxhash

from branchlens.llm import simhash
from branchlens.llm.components import components
from tests.conftest import data_dir


def plain_fingerprint(text):
    words = [w for w in "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "").encode().split()]
    shingles = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits=4):
    """Smallest reachable id by comparing all pairs."""
    values = np.array(list(prints.values()), np.uint64)
    ids, group = list(prints), list(range(len(prints)))
    for i in range(len(ids)):
        for j in np.flatnonzero(np.bitwise_count(values ^ values[i]) <= max_bits).tolist():
            old, new = max(group[i], group[j]), min(group[i], group[j])
            group = [new if g == old else g for g in group]
    lowest = {}
    for i, g in zip(ids, group):
        lowest[g] = min(lowest.get(g, i), i)
    return {i: lowest[g] for i, g in zip(ids, group)}


def test_masks_leave_out_any_four_positions():
    masks = [m % 2**64 for m in simhash.covering_masks(4)]
    rng = np.random.default_rng(1)
    for _ in range(3000):
        places = sum(1 << int(p) for p in rng.choice(64, 4, replace=False))
        assert any(m & places == 0 for m in masks)


def test_matches_all_pairs_on_documents(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    got = {r.doc_id: (r.fingerprint % 2**64, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    prints = {r.doc_id: plain_fingerprint(r.text) for r in docs.collect()}
    groups = plain_groups(prints)
    assert got == {i: (prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("crowded", [1, 6, 4096])
def test_crowded_buckets_lose_no_link(spark, crowded):
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**63, 4)
    near = {int(c) ^ sum(1 << int(p) for p in rng.choice(63, rng.integers(0, 4), replace=False)) for c in centres for _ in range(12)}
    near |= {int(x) for x in rng.integers(0, 2**63, 20)}
    links = simhash.fingerprint_links(spark.createDataFrame([(x,) for x in near], "fingerprint long"), 4, crowded)
    roots = {r.node: r.root for r in components(links).collect()}
    want = plain_groups({x: x for x in sorted(near)})
    assert {x: roots.get(x, x) for x in near} == want
    assert all((r.a ^ r.b).bit_count() <= 4 for r in links.collect())


def test_odd_rows(spark):
    rows = [(5, "One two three four five."), (3, "one  TWO three\nfour five."), (None, "one two three four five."),
            (9, None), (8, ""), (8, ""), (7, "a" * 70000), (None, "words that stand alone here")]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, component_id string")
    got = {(r.doc_id, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {(5, 3), (3, 3), (None, 3), (9, 8), (8, 8), (7, 7), (None, None)}
    kept = simhash.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == [
        (0, "words that stand alone here"), (3, "one  TWO three\nfour five."), (7, "a" * 70000), (8, "")
    ]
    assert simhash.near_duplicates(docs.limit(0)).count() == 0
    assert simhash.keep_one_per_group(docs.limit(0)).count() == 0


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(1, 60)] + [(100, 99), (99, 100), (5, 5)]
    roots = {r.node: r.root for r in components(spark.createDataFrame(chain, "a long, b long")).collect()}
    assert roots == {i: 1 for i in range(1, 61)} | {99: 99, 100: 99}
