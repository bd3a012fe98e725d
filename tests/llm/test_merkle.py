"""Merkle fingerprints: equality, likeness and places of edits."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from branchlens.llm import merkle

PARTS = ["".join(chr(97 + (i * k) % 26) for k in range(200)) for i in (3, 5, 7, 11)]


def fingerprints(spark, texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    made = rows.select("i", merkle.fingerprint_text(merkle.merkle_tree(F.col("text"))).alias("f"))
    return [r.f for r in made.orderBy("i").collect()]


def compared(spark, pairs):
    """Likeness and places of edits, from stored fingerprints alone."""
    texts = fingerprints(spark, [text for pair in pairs for text in pair])
    rows = spark.createDataFrame([(i, *texts[2 * i : 2 * i + 2]) for i in range(len(pairs))], "i int, x string, y string")
    trees = rows.select("i", merkle.read_fingerprint(F.col("x")).alias("x"), merkle.read_fingerprint(F.col("y")).alias("y"))
    found = merkle.changed_paragraphs(F.col("x"), F.col("y"))
    got = trees.select("i", merkle.likeness(F.col("x"), F.col("y")).alias("near"), found.alias("edits")).orderBy("i").collect()
    return [(r.near, [tuple(e) for e in r.edits]) for r in got]


def test_different_texts_have_different_roots(spark):
    texts = ["", "\n", "\n\n", "\n\n\n", "a", "a\n", "a\n\nb", "a\nb", "a\n \nb", "ab", "a\n\n\nb", "é", "x" * 90000, "漢" * 70]
    found = fingerprints(spark, [*texts, None, "a\nb"])
    assert len({f.split("|")[0] for f in found}) == len(texts)
    assert found[-2] == found[0] and found[-1] == found[texts.index("a\nb")]


def test_stored_fingerprints_locate_edits(spark):
    a, b, c, d = PARTS
    pairs = [
        (f"{a}\n{b}\n\n{c}", f"{a}\n{b}\n\n{c}", 1.0, []), (f"{a}\n{b}\n\n{c}", f"{a}\n{d}\n\n{c}", 0.67, [(0, 1)]),
        (f"{a}\n{b}\n\n{c}", f"{a}\n{b}", 0.8, [(1, 0)]), (a, d, 0.0, [(0, 0)]), ("", None, 1.0, []), ("", a, 0.0, [(0, 0)]),
        (f"{a}\n\n{b}", f"{b}\n\n{a}", 1.0, [(0, 0), (1, 0)]),
    ]
    got = compared(spark, [pair[:2] for pair in pairs])
    assert [(round(near, 2), edits) for near, edits in got] == [pair[2:] for pair in pairs]


def test_small_edits_keep_the_likeness_high(spark):
    chance = random.Random(3)
    words = ["".join(chance.choices("abdeiklmnorst", k=chance.randint(2, 9))) for _ in range(2000)]
    text, half = " ".join(words), " ".join(words[:1000])
    other = " ".join("".join(chance.choices("abdeiklmnorst", k=6)) for _ in range(2000))
    edited = [f"x{text}", text.replace(words[50], "new", 1), half + other[: len(half)], other]
    near = [near for near, _ in compared(spark, [(text, e) for e in edited])]
    assert near[0] > 0.98 and near[1] > 0.98 and 0.4 < near[2] < 0.6 and near[3] < 0.05
