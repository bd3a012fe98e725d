"""Quality rules against plain Python, and boilerplate across documents."""

from __future__ import annotations

import os
import random
import re

from pyspark.sql import functions as F

from branchlens.llm import quality_rules
from tests.conftest import data_dir

FIELDS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def plain_measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for places in seen.values() if len(places) > 1 for i in places for k in range(8)}
    n = len(words)
    return (n, sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            n < 20 or 100 * len(covered) > 30 * n)


def test_measures_equal_plain_python(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    extra = [None, "", " \n ", "a b c d e f g h a b c d e f g h", "x " * 50, "é ü 漢\x0b\x0cz\r\n\nq\nq \nq", "a\n" * 30,
             "1 2 3 4 5 6 7 8 9 1 2 3 4 5 6 7 8 9 0", "w" * 90000]
    odd = spark.createDataFrame([(-i - 1, t, None) for i, t in enumerate(extra)], "doc_id long, text string, source string")
    rows = docs.select("doc_id", "text", "source").unionByName(odd)
    got = {r.doc_id: tuple(r.quality[f] for f in FIELDS) for r in quality_rules.check_quality(rows).collect()}
    assert got == {r.doc_id: plain_measures(r.text) for r in rows.collect()}


def own_words(i):
    return " ".join(f"w{i}x{k}" for k in range(25))


def test_lines_shared_by_many_documents_are_removed(spark):
    """Made-up sites: one shows the same banner everywhere, the other has many copies of one text."""
    banner = "Subscribe to our letter and never miss a thing about us"
    rows = [(i, f"{banner}\n{own_words(i)}", "a", "x") for i in range(30)]
    rows += [(100 + i, f"{banner}\n {banner.upper()}\n{i} only a few more", "a", "x") for i in range(3)]
    rows += [(200 + i, own_words(0) + "\n" + own_words(1), "b", "x") for i in range(40)]
    rows += [(300, banner + own_words(300), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality string")
    checked = quality_rules.check_quality(docs, max_documents=10, max_share=0.1)
    kept = {r.doc_id: r.quality.kept for r in checked.collect()}
    assert kept == {i: not 100 <= i < 200 for i in kept}
    texts = {r.doc_id: r.quality.clean_text for r in checked.collect()}
    assert texts[3] == own_words(3) and texts[200] == own_words(0) + "\n" + own_words(1)


def test_different_texts_of_the_same_words_count_each(spark):
    """Made-up sites: long texts of few words under one banner, and copies of one text with an edit each."""
    banner, pick = "Subscribe to our letter and never miss a thing about us", random.Random(5)
    text = lambda: [f"word{pick.randrange(300)}" for _ in range(400)]
    rows = [(i, banner + "\n" + " ".join(text()), "a") for i in range(150)]
    copied = text()
    for i in range(150):
        copied[pick.randrange(200)] = f"edit{i}"
        rows.append((1000 + i, " ".join(copied[:200]) + "\n" + " ".join(copied[200:]), "b"))
        copied = [w if not w.startswith("edit") else "word" for w in copied]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for r in quality_rules.check_quality(docs).collect():
        assert r.quality.clean_text == (r.text.split("\n")[1] if r.source == "a" else r.text)


def test_pages_that_share_most_of_their_text_count_each(spark):
    """Made-up pages with 200 words of shared lines and some of their own."""
    shared = "\n".join(own_words(1000 + i) for i in range(8))[:1400]
    pages = [(i, f"{shared}\n" + " ".join(f"page{i}word{j}" for j in range(25 if i < 400 else 60)), "few" if i < 400 else "more") for i in range(800)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    for r in quality_rules.check_quality(docs).collect():
        assert r.quality.clean_text == r.text.split("\n")[-1] and r.quality.kept


def test_common_lines_equal_a_plain_count(spark):
    """Made-up pages without copies, with lines drawn from a few."""
    pick, lines = random.Random(9), [own_words(i) for i in range(30)]
    pages = [(i, "\n".join([*pick.sample(lines, pick.randrange(9)), own_words(100 + i)]), f"host{i % 3}") for i in range(240)]
    docs = spark.createDataFrame(pages, "doc_id long, text string, source string")
    found = {r.host: set(r.lines) for r in quality_rules.boilerplate_lines(docs, max_documents=10, max_share=0.15).collect()}
    hashes = {r.line: r.key for r in spark.createDataFrame([(x,) for x in lines], "line string").withColumn("key", quality_rules.line_key(F.col("line"))).collect()}
    for host in ("host0", "host1", "host2"):
        texts = [text.split("\n") for _, text, of in pages if of == host]
        held = {line: sum(line in text for text in texts) for line in lines}
        assert found[host] == {hashes[line] for line, n in held.items() if n > max(10, 0.15 * len(texts))}


def test_keep_good_returns_the_same_columns(spark):
    rows = [(1, own_words(1), "a", 7), (1, own_words(1), "a", 7), (None, own_words(2), None, None), (3, "short", "a", 0), (4, None, "a", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, quality int")
    good = quality_rules.keep_good(docs)
    assert good.columns == docs.columns
    assert sorted(tuple(r)[::3] for r in good.collect() if r.doc_id) == [(1, 7), (1, 7)] and good.count() == 3
    assert quality_rules.keep_good(docs.limit(0)).count() == 0
