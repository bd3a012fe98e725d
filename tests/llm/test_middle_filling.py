"""Fill-in-the-middle against a plain version text by text, and exact restoring."""

from __future__ import annotations

import os
import re
from hashlib import sha256

from pyspark.sql import functions as F

from branchlens.llm import middle_filling
from tests.conftest import data_dir

ODD = [None, "", "\n", "\n\n\n", "one", "one\n", "a\r\nb\rc\n\nd", "has <P> inside\nx", "<S", "x\n<M>", "P>\nS>\n<", "é漢🙂\n" * 3,
       "<\n<P\n<S\nM>\n>", "long line\n" * 100_000]


def plain_fill(key, text, seed, rate, suffix_first_rate):
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    digest = sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    h = [int(digest[8 * i : 8 * i + 8], 16) for i in range(4)]
    start, end = sorted((h[0] % (len(units) + 1), h[1] % (len(units) + 1)))
    prefix, middle, suffix = ("".join(part) for part in (units[:start], units[start:end], units[end:]))
    if not text or any(sign in text for sign in ("<P>", "<S>", "<M>")) or h[2] % 100 >= rate:
        return len(units), "plain", None, None, text
    if h[3] % 100 < suffix_first_rate:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def check(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "i long, t string").repartition(3)
    done = docs.withColumn("done", middle_filling.fill_in_middle(F.col("t"), F.col("i"), **settings))
    forms = set()
    for r in done.withColumn("back", middle_filling.restore(F.col("done.text"), F.col("done.form"))).collect():
        values = {"seed": 7, "rate": 100, "suffix_first_rate": 50} | settings
        assert tuple(r.done) == plain_fill(r.i, r.t, **values)
        assert r.back == (r.t or "")
        forms.add(r.done.form)
    return forms


def test_equals_a_plain_version_and_restores(spark, monkeypatch):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    rows += [(1000 + 20 * i + j, text) for i, text in enumerate(ODD) for j in range(12)] + [(None, "a\nb\nc"), (None, None)]
    assert check(spark, rows) == {"plain", "psm", "spm"}
    assert check(spark, rows[:150], seed=3, rate=0) == {"plain"}
    assert check(spark, rows[:150], rate=60, suffix_first_rate=0) == {"plain", "psm"}


def test_an_empty_table_gives_no_rows(spark):
    assert check(spark, []) == set()


def test_slices_cover_each_text_once(monkeypatch):
    monkeypatch.setattr(middle_filling, "SLICE_BYTES", 10)
    texts = middle_filling.pa.array(["a" * 4, "b" * 6, "c", "", "d" * 30, "e", ""])
    cut = [texts[at].to_pylist() for at in middle_filling.slices(texts)]
    assert [t for part in cut for t in part] == texts.to_pylist()
    assert [len(part) for part in cut] == [2, 2, 1, 2]
