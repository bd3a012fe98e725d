"""Encoding against the tokenizers library, decoding as a round trip, piece counts against a greedy search."""

from __future__ import annotations

import os
import random

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from branchlens.llm import bpe, wordpieces
from branchlens.llm.vocabulary import Vocabulary, default_file
from tests.conftest import data_dir

ODD = [None, "", " ", "a", "aaaaaaaaaaaaaaa", " " * 400, "a<|endoftext|>b <|endoftext|>", "x\x1c y\x00�", "½²³ Ⅻ é",
       "the" * 3000, "z" * 20001, "🎉👩‍👩‍👧 漢字 don't\r\n\t\n x", "don't we'll I'M"]


def mixed_texts(count):
    """Made-up texts from signs that merge in many ways."""
    rng = random.Random(3)
    return ["".join(rng.choices("abn ehtisonr\n.,'’é漢🙂1290\t_", k=150)) for _ in range(count)]


def test_encoding_equals_the_library_and_decodes(spark):
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    texts = ODD + mixed_texts(800) + [r.text for r in docs.collect()]
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string").repartition(4)
    coded = rows.withColumn("ids", bpe.encode(F.col("text"))).withColumn("back", bpe.decode(F.col("ids")))
    coded = coded.withColumn("both", bpe.encode_and_decode(F.col("text")))
    got = {r.i: r for r in coded.withColumn("n", bpe.token_count(F.col("ids"))).collect()}
    library = Tokenizer.from_file(default_file())
    for i, text in enumerate(texts):
        want = library.encode(text or "", add_special_tokens=False).ids
        assert np.frombuffer(got[i].ids, "<u4").tolist() == want
        assert got[i].n == len(want)
        assert tuple(got[i].both) == (got[i].ids, got[i].back)
        assert got[i].back == library.decode(want, skip_special_tokens=False) == (text or "")


def test_forgetting_words_changes_nothing(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 2000)
    with open(default_file(), encoding="utf-8") as file:
        content = file.read()
    encoder, library = bpe.Encoder(Vocabulary(content)), Tokenizer.from_file(default_file())
    for text in mixed_texts(50):
        assert np.frombuffer(encoder.encode([text])[0], "<u4").tolist() == library.encode(text).ids
        assert len(encoder.known) < 100


def test_only_failing_words_are_merged(monkeypatch):
    with open(default_file(), encoding="utf-8") as file:
        encoder = bpe.Encoder(Vocabulary(file.read()))
    merged = []
    exact = encoder.merge
    monkeypatch.setattr(encoder, "merge", lambda words: merged.extend(words) or exact(words))
    encoder.encode(["the house of the rising sun thwhouing"])
    assert b" house" not in merged and len(merged) <= 1


def greedy_pieces(word, pieces):
    count = 0
    while word:
        size = next((n for n in range(len(word), 0, -1) if word[:n] in pieces), 1)
        word, count = word[size:], count + 1
    return count


def test_piece_counts_equal_a_greedy_search():
    rng = random.Random(4)
    for _ in range(60):
        pieces = {bytes(rng.choices(b"ab", k=rng.randint(1, 6))) for _ in range(8)}
        counter = wordpieces.PieceCounter(sorted(pieces))
        for _ in range(60):
            word = bytes(rng.choices(b"abc", k=rng.randint(0, 14)))
            assert counter.count(word) == greedy_pieces(word, pieces)


def test_piece_counts_of_texts(spark):
    with open(default_file(), encoding="utf-8") as file:
        vocabulary = Vocabulary(file.read())
    texts = ODD + mixed_texts(40)
    rows = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    got = {r.i: (r.c.n_words, r.c.n_tokens) for r in rows.select("i", wordpieces.piece_counts(F.col("text")).alias("c")).collect()}
    for i, text in enumerate(texts):
        if text and len(text) > 5000:
            continue
        words = vocabulary.words(text or "")
        counts = [greedy_pieces(w.encode(), vocabulary.ids) if isinstance(w, str) else 1 for w in words]
        assert got[i] == (len(words), sum(counts))
    assert rows.limit(0).select(wordpieces.piece_counts(F.col("text"))).count() == 0
