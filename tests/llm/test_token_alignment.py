"""Alignment of two tokenizers against both libraries and a plain count of links."""

from __future__ import annotations

import json
import os
from collections import Counter
from hashlib import sha256
from itertools import accumulate

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from branchlens.llm import token_alignment
from branchlens.llm.vocabulary import default_file, token_bytes
from tests.conftest import data_dir

ODD = [None, "", " ", "\n", "a\tb \x1c c\r\n;\r x", "it's  'll ▁x", "x  \n\n  y\n", "漢字 かな　カ", "<|endoftext|> <s> </s>",
       "é é\xa0\xa0b \x00", "🙂🙂 👩‍👩‍👧", "aaa" * 300, "ﬁ ½ ²", "same same same"]


def plain_groups(texts):
    """For each text the groups of ids that cover the same bytes; None without tokens."""
    first = Tokenizer.from_file(default_file())
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=token_alignment.piece_file())
    bytes_a = token_bytes(json.loads(open(default_file(), encoding="utf-8").read()))
    piece = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    for text in texts:
        a = first.encode(f" {text}", add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        spelled_a, spelled_b = [bytes_a[i] for i in a], [piece(i) for i in b]
        if not text or not b"".join(spelled_a) == b"".join(spelled_b) == f" {text}".encode():
            yield None
            continue
        ends_a, ends_b = (list(accumulate(map(len, x))) for x in (spelled_a, spelled_b))
        groups, from_a, from_b = [], 0, 0
        for end in sorted(set(ends_a) & set(ends_b)):
            to_a, to_b = ends_a.index(end) + 1, ends_b.index(end) + 1
            groups.append((a[from_a:to_a], b[from_b:to_b]))
            from_a, from_b = to_a, to_b
        yield groups


def plain_alignment(texts):
    aligned = list(plain_groups(texts))
    links = [Counter((x, y) for left, right in groups or [] for x in left for y in right) for groups in aligned]
    docs = Counter(pair for found in links for pair in found)
    best = Counter()
    for (a, _), n in docs.items():
        best[a] = max(best[a], n)
    for groups, found in zip(aligned, links):
        if groups is None:
            yield 0, 0, 0, 0, 0, 0, ""
            continue
        written = ";".join(f"{','.join(map(str, left))}|{','.join(map(str, right))}" for left, right in groups)
        yield (
            sum(len(left) for left, _ in groups), sum(len(right) for _, right in groups), len(groups), found.total(),
            sum(n for pair, n in found.items() if docs[pair] == best[pair[0]]), sum(docs[pair] * n for pair, n in found.items()),
            sha256(written.encode()).hexdigest(),
        )


@pytest.mark.parametrize("frequent", [token_alignment.FREQUENT_PAIRS, 300, 0])
def test_alignment_equals_a_plain_count(spark, monkeypatch, frequent):
    monkeypatch.setattr(token_alignment, "FREQUENT_PAIRS", frequent)
    docs = spark.read.parquet(os.path.join(data_dir("sf0.001"), "documents.parquet"))
    texts = ODD + [r.text[:4000] for r in docs.select("text").limit(60).collect()]
    rows = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "i long, t string, row int").repartition(4)
    found = {r[0]: tuple(r)[1:] for r in token_alignment.align_tokens(rows, "t", "i").collect()}
    assert found == dict(enumerate(plain_alignment(texts)))


def test_very_long_white_space_is_encoded():
    with open(default_file(), encoding="utf-8") as byte_file, open(token_alignment.piece_file(), "rb") as pieces:
        content, model = byte_file.read(), pieces.read()
    text = "\n" * 1_500_000 + "x"
    library = Tokenizer.from_str(content)
    found = token_alignment.Aligner(content, model).tokens([text])[0][0]
    assert found.tolist() == library.encode(f" {text}", add_special_tokens=False).ids


def test_an_empty_table_and_repeated_ids(spark):
    rows = spark.createDataFrame([(1, "a word"), (1, "a word"), (None, "a word")], "doc_id int, text string")
    assert token_alignment.align_tokens(rows.limit(0)).count() == 0
    assert [(r.count_sum, r.n_best) for r in token_alignment.align_tokens(rows).collect()] == [(6, 2)] * 3
