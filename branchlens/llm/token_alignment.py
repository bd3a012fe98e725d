"""Alignment of two tokenizers: which tokens of one stand where tokens of the other do.

Byte offsets where tokens of both end cut them into groups, and all tokens of a
group are linked. Most groups hold one token of each, which then have the same bytes.
An identity map from byte-level ids to ids with the same bytes makes these links
countable in one vector as long as the vocabulary. Only the other links are counted
as pairs.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from branchlens.llm.batches import text_slices
from branchlens.llm.storage import stored
from branchlens.llm.vocabulary import WORD, Vocabulary, default_file

SPACE_SIGN = "▁"
SLICE_CHARS = 2_000_000  # text aligned at once; a longer text is aligned alone
FREQUENT_PAIRS = 500_000  # pairs that make up more than such a share of all links are looked up in memory
COUNTS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
LINKS = ["same", "same_times", "pairs", "pair_times"]
ALIGNED = """row long, doc_id {id}, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string,
    same array<int>, same_times array<int>, pairs array<long>, pair_times array<int>"""


def piece_file() -> str:
    """The vocabulary of pieces in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def places(sizes: np.ndarray) -> np.ndarray:
    """The place of each item within its group, for groups of these sizes in a row."""
    return np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)


class Aligner:
    """Aligns the byte-level tokens (A) and the pieces (B) of texts; both vocabularies have fewer than 65,536 tokens."""

    def __init__(self, byte_level: str, pieces: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        self._byte_level = byte_level
        ids = Vocabulary(byte_level).ids
        self.first = Encoding("byte level", pat_str=WORD, mergeable_ranks=ids, special_tokens={})
        self.second = SentencePieceProcessor(model_proto=pieces)
        names = [self.second.id_to_piece(i) for i in range(self.second.get_piece_size())]
        is_byte = list(map(self.second.is_byte, range(len(names))))
        self.bytes_b = [
            bytes([int(name[3:5], 16)]) if single else name.replace(SPACE_SIGN, " ").encode()
            for name, single in zip(names, is_byte)
        ]
        # of two pieces with the same bytes the one that isn't a fallback for a single byte
        by_bytes = {self.bytes_b[i]: i for i in sorted(range(len(names)), key=lambda i: not is_byte[i])}
        size = max(ids.values()) + 1
        self.same, self.length_a = np.full(size, -1), np.zeros(size, np.int64)
        for token, i in ids.items():
            self.same[i], self.length_a[i] = by_bytes.get(token, -1), len(token)
        self.length_b = np.array(list(map(len, self.bytes_b)))
        # every id as text with each sign that can follow it
        self._written = pa.array([f"{i}{sign}" for sign in ",|;" for i in range(max(size, len(names)))])

    def _first_ids(self, text: str) -> np.ndarray:
        try:
            return self.first.encode_to_numpy(text, disallowed_special=()).astype(np.int64)
        except ValueError:  # a run of white space too long for this library's word pattern
            from tokenizers import Tokenizer

            other = Tokenizer.from_str(self._byte_level)
            other.encode_special_tokens = True
            return np.array(other.encode(text, add_special_tokens=False).ids)

    def tokens(self, texts: list[str]) -> list[tuple[np.ndarray, np.ndarray]]:
        """Ids of both kinds for each text after a space; none for an empty text or one that the pieces don't spell."""
        none, found = np.zeros(0, np.int64), []
        for text, b in zip(texts, self.second.encode(texts, num_threads=1)):
            spelled = text and b"".join(map(self.bytes_b.__getitem__, b)) == f" {text}".encode()
            found.append((self._first_ids(f" {text}"), np.array(b)) if spelled else (none, none))
        return found

    def align(self, texts: list[str]) -> dict[str, list | np.ndarray | tuple]:
        """Numbers and digest for each text, and its distinct links with how often each occurs."""
        found = self.tokens(texts)
        (a, n_a), (b, n_b) = ((np.concatenate(x), np.array(list(map(len, x)))) for x in zip(*found))
        ends_a, ends_b = np.cumsum(self.length_a[a]), np.cumsum(self.length_b[b])
        cuts, last_a, last_b = np.intersect1d(ends_a, ends_b, assume_unique=True, return_indices=True)
        size_a, size_b = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
        text_of = np.repeat(np.arange(len(texts)), n_a)[last_a]

        # groups of one token each, then all pairs within the others
        single = (size_a == 1) & (size_b == 1)
        left, right, owner = a[last_a[single]], b[last_b[single]], text_of[single]
        wide = np.flatnonzero(~single)
        pairs = size_a[wide] * size_b[wide]
        group, place = np.repeat(wide, pairs), places(pairs)
        left = np.append(left, a[last_a[group] - place // size_b[group]])
        right = np.append(right, b[last_b[group] - place % size_b[group]])
        owner = np.append(owner, text_of[group])
        same = self.same[left] == right
        counts = lambda of, minimum=len(texts): np.bincount(of, minlength=minimum)
        return {
            "n_a": n_a, "n_b": n_b, "n_groups": counts(text_of), "n_links": counts(owner),
            "groups_sha256": self._digests(a, b, size_a, size_b, n_a + n_b),
            "same": distinct(owner[same], left[same], len(texts)),
            "pairs": distinct(owner[~same], left[~same] << 16 | right[~same], len(texts)),
        }

    def _digests(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray, tokens: np.ndarray) -> list[str]:
        """Digest of each text's groups, written as a1,a2|b1;a3|b2,b3."""
        sizes = np.stack([size_a, size_b], 1).ravel()
        is_a = np.repeat(np.arange(len(sizes)) % 2 == 0, sizes)
        ids, sign = np.empty(len(is_a), np.int64), np.zeros(len(is_a), np.int64)
        ids[is_a], ids[~is_a] = a, b
        sign[np.cumsum(sizes) - 1] = np.arange(len(sizes)) % 2 + 1
        written = self._written.take(pa.array(ids + sign * (len(self._written) // 3)))
        ends = np.append(0, np.cumsum(tokens))
        _, offsets, signs = written.buffers()
        at = np.frombuffer(offsets, np.int32)[ends] if len(ids) else ends
        return [sha256(signs[start : end - 1]).hexdigest() if end > start else "" for start, end in zip(at.tolist(), at[1:].tolist())]


def distinct(owner: np.ndarray, values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values below 2**32 of each owner, how often each occurs, and where each owner's begin."""
    keys, times = np.unique(owner << 32 | values, return_counts=True)
    return keys & (2**32 - 1), times, np.searchsorted(keys >> 32, np.arange(size + 1))


def align_documents(docs: DataFrame, text: str, doc_id: str, byte_level: str, pieces: bytes) -> DataFrame:
    """Alignment of each row's text: digest, numbers, and its distinct links with how often each occurs."""
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner = Aligner(byte_level, pieces)
        for batch in batches:
            for start, texts in text_slices(batch.column(2), SLICE_CHARS):
                done = aligner.align(texts)
                columns = [*batch.slice(start, len(texts)).columns[:2], *(pa.array(done[name]) for name in COUNTS)]
                for name, kind in (("same", pa.int32()), ("pairs", pa.int64())):
                    values, times, offsets = done[name]
                    offsets = pa.array(offsets, pa.int32())
                    columns += [pa.ListArray.from_arrays(offsets, pa.array(x, k)) for x, k in ((values, kind), (times, pa.int32()))]
                yield pa.RecordBatch.from_arrays(columns, names=["row", "doc_id", *COUNTS, *LINKS])

    return rows.mapInArrow(run, ALIGNED.format(id=rows.schema["doc_id"].dataType.simpleString()))


def same_counts(aligned: DataFrame, size: int) -> DataFrame:
    """For each id ``a`` linked to its own bytes, the number ``docs`` of documents that hold the link."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        found = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array(found, pa.int32()), pa.array(held[found])], names=["a", "docs"])

    return aligned.select("same").mapInArrow(run, "a int, docs long").groupBy("a").agg(F.sum("docs").alias("docs"))


def score_links(aligned: DataFrame, same: np.ndarray, best: np.ndarray, frequent: np.ndarray, counts: np.ndarray) -> DataFrame:
    """Add up ``count_sum`` and ``n_best`` over each row's links, but for the pairs not in ``frequent``, which are returned."""
    kept = ["row", "doc_id", *COUNTS]
    kinds = {f.name: f.dataType.simpleString() for f in aligned.schema}
    schema = ", ".join(f"{name} {kinds[name]}" for name in kept)
    schema += ", n_best long, count_sum long, rare array<struct<pair: long, times: int>>"

    def sums(owner: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
        total = np.zeros(size, np.int64)
        np.add.at(total, owner, values)
        return total

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = lambda name: batch.column(batch.schema.get_field_index(name))
            flat = lambda name: column(name).flatten().to_numpy()
            owners = lambda name: np.repeat(np.arange(len(batch)), column(name).value_lengths().to_numpy())
            ids, times, owner = flat("same"), flat("same_times"), owners("same")
            count_sum = sums(owner, same[ids] * times, len(batch))
            n_best = sums(owner, (same[ids] == best[ids]) * times, len(batch))
            pairs, times, owner = flat("pairs"), flat("pair_times"), owners("pairs")
            at = np.minimum(np.searchsorted(frequent, pairs), max(len(frequent) - 1, 0))
            known = frequent[at] == pairs if len(frequent) else np.zeros(len(pairs), bool)
            docs = counts[at[known]]
            count_sum += sums(owner[known], docs * times[known], len(batch))
            n_best += sums(owner[known], (docs == best[pairs[known] >> 16]) * times[known], len(batch))
            rest = pa.StructArray.from_arrays([pa.array(pairs[~known]), pa.array(times[~known])], names=["pair", "times"])
            offsets = np.append(0, np.cumsum(np.bincount(owner[~known], minlength=len(batch))))
            rare = pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), rest)
            columns = [column(name) for name in kept] + [pa.array(n_best), pa.array(count_sum), rare]
            yield pa.RecordBatch.from_arrays(columns, names=[*kept, "n_best", "count_sum", "rare"])

    return aligned.mapInArrow(run, schema)


def align_tokens(
    docs: DataFrame, text: str = "text", doc_id: str = "doc_id", byte_file: str | None = None, pieces: str | None = None
) -> DataFrame:
    """Align the byte-level tokens (A) and the pieces (B) of each text, put after a space.

    Returns one row per row of ``docs``: ``doc_id``, numbers of tokens ``n_a`` and
    ``n_b``, ``n_groups``, ``n_links``, ``n_best`` (links that no other link of the same
    A token exceeds in documents), ``count_sum`` (documents of all links) and
    ``groups_sha256``, the digest of the groups written as ``a1,a2|b1;a3|b2,b3``.

    Null and empty texts, and those whose pieces don't spell them, have no tokens:
    zeros and an empty digest. Repeated rows count each, and an id may be null or
    repeat. Other columns are not looked at; an empty table gives no rows. Texts of any
    length are aligned whole; the longest must fit in a task several times.
    """
    with open(byte_file or default_file(), encoding="utf-8") as file:
        byte_level = file.read()
    with open(pieces or piece_file(), "rb") as file:
        piece_model = file.read()
    size = max(Vocabulary(byte_level).ids.values()) + 1
    aligned = stored(align_documents(docs, text, doc_id, byte_level, piece_model), "aligned-tokens")
    held = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    held = stored(held.withColumn("a", F.shiftright("pair", 16).cast("int")), "token-pairs")

    # vectors as long as the vocabulary, and at most FREQUENT_PAIRS pairs
    same, best = np.zeros(size, np.int64), np.zeros(size, np.int64)
    for row in same_counts(aligned, size).toArrow().to_pylist():
        same[row["a"]] = best[row["a"]] = row["docs"]
    for row in held.groupBy("a").agg(F.max("docs").alias("docs")).toArrow().to_pylist():
        best[row["a"]] = max(best[row["a"]], row["docs"])
    total = held.agg(F.sum("docs")).first()[0] or 0
    often = F.col("docs") * FREQUENT_PAIRS > total
    frequent = held.where(often).select("pair", "docs").toArrow().sort_by("pair")
    scored = score_links(aligned, same, best, *(frequent[name].to_numpy() for name in ("pair", "docs")))
    scored = stored(scored, "scored-tokens")

    # of the other pairs none has more than a small share of the links
    best_of = docs.sparkSession.createDataFrame(pa.table({"a": np.arange(size, dtype=np.int32), "best": best}))
    others = held.where(~often).join(F.broadcast(best_of), "a").select("pair", "docs", (F.col("docs") == F.col("best")).alias("is_best"))
    rare = scored.select("row", F.inline("rare")).join(others, "pair").groupBy("row").agg(
        F.sum(F.col("docs") * F.col("times")).alias("more_sum"), F.sum(F.when(F.col("is_best"), F.col("times"))).alias("more_best")
    )
    total_of = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return scored.join(rare, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", total_of("n_best", "more_best"), total_of("count_sum", "more_sum"), "groups_sha256"
    )
