"""Near-duplicate documents by SimHash and covering locality-sensitive hashing.

A document's fingerprint is the bitwise majority over the hashes of its word
shingles. Fingerprints that differ in at most ``max_bits`` bits are linked, and
linked documents form a group.

Candidates come from bit masks built so that every possible difference is
covered: whichever ``max_bits`` positions differ, some mask leaves them all out.
So each linked pair agrees on the masked bits in at least one table, and no link
is missed. The candidates of a bucket are then compared by their bit distance.

Documents with equal fingerprints are merged beforehand, so copies cost one
entry however many there are. A bucket returns just enough links to connect its
members, not all pairs. Buckets too crowded to compare are split without loss:
two fingerprints within d bits share a value that is within d/2 bits of both,
and only a limited number of fingerprints are that close to one value.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.components import components
from branchlens.llm.storage import stored

BITS = 64
SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
CROWDED = 4096  # more distinct fingerprints in one bucket are split instead of compared
NO_ID = 2**62  # stand-ins for null ids start here, above all real ids


def text_fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash of one text; 0 for a text without words."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_digest
    hashes = b"".join(
        [digest(joined[a:b], SEED) for a, b in zip(starts[: len(words) - span].tolist(), ends[span:].tolist())]
    )
    by_byte = np.frombuffer(hashes, np.uint8).reshape(-1, 8)
    total = len(by_byte)
    ones = np.zeros(BITS, np.int64)
    for start in range(0, total, 65536):  # bounded memory for very long texts
        ones += np.unpackbits(by_byte[start : start + 65536], axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > total).tobytes(), "big", signed=True)


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """SimHash of a text column as a signed long; 0 for null, empty or blank texts."""

    def of_batch(texts: pa.Array) -> pa.Array:
        return pa.array([text_fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return F.arrow_udf(of_batch, "long")(text)


def covering_masks(max_bits: int = MAX_BITS) -> list[int]:
    """Masks such that any ``max_bits`` positions are all absent from one of them.

    Every position gets a non-zero vector of max_bits + 1 bits. The mask of a
    vector v has the positions whose vector shares an odd number of bits with v.
    Fewer vectors than dimensions leave some v that shares an even number with
    each of them, and its mask leaves all their positions out.
    """
    vectors = 2 ** (max_bits + 1) - 1
    odd = lambda v, position: ((position % vectors + 1) & v).bit_count() % 2
    return [_signed(sum(1 << p for p in range(BITS) if odd(v, p))) for v in range(1, vectors + 1)]


def _signed(value: int) -> int:
    return value - 2**BITS if value >> (BITS - 1) else value


def _nearby(radius: int) -> list[int]:
    """All bit patterns with at most ``radius`` ones."""
    return [_signed(sum(1 << p for p in ones)) for r in range(radius + 1) for ones in combinations(range(BITS), r)]


def bit_distance(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Differing bits of signed 64-bit values; counted unsigned, as signed counts leave out the sign."""
    return np.bitwise_count((one ^ other).view(np.uint64))


def connecting_links(members: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links within ``max_bits`` that connect the members as far as all such links would."""
    links, rest = [], members
    while len(rest) > 1:
        frontier, rest = [rest[0]], rest[1:]
        while frontier and len(rest):
            at = frontier.pop()
            near = bit_distance(rest, at) <= max_bits
            if near.any():
                links += [(int(at), int(x)) for x in rest[near]]
                frontier += list(rest[near])
                rest = rest[~near]
    return links


def _compare_buckets(max_bits: int):
    """Turn rows sorted by bucket into links, one bounded bucket at a time."""

    def links_of(buckets: tuple[np.ndarray, np.ndarray, np.ndarray]) -> Iterator[tuple[int, int]]:
        table, key, prints = buckets
        change = np.flatnonzero((table[1:] != table[:-1]) | (key[1:] != key[:-1])) + 1
        starts = np.concatenate(([0], change))
        sizes = np.diff(np.append(starts, len(key)))
        pairs = starts[sizes == 2]
        near = pairs[bit_distance(prints[pairs], prints[pairs + 1]) <= max_bits] if len(pairs) else pairs
        yield from zip(prints[near].tolist(), prints[near + 1].tolist())
        for start, size in zip(starts[sizes > 2].tolist(), sizes[sizes > 2].tolist()):
            yield from connecting_links(prints[start : start + size], max_bits)

    def as_batch(links: Iterator[tuple[int, int]]) -> pa.RecordBatch:
        found = sorted({(min(pair), max(pair)) for pair in links})
        columns = [pa.array([pair[side] for pair in found], pa.int64()) for side in (0, 1)]
        return pa.RecordBatch.from_arrays(columns, names=["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = tuple(batch.column(i).to_numpy(zero_copy_only=False) for i in range(3))
            if held is not None:
                rows = tuple(np.concatenate(both) for both in zip(held, rows))
            if not len(rows[0]):
                continue
            table, key, _ = rows
            other = np.flatnonzero((table != table[-1]) | (key != key[-1]))
            last = other[-1] + 1 if len(other) else 0  # the last bucket may go on in the next batch
            held = tuple(column[last:] for column in rows)
            if last:
                yield as_batch(links_of(tuple(column[:last] for column in rows)))
        if held is not None:
            yield as_batch(links_of(held))

    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, crowded: int = CROWDED) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints within ``max_bits`` of each other.

    ``prints`` has one long column ``fingerprint`` without repeats.
    """
    value = F.col("fingerprint")
    tables = [F.struct(F.lit(i).alias("bucket_table"), value.bitwiseAND(F.lit(mask)).alias("key"))
              for i, mask in enumerate(covering_masks(max_bits))]
    buckets = prints.select(F.explode(F.array(*tables)).alias("x"), value).select("x.*", "fingerprint")
    full = stored(
        buckets.groupBy("bucket_table", "key").agg(F.count("*").alias("n")).where(F.col("n") > crowded).drop("n"),
        "crowded-buckets",
    )
    dense = buckets.join(full, ["bucket_table", "key"], "left_semi").select("fingerprint").distinct()
    around = F.explode(F.array(*[F.lit(x) for x in _nearby((max_bits + 1) // 2)]))
    split = dense.select(F.lit(-1).alias("bucket_table"), around.alias("x"), value).select(
        "bucket_table", value.bitwiseXOR(F.col("x")).alias("key"), "fingerprint"
    )
    rows = buckets.join(full, ["bucket_table", "key"], "left_anti")
    if not full.isEmpty():
        rows = rows.unionByName(split)
    grouped = rows.repartition("bucket_table", "key").sortWithinPartitions("bucket_table", "key")
    return grouped.mapInArrow(_compare_buckets(max_bits), "a long, b long").distinct()


def _key(doc_id: str, text: str) -> Column:
    """The document's id; for a null id a stand-in made from the text, above all real ids."""
    return F.coalesce(F.col(doc_id), F.xxhash64(text).bitwiseAND(F.lit(NO_ID - 1)) + NO_ID)


def _grouped(docs: DataFrame, doc_id: str, text: str, shingle_words: int, max_bits: int) -> DataFrame:
    """key, fingerprint and first_key (smallest key of the group) for every row."""
    prints = docs.select(_key(doc_id, text).alias("key"), fingerprint(F.col(text), shingle_words).alias("fingerprint"))
    prints = stored(prints, "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    links = stored(fingerprint_links(first.select("fingerprint"), max_bits), "fingerprint-links")
    roots = components(links).withColumnRenamed("node", "fingerprint")
    rooted = first.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    smallest = rooted.groupBy("root").agg(F.min("first").alias("first_key"))
    groups = rooted.join(smallest, "root").select("fingerprint", "first_key")
    return prints.join(groups, "fingerprint")


def near_duplicates(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Fingerprint and group of every document.

    Returns one row per input row: ``doc_id``, ``fingerprint`` (signed long) and
    ``component_id``, the smallest id reachable over links, its own included.
    Texts without words have fingerprint 0 and are linked like any other. Rows
    with a null id take part; a group of only such rows has a null
    ``component_id``. Ids are below 2**62. An empty table gives an empty result.
    """
    real = lambda name: F.when(F.col(name) < NO_ID, F.col(name))
    return _grouped(docs, doc_id, text, shingle_words, max_bits).select(
        real("key").alias("doc_id"), "fingerprint", real("first_key").alias("component_id")
    )


def keep_one_per_group(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_bits: int = MAX_BITS,
) -> DataFrame:
    """Keep one document of each near-duplicate group, the one with the smallest id; same columns.

    Rows with a null id count as after all others. Of repeated rows one stays.
    """
    first = _grouped(docs, doc_id, text, shingle_words, max_bits).select(F.col("first_key").alias("__key")).distinct()
    keyed = docs.withColumn("__key", _key(doc_id, text))
    return keyed.join(stored(first, "kept-documents"), "__key", "left_semi").dropDuplicates(["__key"]).drop("__key")
