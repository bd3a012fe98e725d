"""Exact duplicates, found with counting quotient filters.

Each partition counts the fingerprints of its texts in a quotient filter: the
leading bits of a fingerprint (its quotient) name a run, and the run holds the
remaining bits in order, each with its count. Runs of the same quotient merge
without loss, whichever partitions they come from. Only texts whose fingerprint was
counted more than once are then compared byte by byte.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

SPACES = r"[\x20\x09-\x0D]+"
QUOTIENT_BITS = 12  # a task merges one run at a time: 1/4096 of all different fingerprints
REMAINDER_BITS = 64 - QUOTIENT_BITS
RUNS = "quotient int, remainders array<long>, counts array<long>"
PARTS = 1000  # of all copies; a group that holds more than one part is dealt over several tasks


def normalised(text: Column) -> Column:
    """The text with each run of white space as one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), SPACES, " ")


def add_up(fingerprints: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different fingerprints in order, each with the sum of its counts."""
    order = np.argsort(fingerprints, kind="stable")
    fingerprints, counts = fingerprints[order], counts[order]
    starts = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1])) if len(order) else order
    return fingerprints[starts], np.add.reduceat(counts, starts) if len(order) else counts


def to_runs(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
    """A filter as one row per quotient; the fingerprints must be in order."""
    quotients = (fingerprints >> np.uint64(REMAINDER_BITS)).astype(np.int32)
    starts = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1])) if len(quotients) else quotients
    offsets = pa.array(np.append(starts, len(quotients)), pa.int32())
    remainders = (fingerprints & np.uint64(2**REMAINDER_BITS - 1)).astype(np.int64)
    lists = [pa.ListArray.from_arrays(offsets, pa.array(values, pa.int64())) for values in (remainders, counts)]
    return pa.RecordBatch.from_arrays([pa.array(quotients[starts], pa.int32()), *lists], names=["quotient", "remainders", "counts"])


def from_runs(runs: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints and counts that rows of runs hold."""
    quotients, remainders, counts = runs.columns
    sizes = remainders.value_lengths().to_numpy()
    high = np.repeat(quotients.to_numpy().astype(np.uint64), sizes) << np.uint64(REMAINDER_BITS)
    return high | remainders.flatten().to_numpy().astype(np.uint64), counts.flatten().to_numpy()


def build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The filter of one partition's fingerprints; holds 8 bytes a row."""
    seen = [batch.column(0).to_numpy().view(np.uint64) for batch in batches]
    if seen:
        fingerprints = np.concatenate(seen)
        yield to_runs(*add_up(fingerprints, np.ones(len(fingerprints), np.int64)))


def merge_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Fingerprints counted more than once, from runs in the order of their quotients.

    Only the run that the next batch may continue is held back.
    """
    held = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def repeated(fingerprints: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        columns = [pa.array(x[counts > 1].view(np.int64)) for x in (fingerprints, counts)]
        return pa.RecordBatch.from_arrays(columns, names=["fingerprint", "copies"])

    for batch in batches:
        fingerprints, counts = add_up(*map(np.concatenate, zip(held, from_runs(batch))))
        if len(fingerprints):
            ended = fingerprints < (fingerprints[-1] >> np.uint64(REMAINDER_BITS) << np.uint64(REMAINDER_BITS))
            yield repeated(fingerprints[ended], counts[ended])
            held = fingerprints[~ended], counts[~ended]
    yield repeated(*held)


def repeated_fingerprints(fingerprints: DataFrame) -> DataFrame:
    """``fingerprint`` and ``copies`` of the values that a table's only column, a long, holds more than once."""
    runs = fingerprints.mapInArrow(build_filter, RUNS)
    return runs.repartition("quotient").sortWithinPartitions("quotient").mapInArrow(
        merge_filters, "fingerprint long, copies long"
    )


def join_spread(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, how: str, unique: str) -> DataFrame:
    """Join ``rows`` to stored ``groups`` of known ``size``, with large groups dealt over several tasks.

    A group gets as many tasks as it has thousandths of all grouped rows, so at most
    ``PARTS`` groups are large and their list can be broadcast.
    """
    total = groups.agg(F.sum(size)).first()[0] or 1
    parts = F.ceil(F.col(size) * PARTS / total).cast("int")
    large = groups.where(F.col(size) * PARTS > total).select(*keys, parts.alias("_parts"))
    part = F.when(F.col("_parts").isNull(), 0).otherwise(F.pmod(F.xxhash64(unique), F.col("_parts"))).cast("int")
    dealt = rows.join(F.broadcast(large), keys, "left").withColumn("_part", part).drop("_parts")
    each_part = F.explode(F.sequence(F.lit(0), F.when(F.col(size) * PARTS > total, parts - 1).otherwise(0)))
    return dealt.join(groups.withColumn("_part", each_part), [*keys, "_part"], how).drop("_part")


def find_copies(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """For each row its ``doc_id``, the id ``keep_id`` of the copy that stays, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal when their normalised forms are. Of equal texts the smallest id
    stays. Null and empty texts are equal. A row without an id stays only where
    no copy has one. Rows that repeat an id and its text count each, and all of them
    stay or go together. Other columns are not looked at; an empty table gives no
    rows. Texts of any length are compared whole; one text must fit in a task.
    """
    rows = docs.select(F.col(doc_id).alias("doc_id"), normalised(F.col(text)).alias("content"))
    rows = rows.withColumn("fingerprint", F.xxhash64("content"))
    known = stored(rows.select("doc_id", "fingerprint", F.sha2("content", 256).alias("text_sha256")), "text-fingerprints")
    repeated = stored(repeated_fingerprints(known.select("fingerprint")), "repeated-fingerprints")
    candidates = join_spread(rows, repeated, ["fingerprint"], "copies", "left_semi", "doc_id")
    # grouping by the text itself compares the bytes; copies within a task become one row before they are sent
    equal = candidates.groupBy("fingerprint", "content").agg(F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = stored(
        equal.where("group_size > 1").select("fingerprint", F.sha2("content", 256).alias("text_sha256"), "keep_id", "group_size"),
        "equal-texts",
    )
    joined = join_spread(known, groups, ["fingerprint", "text_sha256"], "group_size", "left", "doc_id")
    keep_id = F.when(F.col("group_size").isNull(), F.col("doc_id")).otherwise(F.col("keep_id"))
    return joined.select(
        "doc_id", keep_id.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256",
    )
