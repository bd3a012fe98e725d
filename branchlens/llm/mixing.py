"""Mixing document sources to target weights, in shards of equal make-up.

Every source has a target number of words. Its documents are dealt into blocks
in a fixed random order; whole passes over all blocks and a part of another one
fill the target. How many blocks of each source a shard gets is drawn by a
splitting tree: the quotas are divided between the two halves of the shards by a
multivariate hypergeometric draw, and so on down to single shards. So the quotas
hold exactly, shards don't overlap, and each looks like a random sample of the
mix. Any shard's way down the tree can be worked out alone, so shards are planned
in parallel. Rows are then shuffled within their shard.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from branchlens.llm.storage import stored

WEIGHTS = (1, 2, 3)  # given to the sources in order, over and over
MAX_PASSES = 3
BLOCKS = 4096  # blocks per source, at least
SHARD_WORDS = 4_000_000  # some 25 MB of text; a task later reads a shard at once
SEED = 7


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit("[^ \\t-\\r]+")), F.lit(0)).cast("long")


def _in_order(sources: Iterable[str | None]) -> list[str | None]:
    """Sources in code-point order, null last."""
    return sorted(sources, key=lambda name: (name is None, name or ""))


def source_targets(sizes: dict, weights: tuple = WEIGHTS, max_passes: int = MAX_PASSES) -> dict:
    """Target words per source.

    Sources in code-point order, null last, get the weights in turn and share the
    sum of all sizes by them. No target exceeds ``max_passes`` times its source;
    what that leaves over is shared again among the others.
    """
    order = _in_order(sizes)
    weight = {name: weights[i % len(weights)] for i, name in enumerate(order)}
    targets: dict = {}
    left, open_ = float(sum(sizes.values())), list(order)
    while open_:
        total = sum(weight[name] for name in open_)
        share = {name: left * weight[name] / total for name in open_}
        over = [name for name in open_ if share[name] > max_passes * sizes[name]]
        if not over:
            return targets | share
        for name in over:
            targets[name] = float(max_passes * sizes[name])
            left -= targets[name]
        open_ = [name for name in open_ if name not in over]
    return targets


def choose_blocks(sizes: np.ndarray, target: float) -> np.ndarray:
    """How often to take each block, in the order given, to fill the target as far as possible.

    After whole passes, blocks are taken while they fit. Then one of them may be
    exchanged for a larger one that was left out, if that fills the gap better.
    """
    total = int(sizes.sum())
    passes = int(target // total) if total else 0
    left, extra = target - passes * total, np.zeros(len(sizes), np.int64)
    for i, size in enumerate(sizes.tolist()):
        if 0 < size <= left:
            extra[i] = 1
            left -= size
    inside, outside = np.flatnonzero(extra), np.flatnonzero((extra == 0) & (sizes > 0))
    if len(inside) and len(outside):
        outside = outside[np.argsort(sizes[outside], kind="stable")]
        room = sizes[inside] + left
        best = np.searchsorted(sizes[outside], room, side="right") - 1
        gap = np.where(best >= 0, room - sizes[outside[best]], np.inf)
        if gap.min() < left:
            swap = int(gap.argmin())
            extra[inside[swap]], extra[outside[best[swap]]] = 0, 1
    return passes + extra


def shard_quota(shard: int, shards: int, quotas: list[int], seed: int = SEED) -> tuple[np.ndarray, np.ndarray]:
    """First block draw and number of draws per source that one shard gets."""
    first, count = np.zeros(len(quotas), np.int64), np.array(quotas, np.int64)
    low, high = 0, shards
    while high - low > 1:
        middle = (low + high) // 2
        draws = int(count.sum()) * (middle - low) // (high - low)
        lower = np.random.default_rng([seed, low, high]).multivariate_hypergeometric(count, draws, method="marginals")
        if shard < middle:
            count, high = lower, middle
        else:
            first, count, low = first + lower, count - lower, middle
    return first, count


def plan_mix(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    weights: tuple = WEIGHTS,
    max_passes: int = MAX_PASSES,
    shard_words: int = SHARD_WORDS,
    seed: int = SEED,
) -> tuple[DataFrame, DataFrame, int]:
    """Plan a mix. Returns the sized documents, the blocks with their shards, and the blocks per source.

    Documents: ``doc_id``, ``source``, ``size`` in words and ``block``. Blocks:
    ``source``, ``block``, ``source_size``, ``target`` and ``shards``, one entry for
    each time the block is taken. The targets of all sources pass through the
    driver, as their weights do.
    """
    spark = docs.sparkSession
    sized = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    sized = stored(sized, "document-sizes")
    sizes = {row["source"]: row["size"] for row in sized.groupBy("source").agg(F.sum("size").alias("size")).collect()}
    targets = source_targets(sizes, weights, max_passes)
    names = _in_order(sizes)
    shards = max(1, -(-sum(sizes.values()) // shard_words))
    blocks = max(BLOCKS, 4 * shards // max(1, len(names)))
    sized = sized.withColumn("block", block_of(F.col("doc_id"), blocks, seed))

    def take(group: pd.DataFrame) -> pd.DataFrame:
        name = group["source"].iloc[0]
        name = None if pd.isna(name) else name
        group = group.sort_values(["place", "block"], ignore_index=True)
        taken = choose_blocks(group["size"].to_numpy(), targets[name])
        ends = np.cumsum(taken)
        number = names.index(name)
        return pd.DataFrame({
            "source": group["source"], "block": group["block"], "source_no": number, "source_size": sizes[name],
            "target": targets[name], "taken": taken, "first_draw": ends - taken,
        })

    by_block = sized.groupBy("source", "block").agg(F.sum("size").alias("size"))
    by_block = by_block.withColumn("place", F.xxhash64("block", F.lit(seed)))
    schema = "source string, block long, source_no int, source_size long, target double, taken int, first_draw long"
    chosen = stored(by_block.groupBy("source").applyInPandas(take, schema), "chosen-blocks")
    totals = {r["source_no"]: r["n"] for r in chosen.groupBy("source_no").agg(F.sum("taken").alias("n")).collect()}
    quotas = [totals.get(i, 0) for i in range(len(names))]

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"]:
                first, count = shard_quota(int(shard), shards, quotas, seed)
                draw = np.concatenate([np.arange(f, f + c) for f, c in zip(first, count)] or [[]])
                yield pd.DataFrame({"source_no": np.repeat(np.arange(len(count)), count), "draw": draw, "shard": shard})

    dealt = spark.range(shards).mapInPandas(deal, "source_no int, draw long, shard long")
    draws = chosen.where("taken > 0").select(
        "source_no", "block", F.explode(F.sequence("first_draw", F.col("first_draw") + F.col("taken") - 1)).alias("draw")
    )
    placed = draws.join(dealt, ["source_no", "draw"]).groupBy("source_no", "block")
    placed = placed.agg(F.sort_array(F.collect_list("shard")).alias("shards"))
    plan = chosen.join(placed, ["source_no", "block"], "left").select(
        "source", "block", "source_size", "target",
        F.coalesce("shards", F.array().cast("array<bigint>")).alias("shards"),
    )
    return sized, stored(plan, "mix-plan"), blocks


def block_of(doc_id: Column, blocks: int, seed: int = SEED) -> Column:
    """Block of a document within its source; documents with equal ids share one."""
    return F.pmod(F.xxhash64(doc_id, F.lit(seed)), F.lit(blocks))


def _join_plan(docs: DataFrame, source: str, plan: DataFrame) -> DataFrame:
    """Attach the plan's columns, prefixed with ``mix_``, to rows that carry ``mix_block_no``."""
    plan = plan.select([F.col(name).alias(f"mix_{name}") for name in plan.columns])
    same = (F.col("mix_block_no") == F.col("mix_block")) & docs[source].eqNullSafe(plan["mix_source"])
    return docs.join(plan, same)


def assign_documents(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", **options) -> DataFrame:
    """What the mix takes of each document: one row per input row.

    Columns: ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``shards``, one entry for each time the document is taken. A null source is a
    source of its own; a null text has no words; rows with equal ids are taken
    alike. An empty table gives an empty result.
    """
    sized, plan, _ = plan_mix(docs, doc_id, text, source, **options)
    joined = _join_plan(sized.withColumnRenamed("block", "mix_block_no"), "source", plan)
    mixed = [F.col(f"mix_{name}").alias(name) for name in ("source_size", "target", "shards")]
    return joined.select("doc_id", "source", "size", *mixed)


def mix(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source", seed: int = SEED, **options
) -> DataFrame:
    """The mixed documents with the input's columns, repeated as often as they are taken.

    A shard's rows lie together in one partition, in random order.
    """
    _, plan, blocks = plan_mix(docs, doc_id, text, source, seed=seed, **options)
    joined = _join_plan(docs.withColumn("mix_block_no", block_of(F.col(doc_id), blocks, seed)), source, plan)
    rows = joined.select(*[docs[name] for name in docs.columns], F.posexplode("mix_shards").alias("mix_copy", "mix_shard"))
    ordered = rows.withColumn("mix_order", F.xxhash64(doc_id, "mix_copy", F.lit(seed)))
    shuffled = ordered.repartition("mix_shard").sortWithinPartitions("mix_shard", "mix_order")
    return shuffled.drop("mix_copy", "mix_shard", "mix_order")
