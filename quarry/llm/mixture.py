"""Mixing of sources to target weights.

A source is cut into blocks of documents by a hash. How many blocks of each
source a mix needs is exact; these quotas are dealt to the output shards by a
splitting tree: at each node the blocks of the left half of the shards are one
multivariate hypergeometric draw. A shard walks from the root to its leaf on
its own, so the draws need no shuffle, and the shards' blocks are disjoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .lines import SPACES

_RECIPE = pa.schema([("source_no", pa.int32()), ("source", pa.string()), ("source_size", pa.int64()), ("target", pa.float64()), ("whole", pa.int32()), ("n_blocks", pa.int64())])


def targets_of(sizes: dict[str | None, int], weights: dict[str | None, float], total: float, most: float) -> dict[str | None, float]:
    """Share ``total`` by ``weights``; a source gets at most ``most`` times its size and the rest is shared anew."""
    target, open_sources, left = {}, {s for s in sizes if weights[s] > 0}, float(total)
    while open_sources:
        unit = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * unit >= most * sizes[s]}
        if not full:
            break
        for s in full:
            target[s] = most * sizes[s]
            left -= target[s]
        open_sources -= full
    return {s: target.get(s, weights[s] * unit if s in open_sources else 0.0) for s in sizes}


def deal_blocks(quotas: list[int], n_shards: int, shard: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """The blocks of one shard as a range [start, end) for each source."""
    start, end = np.zeros(len(quotas), dtype=np.int64), np.array(quotas, dtype=np.int64)
    low, high = 0, n_shards
    while high - low > 1:
        middle = (low + high) // 2
        here = end - start
        wanted, rest = int(here.sum()) * (middle - low) // (high - low), int(here.sum())
        draw, taken = np.random.default_rng([seed, low, high]), np.zeros(len(here), dtype=np.int64)
        for k, n in enumerate(here.tolist()):
            rest -= n
            taken[k] = draw.hypergeometric(n, rest, wanted) if n and wanted else 0
            wanted -= int(taken[k])
        if shard < middle:
            end, high = start + taken, middle
        else:
            start, low = start + taken, middle
    return start, end


def mix_sources(docs: DataFrame, weigh: Callable[[list[str | None]], list[float]], share: float = 1.5, most: float = 2.0,
                block_words: int = 20_000, shard_words: int = 2_000_000, seed: int = 17) -> DataFrame:
    """Choose how often each document enters a mix, and in which shards.

    ``docs`` has ``doc_id``, ``text`` and ``source``. The mix holds ``share``
    times the words of ``docs``. ``weigh`` gets the sources in code-point order,
    null last, and returns their weights; no source gives more than ``most``
    times its words. Returns all columns of ``docs`` in a struct ``row``, with
    ``size`` (words; 0 for a null text), ``source_size``, ``target``,
    ``copies``, ``taken`` (``size * copies``) and ``shards`` (one for each
    copy). Only the totals of the sources, one row for each weight, reach the
    driver. The choice depends on ``doc_id`` and ``seed`` alone.
    """
    spark = docs.sparkSession
    spaces = "[ \\t\\n\\x0B\\f\\r]+"
    trimmed = F.btrim("row.text", F.lit(SPACES))
    size = F.when(F.char_length(trimmed) > 0, F.size(F.split(trimmed, spaces))).otherwise(0)
    sized = docs.select(F.struct("*").alias("row")).select("row", size.cast("long").alias("size"))
    totals = {r["source"]: int(r["size"]) for r in sized.groupBy(F.col("row.source").alias("source")).agg(F.sum("size").alias("size")).collect()}
    names = sorted((s for s in totals if s is not None)) + [None] * (None in totals)
    weights = dict(zip(names, weigh(names)))
    targets = targets_of(totals, weights, share * sum(totals.values()), most)
    recipe = [(k, s, totals[s], float(targets[s]), int(targets[s] // totals[s]) if totals[s] else 0, max(1, math.ceil(totals[s] / block_words))) for k, s in enumerate(names)]
    # As an Arrow table, it reaches Spark without more Python processes on the executors.
    recipe = spark.createDataFrame(pa.table([pa.array([r[i] for r in recipe], kind) for i, kind in enumerate(_RECIPE.types)], schema=_RECIPE))

    placed = (sized.join(F.broadcast(recipe), F.col("row.source").eqNullSafe(F.col("source")))
              .withColumn("block", F.pmod(F.xxhash64(F.lit(seed), "row.doc_id"), "n_blocks")))
    blocks = placed.groupBy("source_no", "block", "whole").agg(F.sum("size").alias("words"), F.first("target").alias("target"), F.first("source_size").alias("source_size"))
    so_far = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    left = F.col("target") - F.col("whole") * F.col("source_size") - F.coalesce(F.sum("words").over(so_far), F.lit(0))
    blocks = blocks.select("source_no", "block", "whole", "words", left.alias("left"))
    cut = blocks.where("left > 0 and left < words").select("source_no", "block", "left")
    chosen = (placed.select("source_no", "block", "size", F.xxhash64("row.doc_id").alias("doc_key"))
              .join(F.broadcast(cut), ["source_no", "block"]).groupBy("source_no", "block").applyInPandas(_fill, "source_no int, block long, extra array<long>"))

    n_units = F.col("whole") + F.when(F.col("left") > 0, 1).otherwise(0)
    last = Window.partitionBy("source_no").orderBy("block").rowsBetween(Window.unboundedPreceding, 0)
    blocks = blocks.withColumn("n_units", n_units).withColumn("until", F.sum("n_units").over(last))
    quotas = {r["source_no"]: int(r["n"]) for r in blocks.groupBy("source_no").agg(F.sum("n_units").alias("n")).collect()}
    counts = [quotas.get(k, 0) for k in range(len(names))]
    n_shards = max(1, math.ceil(sum(targets.values()) / shard_words))

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                start, end = deal_blocks(counts, n_shards, shard, seed)
                yield pd.DataFrame({"source_no": np.repeat(np.arange(len(counts), dtype=np.int32), end - start), "unit": np.concatenate([np.arange(a, b) for a, b in zip(start, end)] or [[]]).astype(np.int64), "shard": np.int32(shard)})

    dealt = spark.range(n_shards).mapInPandas(deal, "source_no int, unit long, shard int")
    units = blocks.where("n_units > 0").select("source_no", "block", F.explode(F.sequence(F.col("until") - F.col("n_units"), F.col("until") - 1)).alias("unit"))
    shards = units.join(dealt, ["source_no", "unit"]).groupBy("source_no", "block").agg(F.transform(F.array_sort(F.collect_list(F.struct("unit", "shard"))), lambda x: x["shard"]).alias("unit_shards"))
    plan = blocks.select("source_no", "block", "left", "words").join(shards, ["source_no", "block"], "left").join(chosen, ["source_no", "block"], "left")
    joined = placed.join(plan, ["source_no", "block"])
    enters = (F.col("left") >= F.col("words")) | F.coalesce(F.array_contains("extra", F.xxhash64("row.doc_id")), F.lit(False))
    copies = F.when(F.col("size") > 0, F.col("whole") + F.when((F.col("left") > 0) & enters, 1).otherwise(0)).otherwise(0)
    return (joined.withColumn("copies", copies.cast("int"))
            .select("row", "size", "source_size", "target", "copies", (F.col("size") * F.col("copies")).alias("taken"),
                    F.coalesce(F.slice("unit_shards", F.lit(1), F.col("copies")), F.array().cast("array<int>")).alias("shards")))


def _fill(block: pd.DataFrame) -> pd.DataFrame:
    """Documents of the block that a target ends in, largest first, as long as they fit."""
    left, extra = float(block["left"].iloc[0]), []
    for key, words in block.groupby("doc_key")["size"].sum().sort_index().sort_values(ascending=False, kind="stable").items():
        if 0 < words <= left:
            left -= words
            extra.append(key)
    return pd.DataFrame({"source_no": [block["source_no"].iloc[0]], "block": [block["block"].iloc[0]], "extra": [extra]})


def write_order(mixed: DataFrame, seed: int = 17) -> DataFrame:
    """The mix itself: a row of ``docs`` for each copy, shard by shard and shuffled within each."""
    copies = mixed.where("copies > 0").select("row", F.posexplode("shards").alias("copy", "shard"))
    order = F.xxhash64(F.lit(seed), "row.doc_id", "copy", "shard")
    return copies.withColumn("order", order).repartition("shard").sortWithinPartitions("shard", "order").select("row.*")
