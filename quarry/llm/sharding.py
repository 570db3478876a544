"""Dealing records to weighted shards by rendezvous hashing.

Every record draws a number for every shard from a hash of its key, and the
best draw wins. A record's place depends on its key and the weights only, so a
new shard takes records from all others into itself and moves no other record.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core.position import position_within


def shard_of(key: Column, weights: Sequence[float]) -> Column:
    """Shard of ``key`` (0 and up); shard ``k`` gets a share of keys in proportion to ``weights[k]``.

    Of independent exponential draws with rates ``weights``, the k-th is the
    smallest with a probability in proportion to its rate. A weight of 0 closes
    a shard. Equal keys, and all null keys, share a shard.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one must be positive")
    open_shards = F.array(*[F.struct(F.lit(k).alias("shard"), F.lit(float(w)).alias("weight")) for k, w in enumerate(weights) if w > 0])

    def draw(s: Column) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(s["shard"], key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / s["weight"]).alias("draw"), s["shard"].alias("shard"))

    return F.array_min(F.transform(open_shards, draw))["shard"]


def with_slots(rows: DataFrame, key: str, shard: str = "shard", rows_per_task: int = 500_000) -> DataFrame:
    """Add ``slot``: the place of each row in its shard, from 0 without gaps, in a random order that is fixed by ``key``.

    A shard is ranked in as many parts as its size asks for. Rows with equal
    keys follow each other in an order fixed by their other columns, which must be sortable.
    """
    others = [c for c in rows.columns if c not in (key, shard)]
    drawn = rows.withColumn("_draw", F.shiftrightunsigned(F.xxhash64(F.lit("slot"), key, *others), 11) / F.lit(float(1 << 53)))
    return position_within(drawn, [shard], ["_draw", key, *others], "_draw", "slot", uniform=True, rows_per_bucket=rows_per_task).drop("_draw")


def write_shards(rows: DataFrame, path: str, shard: str = "shard", files_per_shard: int = 1) -> None:
    """Write ``rows`` below the new folder ``path``, one folder ``shard=k`` for each shard with rows, in at most ``files_per_shard`` files; ``slot`` orders the rows of a file."""
    part = F.pmod("slot", F.lit(files_per_shard))
    rows.repartition(F.col(shard), part).sortWithinPartitions(shard, "slot").write.partitionBy(shard).parquet(path)
