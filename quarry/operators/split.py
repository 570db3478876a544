"""Reproducible splits: by id hash, stratified with exact quotas, ordered, folds and batches.

None of these use ``randomSplit``: its result depends on partitioning.
Every draw is a keyed uniform of ``(seed, id)``, so a split is the same at
one partition or a thousand, and after any task retry.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..core.keyed import uniform
from ..core.position import position_within


def id_hash_byte(col: Column) -> Column:
    """Last byte of the MD5 digest of the id's 8-byte little-endian two's-complement encoding."""
    h = F.lpad(F.hex(col.cast("long")), 16, "0")
    little_endian = F.concat(*[F.substring(h, 15 - 2 * i, 2) for i in range(8)])
    digest = F.md5(F.unhex(little_endian))
    return F.conv(F.substring(digest, 31, 2), 16, 10).cast("int")


def id_hash_test(col: Column, ratio: float = 0.2) -> Column:
    """True when the id is held out: its hash byte is below ``256·ratio``."""
    return id_hash_byte(col).cast("double") < F.lit(256.0 * ratio)


def random_split(df: DataFrame, id_col: str, shares: dict[str, float], rest: str, seed: int) -> DataFrame:
    """Draw parts of exactly ``floor(share · n)`` of the n distinct ids; all others are in part ``rest``.

    Only the seed and the ids decide, so repeated rows and their order do not matter.
    """
    ids = df.select(id_col).distinct()
    n = ids.count()
    ranked = position_within(ids.withColumn("_u", uniform(seed, id_col)), [], [F.col("_u"), F.col(id_col)], "_u", out="_pos", uniform=True, n_rows=n)
    part, end = F.lit(rest), sum(int(share * n + 1e-9) for share in shares.values())
    for name, share in reversed(shares.items()):
        part = F.when(F.col("_pos") < end, name).otherwise(part)
        end -= int(share * n + 1e-9)
    return ranked.select(id_col, part.alias("part"))


def largest_remainder_quotas(counts: dict, total_quota: int) -> dict:
    """Per-stratum quotas: floor shares plus one for the largest remainders (ties by smaller stratum)."""
    n = sum(counts.values())
    if n == 0:
        return {k: 0 for k in counts}
    base = {k: (total_quota * c) // n for k, c in counts.items()}
    rem = {k: total_quota * c - base[k] * n for k, c in counts.items()}
    left = total_quota - sum(base.values())
    for k in sorted(counts, key=lambda k: (-rem[k], k))[:left]:
        base[k] += 1
    return base


def stratified_split(df: DataFrame, id_col: str, stratum: str, ratio: float, seed: int,
                     out: str = "is_test") -> tuple[DataFrame, dict]:
    """Hold out ``ceil(ratio·n)`` rows with per-stratum largest-remainder quotas.

    Within a stratum the held-out rows are those with the smallest keyed
    uniform ``(seed, id)`` (ties by id). Returns the frame and the quotas.
    """
    counts = {r[0]: int(r[1]) for r in df.groupBy(stratum).count().collect()}
    n = sum(counts.values())
    t = int(math.ceil(ratio * n - 1e-12))
    quotas = largest_remainder_quotas(counts, t)
    qdf = df.sparkSession.createDataFrame([(k, v) for k, v in quotas.items()],
                                          f"{stratum} {df.schema[stratum].dataType.simpleString()}, _quota long")
    ranked = position_within(df.withColumn("_u", uniform(seed, id_col)), [stratum],
                             [F.col("_u"), F.col(id_col)], "_u", out="_pos", uniform=True, n_rows=n)
    out_df = ranked.join(F.broadcast(qdf), on=stratum, how="inner") \
        .withColumn(out, F.col("_pos") < F.col("_quota")).drop("_u", "_pos", "_quota")
    return out_df, quotas


def stratified_folds(df: DataFrame, id_col: str, stratum: str, k: int, seed: int, out: str = "fold") -> DataFrame:
    """k folds; within each stratum sizes differ by at most one, overall by at most one per stratum.

    Rows of a stratum are dealt round-robin in keyed-uniform order, starting
    where the previous stratum stopped, which also balances the totals.
    """
    counts = sorted((r[0], int(r[1])) for r in df.groupBy(stratum).count().collect() if r[0] is not None)
    start, acc = [], 0
    for s, c in counts:
        start.append((s, acc % k))
        acc += c
    sdf = df.sparkSession.createDataFrame(start, f"{stratum} {df.schema[stratum].dataType.simpleString()}, _start int")
    ranked = position_within(df.withColumn("_u", uniform(seed, id_col)), [stratum],
                             [F.col("_u"), F.col(id_col)], "_u", out="_pos", uniform=True, n_rows=acc)
    return ranked.join(F.broadcast(sdf), on=stratum, how="inner") \
        .withColumn(out, F.pmod(F.col("_pos") + F.col("_start"), F.lit(k)).cast("int")) \
        .drop("_u", "_pos", "_start")


def shuffled_batches(df: DataFrame, id_col: str, batch_size: int, epochs: list[int], seed: int) -> DataFrame:
    """A fresh keyed permutation per epoch, cut into consecutive batches of ``batch_size``."""
    rows = df.select(id_col).withColumn("epoch", F.explode(F.array(*[F.lit(int(e)) for e in epochs]))) \
        .withColumn("_u", uniform(seed, "epoch", id_col))
    ranked = position_within(rows, ["epoch"], [F.col("_u"), F.col(id_col)], "_u", out="_pos", uniform=True)
    return ranked.select("epoch", id_col, (F.col("_pos") / F.lit(batch_size)).cast("int").alias("batch"))
