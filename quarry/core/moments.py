"""Mergeable moments: count, mean and scatter matrix of a vector column.

Each partition reduces its rows to ``(n, mean, scatter)`` with NumPy; the
partials are merged with the pairwise update of Chan, Golub and LeVeque,

    S = S_a + S_b + n_a·n_b/(n_a+n_b) · (μ_a - μ_b)(μ_a - μ_b)ᵀ,

row by row of the scatter matrix, in a tree of grouped merges so that no
merge task sees more than ``FAN_IN`` partials. Only the final d×d summary
reaches the driver; its size depends on the dimension, not on the rows.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FAN_IN = 128

_PARTIAL = "g long, part long, i int, n double, mean array<double>, srow array<double>"


def _partials(df: DataFrame, vec: str, group: str | None, dim: int | None, batch: str | None) -> DataFrame:
    cols = [F.col(vec).cast("array<double>").alias("_x")]
    cols.append((F.col(group).cast("long") if group else F.lit(0).cast("long")).alias("_g"))
    cols.append((F.col(batch).cast("long") if batch else F.lit(-1).cast("long")).alias("_batch"))
    src = df.select(*cols)

    def reduce_part(it):
        from pyspark import TaskContext
        pid = TaskContext.get().partitionId()
        acc: dict = {}
        for pdf in it:
            if len(pdf) == 0:
                continue
            for (g, b), sub in pdf.groupby(["_g", "_batch"], sort=False):
                x = np.vstack(sub["_x"].to_numpy()).astype(np.float64)
                n = float(len(x))
                m = x.mean(0)
                xc = x - m
                s = xc.T @ xc
                key = (int(g), int(b))
                if key in acc:
                    na, ma, sa = acc[key]
                    nn = na + n
                    d = m - ma
                    acc[key] = (nn, ma + d * (n / nn), sa + s + np.outer(d, d) * (na * n / nn))
                else:
                    acc[key] = (n, m, s)
        rows = []
        for (g, b), (n, m, s) in acc.items():
            part = b if b >= 0 else pid
            for i in range(len(m)):
                rows.append((g, part, i, n, m, s[i]))
        if rows:
            yield pd.DataFrame(rows, columns=["g", "part", "i", "n", "mean", "srow"])

    return src.mapInPandas(reduce_part, _PARTIAL)


ROW_BLOCK = 64


def _merge_block(pdf: pd.DataFrame) -> pd.DataFrame:
    """Merge the partials of every row index in one block of the scatter matrix."""
    return pd.concat([_merge_rows(sub) for _, sub in pdf.groupby("i", sort=True)], ignore_index=True)


def _merge_rows(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("part", kind="stable")
    n = 0.0
    mean = None
    srow = None
    i = int(pdf["i"].iloc[0])
    for nb, mb, sb in zip(pdf["n"].to_numpy(), pdf["mean"].to_numpy(), pdf["srow"].to_numpy()):
        mb = np.asarray(mb, dtype=np.float64)
        sb = np.asarray(sb, dtype=np.float64)
        if mean is None:
            n, mean, srow = float(nb), mb, sb.copy()
            continue
        nn = n + nb
        d = mb - mean
        srow = srow + sb + d * (d[i] * n * nb / nn)
        mean = mean + d * (nb / nn)
        n = nn
    return pd.DataFrame({"g": [int(pdf["g"].iloc[0])], "part": [int(pdf["part"].iloc[0])], "i": [i],
                         "n": [n], "mean": [mean], "srow": [srow]})


def merge_partials(partials: DataFrame, keep_part: bool = False) -> DataFrame:
    """Merge partial summaries per (group, row index) in a bounded-fan-in tree."""
    level = partials
    n_parts = level.select("part").distinct().count()
    while n_parts > FAN_IN:
        level = level.withColumn("part", (F.col("part") / F.lit(FAN_IN)).cast("long")) \
            .withColumn("_ib", (F.col("i") / F.lit(ROW_BLOCK)).cast("int")) \
            .groupBy("g", "part", "_ib").applyInPandas(_merge_block, _PARTIAL)
        n_parts = (n_parts + FAN_IN - 1) // FAN_IN
    if keep_part:
        return level
    return level.withColumn("part", F.lit(0).cast("long")) \
        .withColumn("_ib", (F.col("i") / F.lit(ROW_BLOCK)).cast("int")) \
        .groupBy("g", "_ib").applyInPandas(_merge_block, _PARTIAL)


def merge_in_tree(partials: DataFrame, keys: list[str], n_parts: int, merge, schema: str) -> DataFrame:
    """Merge one row per key and partition (column ``part``) a few at a time, until one is left per key."""
    while n_parts > 1:
        partials = partials.withColumn("part", F.floor(F.col("part") / FAN_IN).cast("int")).groupBy(*keys, "part").applyInPandas(merge, schema)
        n_parts = -(-n_parts // FAN_IN)
    return partials


def collect_summary(merged: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Driver-side ``{group: (n, mean, scatter)}``; the size is groups × d², independent of rows."""
    out: dict = {}
    rows = merged.select("g", "i", "n", "mean", "srow").collect()
    by_g: dict = {}
    for r in rows:
        by_g.setdefault(int(r["g"]), []).append(r)
    for g, rs in by_g.items():
        rs.sort(key=lambda r: r["i"])
        d = len(rs)
        s = np.vstack([np.asarray(r["srow"], dtype=np.float64) for r in rs]).reshape(d, d)
        out[g] = (float(rs[0]["n"]), np.asarray(rs[0]["mean"], dtype=np.float64), s)
    return out


def scatter_summary(df: DataFrame, vec: str, group: str | None = None) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """``{group: (n, mean, scatter)}`` of ``vec`` (per ``group`` when given, else key 0)."""
    return collect_summary(merge_partials(_partials(df, vec, group, None, None)))


def batch_summaries(df: DataFrame, vec: str, batch: str) -> DataFrame:
    """Per-batch partial summaries, one row per (batch, row index), before any merge."""
    return merge_partials(_partials(df, vec, None, None, batch), keep_part=True)


def merge_in_batch_order(per_batch: DataFrame) -> dict[int, tuple[float, np.ndarray, np.ndarray]]:
    """Fold per-batch summaries into one, batch after batch, as an incremental learner would."""
    merged = per_batch.withColumn("_ib", (F.col("i") / F.lit(ROW_BLOCK)).cast("int")) \
        .groupBy("g", "_ib").applyInPandas(_merge_block, _PARTIAL)
    return collect_summary(merged)


def group_means(df: DataFrame, vec: str, group: str) -> dict[int, tuple[float, np.ndarray]]:
    """``{group: (n, mean)}`` in one JVM aggregate; size is groups × d."""
    from pyspark.ml.functions import array_to_vector
    from pyspark.ml.stat import Summarizer
    rows = df.select(F.col(group).cast("long").alias("_g"),
                     array_to_vector(F.col(vec).cast("array<double>")).alias("_v")) \
        .groupBy("_g").agg(Summarizer.mean(F.col("_v")).alias("m"), F.count(F.lit(1)).alias("n")).collect()
    return {int(r["_g"]): (float(r["n"]), np.asarray(r["m"].toArray(), dtype=np.float64)) for r in rows}


def within_scatter(df: DataFrame, vec: str, group: str, means: dict[int, tuple[float, np.ndarray]]) -> np.ndarray:
    """Pooled within-group scatter ``Σ (x - μ_g)(x - μ_g)ᵀ``: one d×d partial per partition, summed by row."""
    mu = {g: m for g, (_, m) in means.items()}
    d = len(next(iter(mu.values())))

    def run(it):
        acc = np.zeros((d, d))
        seen = False
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf["_x"].to_numpy()).astype(np.float64)
            centre = np.vstack([mu[int(g)] for g in pdf["_g"].to_numpy()])
            xc = x - centre
            acc += xc.T @ xc
            seen = True
        if seen:
            yield from _row_blocks(acc)

    parts = df.select(F.col(group).cast("long").alias("_g"), F.col(vec).cast("array<double>").alias("_x")) \
        .mapInPandas(run, _BLOCK_SCHEMA)
    return sum_row_blocks(parts, d, d)


_BLOCK_SCHEMA = "ib int, rows array<double>"


def _row_blocks(acc: np.ndarray):
    """A dense partial split into blocks of ROW_BLOCK rows, one record per block."""
    out = {"ib": [], "rows": []}
    for b in range(0, acc.shape[0], ROW_BLOCK):
        out["ib"].append(b // ROW_BLOCK)
        out["rows"].append(acc[b:b + ROW_BLOCK].ravel())
    yield pd.DataFrame(out).astype({"ib": "int32"})


def sum_row_blocks(parts: DataFrame, n_rows: int, n_cols: int) -> np.ndarray:
    """Sum per-partition dense partials block by block on executors; the driver gets one n_rows×n_cols matrix."""
    def add(pdf: pd.DataFrame) -> pd.DataFrame:
        total = np.sum(np.vstack([np.asarray(x, dtype=np.float64) for x in pdf["rows"]]), axis=0)
        return pd.DataFrame({"ib": [int(pdf["ib"].iloc[0])], "rows": [total]})

    rows = parts.groupBy("ib").applyInPandas(add, _BLOCK_SCHEMA).collect()
    out = np.zeros((n_rows, n_cols))
    for r in rows:
        b = int(r["ib"]) * ROW_BLOCK
        block = np.asarray(r["rows"], dtype=np.float64).reshape(-1, n_cols)
        out[b:b + len(block)] = block
    return out


def fold_batches(means: dict[int, tuple[float, np.ndarray]], within: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Merge batch summaries in batch order (Chan et al.), given their pooled within-batch scatter.

    The within-batch parts add up whatever the order; the between-batch
    correction is applied batch after batch, as an incremental learner does.
    """
    n, mean, scatter = 0.0, None, within.copy()
    for b in sorted(means):
        nb, mb = means[b]
        if mean is None:
            n, mean = nb, mb.copy()
            continue
        nn = n + nb
        dlt = mb - mean
        scatter += np.outer(dlt, dlt) * (n * nb / nn)
        mean = mean + dlt * (nb / nn)
        n = nn
    return n, mean, scatter
