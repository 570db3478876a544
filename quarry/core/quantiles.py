"""Exact quantiles with linear interpolation, per group, without sorting a group in one task.

The quantile at probability q of n values is the value at 0-based rank
q·(n-1), interpolating between the order statistics at its floor and
ceiling. A mergeable sketch (``percentile_approx``) gives bounds just below
and above each wanted rank; only the values between them are sorted, after
equal ones were collapsed to (value, count), so a value repeated a billion
times costs one row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .keyed import maybe_broadcast

# Relative error of the sketch; a few ten-thousandths of a group lie between the bounds of a rank.
ACCURACY = 20_000


def exact_quantiles(df: DataFrame, keys: list[str], value: str, probs: list[float],
                    names: list[str] | None = None) -> DataFrame:
    """One row per group with ``n`` (non-null count) and one column per probability.

    Groups with no non-null value are absent. ``names`` defaults to ``q0``, ``q1``…
    """
    names = names or [f"q{i}" for i in range(len(probs))]
    if not keys:
        out = exact_quantiles(df.withColumn("_g", F.lit(0)), ["_g"], value, probs, names)
        return out.drop("_g")
    vals = df.select(*keys, F.col(value).cast("double").alias("_v")).filter(F.col("_v").isNotNull())
    cuts = sorted({min(max(q + step * 2 / ACCURACY, 0.0), 1.0) for q in probs for step in (-1, 1)})
    stats = vals.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx("_v", F.array(*[F.lit(c) for c in cuts]), ACCURACY).alias("_bounds"))
    stats = maybe_broadcast(stats)
    bucketed = vals.join(stats.select(*keys, "_bounds"), on=keys, how="inner") \
        .withColumn("_b", F.size(F.filter("_bounds", lambda x: x < F.col("_v")))) \
        .drop("_bounds")
    bcounts = bucketed.groupBy(*keys, "_b").agg(F.count(F.lit(1)).alias("_c"))
    wb = Window.partitionBy(*keys).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    bcounts = bcounts.withColumn("_start", F.coalesce(F.sum("_c").over(wb), F.lit(0)))

    # Wanted ranks per group: floor and ceiling of q·(n-1) for each probability.
    wanted = stats.select(*keys, "_n", F.explode(F.array(*[
        F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q")) for i, q in enumerate(probs)])).alias("_w"))
    wanted = wanted.select(*keys, "_n", F.col("_w.qi").alias("_qi"),
                           (F.col("_w.q") * (F.col("_n") - 1)).alias("_pos"))
    wanted = wanted.select(*keys, "_n", "_qi", "_pos",
                           F.explode(F.array(F.floor("_pos"), F.ceil("_pos"))).alias("_rank")) \
        .withColumn("_rank", F.col("_rank").cast("long")).distinct()
    located = wanted.join(bcounts, on=keys, how="inner") \
        .filter((F.col("_rank") >= F.col("_start")) & (F.col("_rank") < F.col("_start") + F.col("_c"))) \
        .select(*keys, "_qi", "_pos", "_rank", "_b", (F.col("_rank") - F.col("_start")).alias("_local"))
    need = located.select(*keys, "_b").distinct()
    distinct_vals = bucketed.join(maybe_broadcast(need), on=[*keys, "_b"], how="left_semi") \
        .groupBy(*keys, "_b", "_v").agg(F.count(F.lit(1)).alias("_k"))
    wv = Window.partitionBy(*keys, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    distinct_vals = distinct_vals.withColumn("_cum", F.sum("_k").over(wv))
    picked = located.join(distinct_vals, on=[*keys, "_b"], how="inner") \
        .filter((F.col("_local") < F.col("_cum")) & (F.col("_local") >= F.col("_cum") - F.col("_k"))) \
        .select(*keys, "_qi", "_pos", "_rank", "_v")
    lo = picked.groupBy(*keys, "_qi").agg(
        F.first("_pos").alias("_pos"),
        F.min_by("_v", "_rank").alias("_lo"),
        F.max_by("_v", "_rank").alias("_hi"))
    lo = lo.withColumn("_val", F.col("_lo") + (F.col("_pos") - F.floor("_pos")) * (F.col("_hi") - F.col("_lo")))
    wide = lo.groupBy(*keys).pivot("_qi", list(range(len(probs)))).agg(F.first("_val"))
    for i, nm in enumerate(names):
        wide = wide.withColumnRenamed(str(i), nm)
    return wide.join(stats.select(*keys, F.col("_n").alias("n")), on=keys, how="inner")


def exact_median(df: DataFrame, keys: list[str], value: str, name: str = "median") -> DataFrame:
    """Exact median (mean of the two middle values when the count is even) per group."""
    return exact_quantiles(df, keys, value, [0.5], names=[name]).drop("n")
