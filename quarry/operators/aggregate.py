"""Aggregations and reshaping: counts, profiles, correlations, histograms, pivots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..core.position import position_within
from ..core.quantiles import exact_quantiles


def unpivot_numeric(df: DataFrame, keys: list[str], cols: list[str],
                    name: str = "column_name", value: str = "value") -> DataFrame:
    """Wide numeric columns to long ``(keys…, name, value)`` rows; nulls kept."""
    return df.select(*keys, *[F.col(c).cast("double").alias(c) for c in cols]) \
        .unpivot(keys or [], cols, name, value) if keys else \
        df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, name, value)


def value_counts(df: DataFrame, col: str, name: str = "n", share: str = "share",
                 rank: str = "rank") -> DataFrame:
    """Frequency of each non-null value with its share and a most-common-first rank."""
    counts = df.filter(F.col(col).isNotNull()).groupBy(col).agg(F.count(F.lit(1)).alias(name)).cache()
    total = counts.agg(F.sum(name)).first()[0] or 0
    ranked = position_within(counts.withColumn("_neg", -F.col(name)), [], [F.col("_neg"), F.col(col)],
                             "_neg", out="_pos")
    return ranked.select(col, F.col(name).cast("long").alias(name),
                         (F.col(name) / F.lit(float(total))).alias(share),
                         (F.col("_pos") + 1).cast("int").alias(rank))


def describe(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max per numeric column."""
    long = unpivot_numeric(df, [], cols)
    basic = long.groupBy("column_name").agg(
        F.count("value").cast("long").alias("n_non_null"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"))
    q = exact_quantiles(long, ["column_name"], "value", [0.25, 0.5, 0.75], names=["p25", "p50", "p75"]).drop("n")
    return basic.join(q, on="column_name", how="left").select(
        "column_name", "n_non_null", "mean", "std", "min", "p25", "p50", "p75", "max")


def correlations(df: DataFrame, cols: list[str], target: str) -> DataFrame:
    """Pearson correlation of each column with ``target`` over pairwise-complete rows, ranked."""
    aggs = []
    for c in cols:
        both = F.col(c).isNotNull() & F.col(target).isNotNull()
        x = F.when(both, F.col(c).cast("double"))
        y = F.when(both, F.col(target).cast("double"))
        aggs += [F.corr(x, y).alias(f"r_{c}"), F.count(x).alias(f"n_{c}"),
                 F.var_pop(x).alias(f"vx_{c}"), F.var_pop(y).alias(f"vy_{c}")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"),
                     F.when((F.col(f"vx_{c}") > 0) & (F.col(f"vy_{c}") > 0), F.col(f"r_{c}")).alias("correlation"),
                     F.col(f"n_{c}").cast("long").alias("n_pairs")) for c in cols]
    long = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    w = Window.orderBy(F.col("correlation").desc_nulls_last(), F.col("column_name"))
    return long.withColumn("rank", F.row_number().over(w).cast("int"))


def histogram(df: DataFrame, cols: list[str], bins: int) -> DataFrame:
    """Equal-width bins between each column's min and max; the last bin is closed; empty bins kept."""
    long = unpivot_numeric(df, [], cols).filter(F.col("value").isNotNull())
    rng = long.groupBy("column_name").agg(F.min("value").alias("lo"), F.max("value").alias("hi"))
    same = F.col("lo") == F.col("hi")
    rng = rng.select("column_name", F.when(same, F.col("lo") - 0.5).otherwise(F.col("lo")).alias("lo"),
                     F.when(same, F.col("hi") + 0.5).otherwise(F.col("hi")).alias("hi"))
    rng = F.broadcast(rng)
    width = (F.col("hi") - F.col("lo")) / F.lit(bins)
    binned = long.join(rng, "column_name").withColumn(
        "bin", F.least(F.floor((F.col("value") - F.col("lo")) / width), F.lit(bins - 1)).cast("int"))
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("n_values"))
    spine = rng.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return spine.join(counts, ["column_name", "bin"], "left").select(
        "column_name", F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * width).alias("lower"),
        F.when(F.col("bin") == bins - 1, F.col("hi")).otherwise(F.col("lo") + (F.col("bin") + 1) * width).alias("upper"),
        F.coalesce(F.col("n_values"), F.lit(0)).cast("long").alias("n_values"))


def density_grid(df: DataFrame, x: str, y: str, cell: float, aggs: dict) -> DataFrame:
    """Count and aggregates per 2-D cell of size ``cell`` (floor-aligned)."""
    g = df.withColumn("cell_x", F.floor(F.col(x) / cell) * cell).withColumn("cell_y", F.floor(F.col(y) / cell) * cell)
    return g.groupBy("cell_x", "cell_y").agg(*[v.alias(k) for k, v in aggs.items()])


def pivot_margins(df: DataFrame, index: str, columns: str, value: str, all_label: str = "All") -> DataFrame:
    """Mean and count per (index, columns) cell plus 'All' margins, all from base rows."""
    base = df.filter(F.col(value).isNotNull())
    cubed = base.cube(index, columns).agg(
        F.avg(value).alias("mean_value"), F.count(value).cast("long").alias("n_values"),
        F.grouping(index).alias("_gi"), F.grouping(columns).alias("_gc"))
    return cubed.select(
        F.when(F.col("_gi") == 1, F.lit(all_label)).otherwise(F.col(index)).alias(index),
        F.when(F.col("_gc") == 1, F.lit(all_label)).otherwise(F.col(columns)).alias(columns),
        "mean_value", "n_values").filter(F.col("n_values") > 0)
