"""Positions and prefix sums without a single-partition window.

Rows are placed in buckets that respect the requested order; each bucket
is totalled, the running offsets of the (small) bucket table are joined
back, and a window *within* each bucket adds the local position. No window
ever spans a whole group, so a group that holds a third of all rows is
still cut into buckets of bounded size.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .keyed import maybe_broadcast

ROWS_PER_BUCKET = 500_000
RANGES = 64


def _bucket_count(n: int, rows_per_bucket: int) -> int:
    return max(1, int(math.ceil(n / float(rows_per_bucket))))


def add_order_bucket(df: DataFrame, first_order: str, n_rows: int | None = None,
                     rows_per_bucket: int = ROWS_PER_BUCKET, uniform: bool = False,
                     out: str = "_bucket") -> DataFrame:
    """Add a bucket id that is non-decreasing in ``first_order``.

    For a column known to be uniform in [0, 1) the buckets are fixed
    slices. Otherwise approximate quantiles cut the rows into at most
    ``RANGES`` ranges of similar size, and each range into even slices, so the
    plan is as short for a large table as for a small one.
    """
    if n_rows is None:
        n_rows = df.count()
    b = _bucket_count(n_rows, rows_per_bucket)
    if b == 1:
        return df.withColumn(out, F.lit(0))
    if uniform:
        return df.withColumn(out, F.least(F.floor(F.col(first_order) * b), F.lit(b - 1)).cast("int"))
    ranges = min(b, RANGES)
    bounds = sorted(set(df.approxQuantile(first_order, [i / ranges for i in range(ranges + 1)], 1.0 / (4 * ranges))))
    value, slices = F.col(first_order).cast("double"), -(-b // ranges)
    starts = F.array(*[F.lit(float(x)) for x in bounds])
    at = F.size(F.filter(starts, lambda x: x <= value))
    low, high = F.get(starts, at - 1), F.get(starts, at)
    within = F.least(F.floor((value - low) * slices / (high - low)), F.lit(slices - 1))
    return df.withColumn(out, (at * slices + F.coalesce(within, F.lit(0))).cast("int"))


def position_within(df: DataFrame, keys: list[str], order_by: list[Column | str],
                    first_order: str, out: str = "pos", uniform: bool = False,
                    n_rows: int | None = None, rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """0-based position of each row within ``keys`` under ``order_by``.

    ``order_by`` must be a total order whose first column is ``first_order``.
    """
    bdf = add_order_bucket(df, first_order, n_rows, rows_per_bucket, uniform)
    counts = bdf.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order_by)
    joined = bdf.join(maybe_broadcast(offsets), on=[*keys, "_bucket"], how="inner")
    return joined.withColumn(out, (F.col("_off") + F.row_number().over(local) - 1).cast("long")) \
        .drop("_bucket", "_off")


def prefix_sums(df: DataFrame, keys: list[str], order_by: list[Column | str], first_order: str,
                values: dict[str, Column], n_rows: int | None = None,
                rows_per_bucket: int = ROWS_PER_BUCKET, uniform: bool = False) -> DataFrame:
    """Running sums (inclusive) of ``values`` within ``keys`` in ``order_by`` order."""
    bdf = add_order_bucket(df, first_order, n_rows, rows_per_bucket, uniform)
    for name, col in values.items():
        bdf = bdf.withColumn(f"_v_{name}", col)
    totals = bdf.groupBy(*keys, "_bucket").agg(*[F.sum(f"_v_{n}").alias(f"_t_{n}") for n in values])
    w = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    for n in values:
        totals = totals.withColumn(f"_o_{n}", F.coalesce(F.sum(f"_t_{n}").over(w), F.lit(0)))
    totals = totals.drop(*[f"_t_{n}" for n in values])
    local = Window.partitionBy(*keys, "_bucket").orderBy(*order_by) \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = bdf.join(maybe_broadcast(totals), on=[*keys, "_bucket"], how="inner")
    for n in values:
        out = out.withColumn(n, F.col(f"_o_{n}") + F.coalesce(F.sum(f"_v_{n}").over(local), F.lit(0)))
    return out.drop("_bucket", *[f"_v_{n}" for n in values], *[f"_o_{n}" for n in values])
