"""Time-series operators that stay balanced when one series dominates.

Every series gets an exact 0-based position (``core.position``: global time
buckets split long series into many window partitions). Everything that
needs neighbours — lags, sliding windows, interpolation segments, spline
chunks — is then an equi-join or a bounded group on ``(series, position)``,
so no task ever holds a whole series.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..core.keyed import maybe_broadcast
from ..core.position import position_within, prefix_sums

FAULT_CODE = -9999.0
MICROS_5MIN = 300_000_000


def clean_value(col: str = "value"):
    """NaN and the fault code become null."""
    v = F.col(col)
    return F.when(F.isnan(v) | (v == F.lit(FAULT_CODE)), F.lit(None).cast("double")).otherwise(v)


def merge_latest(df: DataFrame, keys: list[str], version: str, value: str, carry: list[str]) -> DataFrame:
    """One row per ``keys``: the latest ``version`` wins; ties keep the larger value, null lowest.

    A single ``max`` over a struct, so partial aggregation collapses repeats
    before the shuffle and a hot key costs one row per map task.
    """
    best = F.max(F.struct(F.col(version).alias("_ver"), F.col(value).isNotNull().alias("_has"),
                          F.col(value).alias("_val"), *[F.col(c).alias(f"_c_{c}") for c in carry]))
    return df.groupBy(*keys).agg(best.alias("_b")).select(
        *keys, F.col("_b._val").alias(value), *[F.col(f"_b._c_{c}").alias(c) for c in carry],
        F.col("_b._ver").alias(version))


def with_positions(df: DataFrame, series: str, ts: str, out: str = "pos") -> DataFrame:
    """0-based position of each row within its series in time order."""
    return position_within(df.withColumn("_t", F.unix_micros(F.col(ts)).cast("double")), [series],
                           [F.col(ts)], "_t", out=out).drop("_t")


def running_totals(df: DataFrame, series: str, ts: str, value: str) -> DataFrame:
    """Running count, sum and mean of non-null values per series in time order."""
    x = df.withColumn("_t", F.unix_micros(F.col(ts)).cast("double"))
    out = prefix_sums(x, [series], [F.col(ts)], "_t", {
        "running_count": F.col(value).isNotNull().cast("long"),
        "running_sum": F.coalesce(F.col(value), F.lit(0.0))})
    return out.drop("_t").withColumn(
        "running_mean", F.when(F.col("running_count") > 0, F.col("running_sum") / F.col("running_count")))


CHUNK = 100_000


def _with_halo(pos_df: DataFrame, before: int, after: int, chunk: int) -> DataFrame:
    """Tag rows with their position chunk, copying the first ``before`` rows of a chunk into the
    previous chunk and the last ``after`` rows into the next, so a bounded window never crosses chunks."""
    c = F.floor(F.col("pos") / chunk)
    r = F.col("pos") - c * chunk
    owners = F.array(c)
    if before:
        owners = F.when(r < before, F.concat(owners, F.array(c - 1))).otherwise(owners)
    if after:
        owners = F.when(r >= chunk - after, F.concat(owners, F.array(c + 1))).otherwise(owners)
    return pos_df.withColumn("_own", c).withColumn("_chunk", F.explode(owners)).filter(F.col("_chunk") >= 0)


def lag_frames(pos_df: DataFrame, series: str, ts: str, value: str, n_back: int, chunk: int = CHUNK) -> DataFrame:
    """``[v(p), v(p-1), …, v(p-n_back)]`` per row by position; missing positions give null."""
    x = _with_halo(pos_df.select(series, ts, "pos", value), 0, n_back, chunk)
    w = Window.partitionBy(series, "_chunk").orderBy("pos")
    frame = F.array(F.col(value), *[F.lag(value, k).over(w) for k in range(1, n_back + 1)])
    return x.withColumn("frame", frame).filter(F.col("_own") == F.col("_chunk")).select(series, ts, "frame")


def fading_maximum(pos_df: DataFrame, series: str, value: str, out: str, chunk: int = CHUNK) -> DataFrame:
    """Add the largest value so far, where each value (0 or more) is halved once for every later row.

    Rows with a null count as rows; ``out`` is null before the first value. A
    long series is cut into chunks, and each takes over the leading value of
    the last chunk before it that has one. What is older has faded to zero,
    which needs chunks of at least 2,200 rows.
    """
    if chunk < 2200:
        raise ValueError("chunks must have at least 2,200 rows")
    # Of two values, the one with the larger logarithm plus position leads at every later row.
    lead = F.struct((F.coalesce(F.log2(value), F.lit(-1e9)) + F.pmod("pos", F.lit(chunk))).alias("score"), F.col("pos").alias("at"), F.col(value).alias("top"))
    x = pos_df.withColumn("_chunk", F.floor(F.col("pos") / chunk)).withColumn("_lead", F.when(F.col(value).isNotNull(), lead))
    ends = x.groupBy(series, "_chunk").agg(F.max("_lead").alias("_end"))
    before = Window.partitionBy(series).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = ends.select(series, "_chunk", F.last("_end", ignorenulls=True).over(before).alias("_carried"))
    so_far = F.max("_lead").over(Window.partitionBy(series, "_chunk").orderBy("pos"))
    faded = [F.col(f"{c}.top") * F.pow(F.lit(0.5), F.col("pos") - F.col(f"{c}.at")) for c in ("_lead", "_carried")]
    return x.withColumn("_lead", so_far).join(carried, [series, "_chunk"]).withColumn(out, F.greatest(*faded)).drop("_chunk", "_lead", "_carried")


def sliding_windows(pos_df: DataFrame, series: str, ts: str, value: str, width: int, chunk: int = CHUNK) -> DataFrame:
    """Windows of ``width`` values and the same window one step ahead, per start position."""
    x = _with_halo(pos_df.select(series, ts, "pos", value), width, 0, chunk)
    w = Window.partitionBy(series, "_chunk").orderBy("pos").rowsBetween(0, width)
    x = x.withColumn("_e", F.collect_list(F.struct(F.col(value).alias("_v"))).over(w))
    full = x.filter((F.col("_own") == F.col("_chunk")) & (F.size("_e") == width + 1))
    vals = F.transform("_e", lambda e: e["_v"])
    return full.select(series, F.col("pos").alias("start_pos"), F.col(ts).alias("start_ts"),
                       F.slice(vals, 1, width).alias("inputs"), F.slice(vals, 2, width).alias("targets"))


def linear_grid(pos_df: DataFrame, series: str, ts: str, value: str, step_micros: int = MICROS_5MIN) -> DataFrame:
    """Regular grid per series with linear interpolation between neighbouring readings.

    Segments between consecutive readings are formed by a position join and
    each expands to its own grid points: before the first reading the value
    is null, after the last the last value repeats.
    """
    step = F.lit(step_micros)
    a = pos_df.select(series, "pos", F.unix_micros(ts).alias("ta"), F.col(value).alias("va"))
    b = pos_df.select(series, (F.col("pos") - 1).alias("pos"), F.unix_micros(ts).alias("tb"), F.col(value).alias("vb"))
    seg = a.join(b, [series, "pos"], "left")
    first_pos = seg.filter(F.col("pos") == 0)
    ceil = lambda c: (F.ceil(c / step) * step).cast("long")
    floor = lambda c: (F.floor(c / step) * step).cast("long")
    # Inner segments [ta, tb): grid points g with ta <= g < tb.
    start = ceil(F.col("ta"))
    points = F.when(start <= F.col("tb") - 1, F.sequence(start, F.col("tb") - 1, step)) \
        .otherwise(F.array().cast("array<bigint>"))
    inner = seg.filter(F.col("tb").isNotNull()).withColumn("g", F.explode(points))
    inner = inner.filter(F.col("g") < F.col("tb")).select(
        series, "g",
        (F.col("va") + (F.col("vb") - F.col("va")) * (F.col("g") - F.col("ta")) / (F.col("tb") - F.col("ta"))).alias("value"),
        (F.col("g") != F.col("ta")).alias("interpolated"))
    # After the last reading: points from its time up to the grid point at or after it.
    last = seg.filter(F.col("tb").isNull()).withColumn("g", ceil(F.col("ta")))
    last = last.select(series, "g", F.col("va").alias("value"), (F.col("g") != F.col("ta")).alias("interpolated"))
    # Before the first reading: the grid point at or before it, when it lies strictly before.
    head = first_pos.withColumn("g", floor(F.col("ta"))).filter(F.col("g") < F.col("ta")) \
        .select(series, "g", F.lit(None).cast("double").alias("value"), F.lit(True).alias("interpolated"))
    out = inner.unionByName(last).unionByName(head)
    return out.select(series, F.timestamp_micros("g").alias(ts), "value", "interpolated")


def _not_a_knot_moments(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Second derivatives at the knots of the not-a-knot cubic spline (n >= 4)."""
    n = len(x)
    h = np.diff(x)
    rhs = 6.0 * (np.diff(y[1:]) / h[1:] - np.diff(y[:-1]) / h[:-1])
    m = n - 2
    sub = h[:-1].copy()
    diag = 2.0 * (h[:-1] + h[1:])
    sup = h[1:].copy()
    # Eliminate M0 with the left not-a-knot condition h1·M0 - (h0+h1)·M1 + h0·M2 = 0.
    h0, h1 = h[0], h[1]
    diag[0] = diag[0] + h0 * (h0 + h1) / h1
    sup[0] = sup[0] - h0 * h0 / h1
    # Eliminate M(n-1) with the right condition.
    ha, hb = h[-2], h[-1]
    diag[-1] = diag[-1] + hb * (ha + hb) / ha
    sub[-1] = sub[-1] - hb * hb / ha
    a = sub.copy()
    b = diag.copy()
    c = sup.copy()
    d = rhs.copy()
    for i in range(1, m):
        w = a[i] / b[i - 1]
        b[i] -= w * c[i - 1]
        d[i] -= w * d[i - 1]
    mm = np.empty(m)
    mm[-1] = d[-1] / b[-1]
    for i in range(m - 2, -1, -1):
        mm[i] = (d[i] - c[i] * mm[i + 1]) / b[i]
    full = np.empty(n)
    full[1:-1] = mm
    full[0] = ((h0 + h1) * mm[0] - h0 * mm[1]) / h1
    full[-1] = ((ha + hb) * mm[-1] - hb * mm[-2]) / ha
    return full


def spline_eval(x: np.ndarray, y: np.ndarray, t: np.ndarray) -> np.ndarray:
    """Evaluate the not-a-knot cubic spline through (x, y) at t (line, parabola, constant when n is 1–3)."""
    n = len(x)
    if n == 1:
        return np.full(len(t), y[0])
    if n == 2:
        return y[0] + (y[1] - y[0]) * (t - x[0]) / (x[1] - x[0])
    if n == 3:
        coef = np.polyfit(x - x[0], y, 2)
        return np.polyval(coef, t - x[0])
    mo = _not_a_knot_moments(x, y)
    i = np.clip(np.searchsorted(x, t, side="right") - 1, 0, n - 2)
    h = x[i + 1] - x[i]
    a = x[i + 1] - t
    b = t - x[i]
    return (mo[i] * a ** 3 / (6 * h) + mo[i + 1] * b ** 3 / (6 * h)
            + (y[i] / h - mo[i] * h / 6) * a + (y[i + 1] / h - mo[i + 1] * h / 6) * b)


def spline_grid(pos_df: DataFrame, series: str, ts: str, value: str, step_micros: int = MICROS_5MIN,
                chunk: int = 4096, halo: int = 48) -> DataFrame:
    """Not-a-knot cubic spline of each series evaluated on a regular UTC grid.

    A series is cut into chunks of ``chunk`` positions, each fitted with
    ``halo`` extra knots on both sides. A cubic spline's dependence on a knot
    decays by about 2 - √3 ≈ 0.27 per knot, so 48 halo knots reproduce the
    whole-series spline to double precision while no task holds more than
    ``chunk + 2·halo`` readings.
    """
    x = pos_df.select(series, "pos", F.unix_micros(ts).alias("t"), F.col(value).alias("v"))
    totals = x.groupBy(series).agg(F.max("pos").alias("last_pos"))
    c = F.floor(F.col("pos") / chunk)
    r = F.col("pos") - c * chunk
    owners = F.array(c)
    owners = F.when(r < halo, F.array_union(owners, F.array(c - 1))).otherwise(owners)
    owners = F.when(r >= chunk - halo, F.array_union(owners, F.array(c + 1))).otherwise(owners)
    tagged = x.withColumn("chunk", F.explode(owners)).filter(F.col("chunk") >= 0) \
        .join(maybe_broadcast(totals), series)
    tagged = tagged.filter(F.col("chunk") * chunk <= F.col("last_pos"))

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("pos")
        ck = int(pdf["chunk"].iloc[0])
        last_pos = int(pdf["last_pos"].iloc[0])
        pos = pdf["pos"].to_numpy(np.int64)
        t = pdf["t"].to_numpy(np.int64)
        origin = t[0]
        xs = (t - origin) / 1e6
        ys = pdf["v"].to_numpy(np.float64)
        core_lo_pos = ck * chunk
        core_hi_pos = min((ck + 1) * chunk, last_pos + 1)
        t_lo = t[pos == core_lo_pos][0]
        if core_hi_pos > last_pos:
            t_hi = t[pos == last_pos][0]
            grid = np.arange(-(-t_lo // step_micros) * step_micros, t_hi + 1, step_micros, dtype=np.int64)
        else:
            t_hi = t[pos == core_hi_pos][0]
            grid = np.arange(-(-t_lo // step_micros) * step_micros, t_hi, step_micros, dtype=np.int64)
            grid = grid[grid < t_hi]
        vals = spline_eval(xs, ys, (grid - origin) / 1e6) if len(grid) else np.array([])
        return pd.DataFrame({series: np.full(len(grid), pdf[series].iloc[0], dtype=np.int64),
                             "g": grid, "value": vals})

    out = tagged.groupBy(series, "chunk").applyInPandas(fit, f"{series} long, g long, value double")
    return out.select(series, F.timestamp_micros("g").alias(ts), "value")
