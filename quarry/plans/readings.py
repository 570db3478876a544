"""Sensor-reading jobs: merge corrections, resample, interpolate, summarise and forecast.

``readings_merge`` is the clean input of every other job here: one row per
(series, instant), the latest correction winning and fault codes nulled.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core.keyed import maybe_broadcast
from ..core.moments import _partials, merge_partials
from ..core.position import position_within
from ..core.quantiles import exact_median
from ..core.session import folder_names, job_path, path_exists
from ..operators import timeseries as tsr
from ..sources.tables import read_table

SERIES = "series_id"
WINDOW = 20
HORIZON = 24


def merged(spark: SparkSession, root: str) -> DataFrame:
    """Clean readings: repeats once, NaN and -9999 null, latest ``ingested_at`` per (series, ts)."""
    r = read_table(spark, root, "readings", ["series_id", "ts", "value", "zone", "ingested_at"]).distinct()
    r = r.withColumn("value", tsr.clean_value("value"))
    return tsr.merge_latest(r, [SERIES, "ts"], "ingested_at", "value", ["zone"]) \
        .select(SERIES, "ts", "value", "zone", "ingested_at")


def readings_merge(spark: SparkSession, root: str) -> DataFrame:
    """Merge readings and upsert them into the clean table of ``root``; report fault-coded and NaN values."""
    raw = read_table(spark, root, "readings")
    raw.filter(F.isnan("value") | (F.col("value") == F.lit(tsr.FAULT_CODE))) \
        .write.mode("overwrite").parquet(job_path(spark, "readings_merge", "faults"))
    return upsert_readings(merged(spark, root), job_path(spark, "readings_merge", hashlib.md5(root.encode()).hexdigest()[:12]))


def upsert_readings(arriving: DataFrame, target: str) -> DataFrame:
    """Merge rows into the table kept below ``target``, one row per (series_id, ts), and return it.

    A stored row stays unless an arriving one is a later correction. Each call
    writes a new numbered version; the newest one that was written to its end
    is the table. A run that stops on the way leaves it in place, and
    repeating a run changes nothing.
    """
    spark = arriving.sparkSession
    versions = folder_names(spark, target)
    complete = [v for v in versions if path_exists(spark, f"{target}/{v}/_SUCCESS")]
    rows = arriving
    if complete:
        rows = spark.read.schema(arriving.schema).parquet(f"{target}/{max(complete)}").unionByName(arriving).distinct()
        rows = tsr.merge_latest(rows, [SERIES, "ts"], "ingested_at", "value", ["zone"]).select(*arriving.columns)
    number = int(versions[-1].split("-")[1]) + 1 if versions else 1
    version = f"{target}/version-{number:09d}"
    # The merge already hash-partitions by (series, ts), which stays balanced when one series dominates.
    rows.sortWithinPartitions(SERIES, "ts").write.parquet(version)
    return spark.read.parquet(version)


READINGS_MERGE_SQL = """
WITH d AS (SELECT DISTINCT series_id, ts, CASE WHEN isnan(value) OR value = -9999.0 THEN NULL ELSE value END AS value,
                  zone, ingested_at FROM readings),
r AS (SELECT *, row_number() OVER (PARTITION BY series_id, ts
                                   ORDER BY ingested_at DESC, value IS NOT NULL DESC, value DESC, zone DESC) AS k FROM d)
SELECT series_id, ts, value, zone, ingested_at FROM r WHERE k = 1
"""

_MERGED_SQL = READINGS_MERGE_SQL.strip()


def readings_hourly(spark: SparkSession, root: str) -> DataFrame:
    """Hourly count, mean, min and max per series, every hour from first to last reading."""
    m = merged(spark, root)
    hour = F.date_trunc("hour", "ts")
    agg = m.groupBy(SERIES, hour.alias("hour")).agg(
        F.count("value").cast("long").alias("n_values"), F.avg("value").alias("mean_value"),
        F.min("value").alias("min_value"), F.max("value").alias("max_value"))
    span = m.groupBy(SERIES).agg(F.min("ts").alias("a"), F.max("ts").alias("b"))
    spine = span.select(SERIES, F.explode(F.sequence(F.date_trunc("hour", "a"), F.date_trunc("hour", "b"),
                                                     F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    return spine.join(agg, [SERIES, "hour"], "left").select(
        SERIES, "hour", F.coalesce("n_values", F.lit(0)).cast("long").alias("n_values"),
        "mean_value", "min_value", "max_value")


READINGS_HOURLY_SQL = f"""
WITH m AS ({_MERGED_SQL}),
a AS (SELECT series_id, date_trunc('hour', ts) AS hour, count(value) AS n_values, avg(value) AS mean_value,
             min(value) AS min_value, max(value) AS max_value FROM m GROUP BY ALL),
s AS (SELECT series_id, unnest(generate_series(date_trunc('hour', min(ts)), date_trunc('hour', max(ts)),
                                                INTERVAL 1 HOUR)) AS hour FROM m GROUP BY series_id)
SELECT s.series_id, s.hour, coalesce(n_values, 0) AS n_values, mean_value, min_value, max_value
FROM s LEFT JOIN a ON s.series_id = a.series_id AND s.hour = a.hour
"""


def _positions(spark: SparkSession, root: str, non_null: bool) -> DataFrame:
    m = merged(spark, root)
    if non_null:
        m = m.filter(F.col("value").isNotNull())
    return tsr.with_positions(m.select(SERIES, "ts", "value"), SERIES, "ts")


def readings_upsample(spark: SparkSession, root: str) -> DataFrame:
    """Five-minute grid per series with linear interpolation in time."""
    return tsr.linear_grid(_positions(spark, root, True), SERIES, "ts", "value")


READINGS_UPSAMPLE_SQL = f"""
WITH m AS (SELECT * FROM ({_MERGED_SQL}) WHERE value IS NOT NULL),
u AS (SELECT series_id, epoch_us(ts) AS t, value FROM m),
g AS (SELECT series_id, unnest(range(CAST(floor(min(t) / 300000000) * 300000000 AS BIGINT),
                                     CAST(ceil(max(t) / 300000000) * 300000000 AS BIGINT) + 1, 300000000)) AS g
      FROM u GROUP BY series_id),
j AS (SELECT g.series_id, g.g,
             (SELECT max_by(struct_pack(t := t, v := value), t) FROM u WHERE u.series_id = g.series_id AND u.t <= g.g) AS p,
             (SELECT min_by(struct_pack(t := t, v := value), t) FROM u WHERE u.series_id = g.series_id AND u.t > g.g) AS n
      FROM g)
SELECT series_id, make_timestamp(g) AS ts,
       CASE WHEN p IS NULL THEN NULL WHEN p.t = g OR n IS NULL THEN p.v
            ELSE p.v + (n.v - p.v) * (g - p.t) / (n.t - p.t) END AS value,
       NOT coalesce(p.t = g, false) AS interpolated
FROM j
"""


def readings_spline(spark: SparkSession, root: str) -> DataFrame:
    """Not-a-knot cubic spline of each series on the five-minute grid within its span."""
    return tsr.spline_grid(_positions(spark, root, True), SERIES, "ts", "value")


def readings_local_daily(spark: SparkSession, root: str) -> DataFrame:
    """Daily min, max and mean per series by the sensor's local calendar day."""
    m = merged(spark, root)
    local_date = F.to_date(F.from_utc_timestamp("ts", F.col("zone")))
    return m.groupBy(SERIES, local_date.alias("local_date")).agg(
        F.count("value").cast("long").alias("n_values"), F.min("value").alias("min_value"),
        F.max("value").alias("max_value"), F.avg("value").alias("mean_value"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))


READINGS_LOCAL_DAILY_SQL = f"""
WITH m AS ({_MERGED_SQL})
SELECT series_id, CAST(timezone(zone, ts) AS DATE) AS local_date, count(value) AS n_values,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM m GROUP BY ALL
"""


def readings_quarterly(spark: SparkSession, root: str) -> DataFrame:
    """Quarter label, first and last day, last weekday, mean and count per series and UTC quarter."""
    m = merged(spark, root)
    start = F.to_date(F.date_trunc("quarter", "ts"))
    g = m.groupBy(SERIES, start.alias("start_date")).agg(
        F.count("value").cast("long").alias("n_values"), F.avg("value").alias("mean_value"))
    end = F.last_day(F.add_months("start_date", 2))
    dow = F.dayofweek(end)
    last_weekday = F.when(dow == 7, F.date_sub(end, 1)).when(dow == 1, F.date_sub(end, 2)).otherwise(end)
    return g.select(SERIES, F.concat(F.year("start_date").cast("string"), F.lit("Q"),
                                     F.quarter("start_date").cast("string")).alias("quarter"),
                    "start_date", end.alias("end_date"), last_weekday.alias("last_weekday"), "n_values", "mean_value")


READINGS_QUARTERLY_SQL = f"""
WITH m AS ({_MERGED_SQL}),
g AS (SELECT series_id, CAST(date_trunc('quarter', ts) AS DATE) AS start_date, count(value) AS n_values,
             avg(value) AS mean_value FROM m GROUP BY ALL),
e AS (SELECT *, last_day(start_date + INTERVAL 2 MONTH) AS end_date FROM g)
SELECT series_id, CAST(year(start_date) AS VARCHAR) || 'Q' || CAST(quarter(start_date) AS VARCHAR) AS quarter,
       start_date, CAST(end_date AS DATE) AS end_date,
       CAST(CASE dayofweek(end_date) WHEN 6 THEN end_date - INTERVAL 1 DAY WHEN 0 THEN end_date - INTERVAL 2 DAY
            ELSE end_date END AS DATE) AS last_weekday, n_values, mean_value
FROM e
"""


def readings_disturbance(spark: SparkSession, root: str) -> DataFrame:
    """How disturbed each sensor has been of late: its largest deviation from its mean, halved with every newer reading."""
    m = merged(spark, root).select(SERIES, "ts", F.when(F.abs("value") < float("inf"), F.col("value")).alias("value")).cache()
    usual = m.groupBy(SERIES).agg(F.avg("value").alias("usual"))
    x = tsr.with_positions(m, SERIES, "ts").join(maybe_broadcast(usual), SERIES).withColumn("deviation", F.abs(F.col("value") - F.col("usual")))
    return tsr.fading_maximum(x, SERIES, "deviation", "level").select(SERIES, "ts", "deviation", "level")


def readings_running(spark: SparkSession, root: str) -> DataFrame:
    """Running count, sum and mean of each series' values in time order."""
    m = merged(spark, root).select(SERIES, "ts", "value")
    r = tsr.running_totals(m, SERIES, "ts", "value")
    return r.select(SERIES, "ts", F.col("running_count").cast("long"), "running_sum", "running_mean")


READINGS_RUNNING_SQL = f"""
WITH m AS ({_MERGED_SQL}),
r AS (SELECT series_id, ts,
             count(value) OVER w AS running_count, coalesce(sum(value) OVER w, 0.0) AS running_sum FROM m
      WINDOW w AS (PARTITION BY series_id ORDER BY ts ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT series_id, ts, running_count, running_sum,
       CASE WHEN running_count > 0 THEN running_sum / running_count END AS running_mean FROM r
"""


def readings_lags(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with the three before it in its series, by position."""
    return tsr.lag_frames(_positions(spark, root, False), SERIES, "ts", "value", 3)


READINGS_LAGS_SQL = f"""
WITH m AS ({_MERGED_SQL})
SELECT series_id, ts, [value, lag(value, 1) OVER w, lag(value, 2) OVER w, lag(value, 3) OVER w] AS frame
FROM m WINDOW w AS (PARTITION BY series_id ORDER BY ts)
"""


def readings_windows(spark: SparkSession, root: str) -> DataFrame:
    """Twenty consecutive values and the same window one step ahead, per start position."""
    w = tsr.sliding_windows(_positions(spark, root, True), SERIES, "ts", "value", WINDOW)
    return w.select(SERIES, "start_ts", "inputs", "targets")


READINGS_WINDOWS_SQL = f"""
WITH m AS (SELECT * FROM ({_MERGED_SQL}) WHERE value IS NOT NULL),
w AS (SELECT series_id, ts AS start_ts,
             list(value) OVER (PARTITION BY series_id ORDER BY ts ROWS BETWEEN CURRENT ROW AND 20 FOLLOWING) AS v
      FROM m)
SELECT series_id, start_ts, v[1:20] AS inputs, v[2:21] AS targets FROM w WHERE len(v) = 21
"""


def readings_gaps(spark: SparkSession, root: str, k: float = 3.0) -> DataFrame:
    """Silences of a series that are longer than ``k`` times its median interval between reports."""
    reports = _positions(spark, root, False).withColumn("micros", F.unix_micros("ts"))
    frames = tsr.lag_frames(reports, SERIES, "ts", "micros", 1).select(SERIES, "ts", F.col("frame")[1].alias("before"))
    intervals = frames.filter("before IS NOT NULL").withColumn("length", F.unix_micros("ts") - F.col("before"))
    usual = exact_median(intervals, [SERIES], "length", "usual")
    return intervals.join(usual, SERIES).filter(F.col("length") > F.lit(k) * F.col("usual")).select(
        SERIES, F.timestamp_micros("before").alias("gap_start"), F.col("ts").alias("gap_end"), (F.col("length") / 1e6).alias("gap_seconds"), (F.col("usual") / 1e6).alias("usual_seconds"))


READINGS_GAPS_SQL = f"""
WITH m AS ({_MERGED_SQL}),
i AS (SELECT series_id, lag(ts) OVER (PARTITION BY series_id ORDER BY ts) AS gap_start, ts AS gap_end FROM m),
d AS (SELECT *, epoch_us(gap_end) - epoch_us(gap_start) AS length FROM i WHERE gap_start IS NOT NULL),
u AS (SELECT series_id, quantile_cont(CAST(length AS DOUBLE), 0.5) AS usual FROM d GROUP BY series_id)
SELECT series_id, gap_start, gap_end, length / 1e6 AS gap_seconds, usual / 1e6 AS usual_seconds
FROM d JOIN u USING (series_id) WHERE length > 3 * usual
"""


def local_log(spark: SparkSession, root: str) -> DataFrame:
    """Readings as a sensor without time zone writes them: position within series and zone, and the wall-clock time."""
    m = merged(spark, root).withColumn("_t", F.unix_micros("ts").cast("double"))
    placed = position_within(m, [SERIES, "zone"], [F.col("ts")], "_t", out="position")
    return placed.select(SERIES, "zone", "position", F.from_utc_timestamp("ts", F.col("zone")).cast("timestamp_ntz").alias("local_time"))


def with_instants(log: DataFrame) -> DataFrame:
    """Add the instant of each wall-clock time of ``log``, and whether its zone has it twice.

    When clocks go back, the rows of a series start the second pass of the
    repeated time where the wall clock does not advance. Without such a row
    they are undecided and get null.
    """
    wall = F.col("local_time").cast("timestamp")
    log = log.withColumn("early", F.to_utc_timestamp(wall, F.col("zone")))
    late = [F.when(F.from_utc_timestamp(F.col("early") + F.expr(f"INTERVAL {m} MINUTES"), F.col("zone")) == wall, F.col("early") + F.expr(f"INTERVAL {m} MINUTES")) for m in (30, 60, 120)]
    log = log.withColumn("late", F.coalesce(*late)).withColumn("ambiguous", F.col("late").isNotNull())
    change = Window.partitionBy(SERIES, "zone", F.to_date("local_time")).orderBy("position")
    repeated = log.filter("ambiguous").withColumn("back", F.coalesce((F.col("local_time") <= F.lag("local_time").over(change)).cast("int"), F.lit(0)))
    second = F.max("back").over(change.rowsBetween(Window.unboundedPreceding, 0))
    decided = F.max("back").over(change.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)) == 1
    repeated = repeated.withColumn("utc_time", F.when(decided, F.when(second == 1, F.col("late")).otherwise(F.col("early"))))
    once = log.filter(~F.col("ambiguous")).withColumn("utc_time", F.col("early"))
    columns = [SERIES, "zone", "position", "local_time", "utc_time", "ambiguous"]
    return once.select(*columns).unionByName(repeated.select(*columns))


def readings_local_to_utc(spark: SparkSession, root: str) -> DataFrame:
    """True instants of readings logged in local time; undecided rows are reported."""
    found = with_instants(local_log(spark, root))
    found.filter("utc_time IS NULL").write.mode("overwrite").parquet(job_path(spark, "readings_local_to_utc", "undecided"))
    return found


def readings_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Per-series linear autoregression on 20 lags (with intercept), rolled forward 24 steps.

    The least-squares fit of each series comes from its merged moment
    summary (computed per partition, merged by row of the scatter matrix);
    the forecast starts from the series' last 20 values.
    """
    pos = _positions(spark, root, True).cache()
    win = tsr.sliding_windows(pos, SERIES, "ts", "value", WINDOW)
    z = win.select(F.col(SERIES).alias("g"),
                   F.concat("inputs", F.slice("targets", WINDOW, 1)).alias("z"))
    merged_rows = merge_partials(_partials(z, "z", "g", None, None))
    # The last 20 values of each series by position: a per-series maximum (partial aggregation, so a
    # dominant series costs one row per task) and a filter, never a whole-series window.
    tail_start = pos.groupBy(SERIES).agg((F.max("pos") - WINDOW + 1).alias("_from"))
    last = pos.join(maybe_broadcast(tail_start), SERIES).filter(F.col("pos") >= F.col("_from")) \
        .groupBy(SERIES).agg(F.array_sort(F.collect_list(F.struct("pos", "value"))).alias("_l")) \
        .select(F.col(SERIES).alias("g"), F.transform("_l", lambda e: e["value"]).alias("last"))
    rows = merged_rows.join(maybe_broadcast(last), "g", "inner")
    width = WINDOW
    horizon = HORIZON

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("i")
        mean = np.asarray(pdf["mean"].iloc[0], dtype=np.float64)
        s = np.vstack([np.asarray(r, dtype=np.float64) for r in pdf["srow"]])
        sxx = s[:width, :width]
        sxy = s[:width, width]
        w = np.linalg.pinv(sxx) @ sxy
        b = mean[width] - mean[:width] @ w
        hist = list(np.asarray(pdf["last"].iloc[0], dtype=np.float64))
        out = []
        for _ in range(horizon):
            nxt = float(b + np.dot(np.asarray(hist[-width:]), w))
            out.append(nxt)
            hist.append(nxt)
        return pd.DataFrame({SERIES: np.full(horizon, int(pdf["g"].iloc[0]), dtype=np.int64),
                             "step": np.arange(1, horizon + 1, dtype=np.int32), "forecast": out})

    return rows.groupBy("g").applyInPandas(solve, f"{SERIES} long, step int, forecast double")
