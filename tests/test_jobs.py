"""Laws of jobs that learn, merge or quarantine, on small tables."""

from __future__ import annotations

import datetime as dt
import email.message
import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.core.session import fresh_path
from quarry.plans import digit_models, digits, districts, housing, readings
from quarry.sources.tables import table_identity


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_boosting_starts_from_the_mean_with_a_tenth_of_a_tree(spark, tiny):
    stages = housing.district_boosting_stages(spark, tiny, stages=15).toPandas()
    rows = districts.district_split_by_id(spark, tiny).join(districts.distinct_districts(spark, tiny), "district_id").toPandas()
    labels, mean = rows.median_house_value[rows.is_test], rows.median_house_value[~rows.is_test].mean()
    alone = ((labels - mean) ** 2).mean()
    assert 0.8 * alone < stages.valid_mse[0] < 1.01 * alone
    assert stages.is_best.sum() == 1 and stages.valid_mse[stages.is_best].iloc[0] == stages.valid_mse.min()


def test_merging_partials_does_not_depend_on_their_number(spark, monkeypatch):
    from quarry.core import moments
    rows = spark.range(0, 40, 1, 20).select(F.lit(0).alias("k"), F.spark_partition_id().alias("part"), F.col("id").alias("v")).dropDuplicates(["part"])
    merge = lambda p: p.head(1).assign(v=p["v"].sum())
    want = rows.agg(F.sum("v")).first()[0]
    for fan_in in (2, 3, 128):
        monkeypatch.setattr(moments, "FAN_IN", fan_in)
        merged = moments.merge_in_tree(rows, ["k"], 20, merge, "k int, part int, v long").collect()
        assert [r["v"] for r in merged] == [want]


def test_upserts_in_any_order_give_the_same_table(spark, tiny):
    clean = readings.merged(spark, tiny).cache()
    raw = spark.read.parquet(f"{tiny}/readings.parquet").distinct().withColumn("value", readings.tsr.clean_value("value"))
    want = {tuple(r) for r in clean.collect()}
    target = fresh_path(spark, "test-upsert")
    for part in random.Random(1).sample(range(3), 3) + [1]:
        rows = raw.where(F.pmod(F.xxhash64("series_id", "ingested_at"), F.lit(3)) == part)
        rows = readings.tsr.merge_latest(rows, ["series_id", "ts"], "ingested_at", "value", ["zone"]).select(*clean.columns)
        out = readings.upsert_readings(rows, target)
    assert {tuple(r) for r in out.collect()} == want and out.count() == len(want)


def test_a_stopped_upsert_loses_no_row(spark, tiny):
    clean = readings.merged(spark, tiny).where("series_id % 2 = 0").cache()
    target = fresh_path(spark, "test-upsert")
    readings.upsert_readings(clean, target)
    # A version made up for the test, as a run leaves it that stops while it writes.
    clean.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{target}/version-000000002")
    out = readings.upsert_readings(clean.limit(3), target)
    assert {tuple(r) for r in out.collect()} == {tuple(r) for r in clean.collect()}


def test_models_are_named_by_their_tables(spark, data_dir):
    small, large = (table_identity(spark, os.path.join(data_dir, s), "districts") for s in ("sf0.001", "sf0.01"))
    assert small != large and small == table_identity(spark, os.path.join(data_dir, "sf0.001"), "districts")


def test_local_logs_get_their_instants_back(spark, sf):
    found = readings.readings_local_to_utc(spark, sf).cache()
    placed = readings.position_within(readings.merged(spark, sf).withColumn("t", F.unix_micros("ts").cast("double")), ["series_id", "zone"], [F.col("ts")], "t", out="position")
    both = found.join(placed.select("series_id", "zone", "position", "ts"), ["series_id", "zone", "position"])
    assert both.count() == found.count()
    assert both.where("utc_time != ts").count() == 0
    assert found.where("utc_time IS NULL AND NOT ambiguous").count() == 0


def test_repeated_hour_is_told_apart_by_order(spark):
    # A log made up for the test, of the night clocks went back in Berlin and of a sensor silent in between.
    times = ["01:50", "02:10", "02:40", "02:05", "02:50", "03:10"]
    rows = [(1, "Europe/Berlin", k, f"2023-10-29 {t}:00") for k, t in enumerate(times)] + [(2, "Europe/Berlin", 0, "2023-10-29 02:30:00")]
    log = spark.createDataFrame(rows, "series_id long, zone string, position long, local_time string").withColumn("local_time", F.col("local_time").cast("timestamp_ntz"))
    got = {(r["series_id"], r["position"]): (r["t"], r["ambiguous"]) for r in readings.with_instants(log).withColumn("t", F.date_format("utc_time", "HH:mm")).collect()}
    assert [got[1, k] for k in range(6)] == [("23:50", False), ("00:10", True), ("00:40", True), ("01:05", True), ("01:50", True), ("02:10", False)]
    assert got[2, 0] == (None, True)


def test_elastic_net_is_the_minimum(spark, sf):
    rows = housing.linear_rows(spark, sf).toPandas()[housing.LINEAR_FEATURES + [housing.LABEL]].to_numpy()
    z = (rows - rows.mean(0)) / np.where(rows.std(0) == 0, 1, rows.std(0))
    x, y = z[:, :-1], z[:, -1]
    w = np.array([r["coefficient"] for r in housing.district_elastic_net(spark, sf).collect()[1:]])
    slope = x.T @ (x @ w - y) / len(y) + 0.05 * w
    assert np.allclose(slope[w != 0], -0.05 * np.sign(w[w != 0]), atol=1e-6) and (abs(slope[w == 0]) <= 0.05 + 1e-9).all()


def test_operating_point_follows_from_the_scores(spark):
    draw = np.random.default_rng(3)
    target = draw.random(400) < 0.2
    score = np.round(draw.normal(size=400) + 2.5 * target, 1)
    got = digit_models.operating_point(spark.createDataFrame([(float(s), float(t)) for s, t in zip(score, target)], "score double, target double"), 0.9).first()
    good = [t for t in np.unique(score) if target[score >= t].mean() >= 0.9]
    assert got["threshold"] == min(good) and got["tp"] == (target & (score >= min(good))).sum() and got["tp"] + got["fp"] + got["fn"] + got["tn"] == 400
    pairs = score[target][:, None] - score[~target]
    assert np.isclose(got["auc"], ((pairs > 0) + 0.5 * (pairs == 0)).mean())


def test_price_tree_splits_are_the_best(spark, tiny):
    tree = housing.district_price_tree(spark, tiny).toPandas().set_index("node_id")
    data = districts.distinct_districts(spark, tiny).drop("ocean_proximity").join(districts.district_features(spark, tiny).select("district_id", "bedrooms_filled", "level"), "district_id").toPandas()
    levels = sorted(data.level.dropna().unique())
    data["level"] = data.level.map({v: k for k, v in enumerate(levels)}).fillna(-1)
    names = ["longitude", "latitude", "housing_median_age", "total_rooms", "bedrooms_filled", "population", "households", "median_income", "level"]
    spread = lambda y: ((y - y.mean()) ** 2).sum()
    parts = {0: data}
    for node, row in tree.iterrows():
        part = parts[node]
        assert len(part) == row.n_districts and np.isclose(part.median_house_value.mean(), row.mean_value)
        if row.feature is not None:
            y = part.median_house_value
            cuts = [(f, (a + b) / 2) for f in names for v in [np.unique(part[f])] for a, b in zip(v, v[1:])]
            least = min(spread(y[part[f] <= t]) + spread(y[part[f] > t]) for f, t in cuts)
            left = part[row.feature] <= row.threshold
            assert np.isclose(spread(y[left]) + spread(y[~left]), least)
            parts |= {2 * node + 1: part[left], 2 * node + 2: part[~left]}
    assert len(tree) > 7 and sorted(parts) == tree.index.tolist()


def test_large_sets_of_scans_are_cut_into_partitions_that_a_task_can_hold(spark, sf, monkeypatch):
    monkeypatch.setattr(digit_models, "ROWS_PER_PARTITION", 40)
    folds = digit_models._folds(spark, sf)
    sizes = [r["count"] for r in folds.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) > 1 and max(sizes) < 80
    assert sum(sizes) == digits.images(spark, sf).count()
