"""Scale helpers against brute force on small frames built here (with ties, nulls and a hot key)."""

from __future__ import annotations

import hashlib
import struct

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from quarry.core.keyed import uniform, uniform_sql
from quarry.core.moments import fold_batches, group_means, scatter_summary, within_scatter
from quarry.core.position import position_within, prefix_sums
from quarry.core.quantiles import exact_quantiles
from quarry.operators.split import id_hash_byte, largest_remainder_quotas, stratified_split


def test_exact_quantiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    rows = []
    for g, n in [("hot", 3000), ("small", 5), ("one", 1), ("ties", 40)]:
        vals = rng.normal(size=n) if g != "ties" else np.repeat([1.0, 2.0], n // 2)
        rows += [(g, float(v)) for v in vals]
    rows += [("small", None), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r["g"]: r for r in exact_quantiles(df, ["g"], "v", [0.25, 0.5, 0.75]).collect()}
    pdf = pd.DataFrame(rows, columns=["g", "v"]).dropna()
    for g, sub in pdf.groupby("g"):
        want = np.quantile(sub["v"].to_numpy(), [0.25, 0.5, 0.75])
        assert np.allclose([got[g]["q0"], got[g]["q1"], got[g]["q2"]], want)
        assert got[g]["n"] == len(sub)
    assert "empty" not in got


def test_positions_are_a_permutation_in_order(spark):
    rng = np.random.default_rng(2)
    keys = ["hot"] * 500 + ["a"] * 30 + ["b"] * 3
    vals = rng.permutation(len(keys)).astype(float)
    df = spark.createDataFrame(list(zip(keys, vals.tolist())), "k string, v double")
    got = position_within(df, ["k"], [F.col("v")], "v", rows_per_bucket=50).toPandas()
    for k, sub in got.groupby("k"):
        sub = sub.sort_values("v")
        assert sub["pos"].tolist() == list(range(len(sub)))


def test_prefix_sums_match_cumsum(spark):
    rng = np.random.default_rng(3)
    rows = [("s", float(i), float(rng.integers(0, 5))) for i in range(300)] + [("t", 1.0, 2.0)]
    df = spark.createDataFrame(rows, "k string, t double, x double")
    got = prefix_sums(df, ["k"], [F.col("t")], "t", {"cx": F.col("x")}, rows_per_bucket=40).toPandas()
    for k, sub in got.groupby("k"):
        sub = sub.sort_values("t")
        assert np.allclose(sub["cx"].to_numpy(), np.cumsum(sub["x"].to_numpy()))


def test_keyed_uniform_matches_duckdb(spark):
    df = spark.range(50).select(F.col("id"), uniform(42, "id").alias("u"))
    got = {r["id"]: r["u"] for r in df.collect()}
    con = duckdb.connect()
    want = dict(con.execute(f"SELECT i, {uniform_sql(42, 'i')} FROM range(50) t(i)").fetchall())
    assert all(abs(got[i] - want[i]) < 1e-15 for i in range(50))
    assert all(0 <= v < 1 for v in got.values())


def test_id_hash_byte_is_md5_of_little_endian_bytes(spark):
    ids = [0, 1, 2, 255, 256, 123456789012, -1, -987654321]
    df = spark.createDataFrame([(i,) for i in ids], "id long").select("id", id_hash_byte(F.col("id")).alias("b"))
    got = {r["id"]: r["b"] for r in df.collect()}
    for i in ids:
        assert got[i] == hashlib.md5(struct.pack("<q", i)).digest()[-1]


def test_largest_remainder_quotas():
    q = largest_remainder_quotas({1.0: 10, 2.0: 10, 3.0: 1}, 7)
    assert sum(q.values()) == 7
    assert q == {1.0: 4, 2.0: 3, 3.0: 0} or q == {1.0: 3, 2.0: 4, 3.0: 0}
    assert largest_remainder_quotas({1: 10, 2: 10}, 5) == {1: 3, 2: 2}


def test_stratified_split_meets_quotas_and_ignores_partitioning(spark):
    rows = [(i, float(i % 3 + 1)) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "id long, s double")
    a, quotas = stratified_split(df, "id", "s", 0.2, 7)
    b, _ = stratified_split(df.repartition(7), "id", "s", 0.2, 7)
    ta = a.filter("is_test").groupBy("s").count().collect()
    assert {r["s"]: r["count"] for r in ta} == {k: v for k, v in quotas.items() if v}
    assert sorted(r["id"] for r in a.filter("is_test").collect()) == sorted(r["id"] for r in b.filter("is_test").collect())


def test_scatter_summary_and_batch_fold_equal_numpy(spark):
    rng = np.random.default_rng(6)
    x = rng.normal(size=(200, 4)) * [1, 10, 100, 0]
    rows = [(i % 9, [float(v) for v in r]) for i, r in enumerate(x)]
    df = spark.createDataFrame(rows, "b long, x array<double>").repartition(5)
    n, mean, s = scatter_summary(df, "x")[0]
    xc = x - x.mean(0)
    assert n == 200 and np.allclose(mean, x.mean(0)) and np.allclose(s, xc.T @ xc)
    means = group_means(df, "x", "b")
    n2, mean2, s2 = fold_batches(means, within_scatter(df, "x", "b", means))
    assert n2 == 200 and np.allclose(mean2, x.mean(0)) and np.allclose(s2, xc.T @ xc)


def test_positions_over_many_slices_with_a_dominant_key(spark, monkeypatch):
    from quarry.core import position
    monkeypatch.setattr(position, "RANGES", 4)
    draw = np.random.default_rng(5)
    values = np.concatenate([np.exp(draw.normal(size=600) * 3), np.full(80, 2.5), [-1.0]])
    rows = [("hot" if k % 10 else "cold", float(v), k) for k, v in enumerate(values)] + [("hot", None, -1)]
    df = spark.createDataFrame(rows, "k string, v double, id int").repartition(5)
    got = position_within(df, ["k"], [F.col("v"), F.col("id")], "v", rows_per_bucket=20).toPandas()
    assert position.add_order_bucket(df, "v", rows_per_bucket=20).select("_bucket").distinct().count() > 8
    for _, sub in got.groupby("k"):
        order = sub.sort_values(["v", "id"], na_position="first")
        assert order.pos.tolist() == list(range(len(order)))
