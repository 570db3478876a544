"""Operators against brute force on made-up rows."""

from __future__ import annotations

import datetime as dt
import math
import re

import numpy as np
import pandas as pd
from pyspark.sql import functions as F
from quarry.operators import episodes as ep
from quarry.operators import timeseries as tsr
from quarry.operators.aggregate import histogram, pivot_margins
from quarry.plans.housing import lasso_cd


def test_discounted_returns_long_episode_across_chunks(spark):
    rng = np.random.default_rng(7)
    rewards = {1: rng.normal(size=50).tolist(), 2: [10.0, 0.0, -50.0], 3: [None, 1.0]}
    rows = []
    for e, rs in rewards.items():
        step = 0
        for r in rs:
            rows.append((e, step, r))
            step += 1 if e != 1 else int(rng.integers(1, 3))  # gaps in step numbers
    df = spark.createDataFrame(rows, "e long, s int, r double")
    got = ep.discounted_returns(df, "e", "s", "r", 0.8, chunk_steps=7).toPandas()
    for e, rs in rewards.items():
        g, want = 0.0, []
        for r in reversed(rs):
            g = (r or 0.0) + 0.8 * g
            want.append(g)
        sub = got[got["e"] == e].sort_values("s")
        assert np.allclose(sub["discounted_return"].to_numpy(), list(reversed(want)))
    # The worked example: rewards 10, 0, -50 with discount 0.8 give -22, -40, -50.
    assert np.allclose(got[got["e"] == 2].sort_values("s")["discounted_return"], [-22, -40, -50])


def test_q_iteration_matches_numpy(spark):
    model = pd.DataFrame({"state": [0, 0, 1, 1], "action": [0, 1, 0, 0], "next_state": [0, 1, 0, 1],
                          "probability": [1.0, 1.0, 0.5, 0.5], "mean_reward": [1.0, 0.0, 2.0, None],
                          "terminal_share": [0.0, 0.0, 0.0, 1.0]})
    got = ep.q_iteration(spark.createDataFrame(model), 0.9).toPandas().set_index(["state", "action"])
    q = {(0, 0): 0.0, (0, 1): 0.0, (1, 0): 0.0}
    for _ in range(10_000):
        v = {s: max(val for (ss, _), val in q.items() if ss == s) for s in (0, 1)}
        new = {(0, 0): 1 + 0.9 * v[0], (0, 1): 0.9 * v[1], (1, 0): 0.5 * (2 + 0.9 * v[0]) + 0.5 * 0.0}
        done = max(abs(new[k] - q[k]) for k in q) <= 1e-9
        q = new
        if done:
            break
    for k, v in q.items():
        assert math.isclose(got.loc[k, "q_value"], v, rel_tol=1e-7)


def test_merge_latest_rule(spark):
    t = dt.datetime(2023, 1, 1)
    rows = [(1, t, 1.0, t), (1, t, 2.0, t + dt.timedelta(hours=1)), (1, t, None, t + dt.timedelta(hours=1)),
            (2, t, None, t), (2, t, 5.0, t)]
    df = spark.createDataFrame(rows, "s long, ts timestamp, value double, ingested_at timestamp")
    got = {r["s"]: r["value"] for r in tsr.merge_latest(df, ["s", "ts"], "ingested_at", "value", []).collect()}
    assert got == {1: 2.0, 2: 5.0}


def test_not_a_knot_spline_reproduces_a_cubic():
    x = np.array([0.0, 1.0, 2.5, 3.0, 4.2, 6.0, 7.0])
    f = lambda t: 0.5 * t ** 3 - 2 * t ** 2 + t - 3
    t = np.linspace(0, 7, 50)
    assert np.allclose(tsr.spline_eval(x, f(x), t), f(t))
    assert np.allclose(tsr.spline_eval(x[:3], (x[:3]) ** 2, np.array([0.5])), [0.25])


def test_chunked_spline_equals_whole_series(spark):
    rng = np.random.default_rng(8)
    t0 = dt.datetime(2023, 1, 1)
    times = np.cumsum(rng.integers(200, 900, size=400))
    rows = [(1, t0 + dt.timedelta(seconds=int(s)), float(np.sin(s / 3000.0) + rng.normal() * 0.1)) for s in times]
    df = spark.createDataFrame(rows, "sid long, ts timestamp, value double")
    pos = tsr.with_positions(df, "sid", "ts")
    whole = tsr.spline_grid(pos, "sid", "ts", "value", chunk=4096).toPandas().sort_values("ts")
    parts = tsr.spline_grid(pos, "sid", "ts", "value", chunk=60, halo=48).toPandas().sort_values("ts")
    assert len(whole) == len(parts)
    assert np.allclose(whole["value"].to_numpy(), parts["value"].to_numpy(), atol=1e-9)


def test_linear_grid_brute_force(spark):
    t0 = dt.datetime(2023, 1, 1, 0, 2)
    rows = [(1, t0, 1.0), (1, t0 + dt.timedelta(minutes=13), 3.0), (1, dt.datetime(2023, 1, 1, 0, 20), 5.0)]
    df = spark.createDataFrame(rows, "sid long, ts timestamp, value double")
    got = tsr.linear_grid(tsr.with_positions(df, "sid", "ts"), "sid", "ts", "value").toPandas().sort_values("ts")
    assert got["ts"].dt.strftime("%H:%M").tolist() == ["00:00", "00:05", "00:10", "00:15", "00:20"]
    v = got["value"].tolist()
    assert v[0] is None or math.isnan(v[0])
    assert np.allclose(v[1:], [1 + 2 * 3 / 13, 1 + 2 * 8 / 13, 3.0, 5.0])
    assert got["interpolated"].tolist() == [True, True, True, False, False]


def test_histogram_constant_column_and_closed_last_bin(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0), (None, 5.0)], "a double, b double")
    got = histogram(df, ["a", "b"], 4).toPandas()
    a = got[got["column_name"] == "a"].sort_values("bin")
    assert a["n_values"].tolist() == [1, 0, 1, 1]
    b = got[got["column_name"] == "b"].sort_values("bin")
    assert b["lower"].iloc[0] == 4.5 and b["upper"].iloc[-1] == 5.5 and b["n_values"].sum() == 4


def test_pivot_margins_use_base_rows(spark):
    rows = [("i", "a", 1.0), ("i", "a", 3.0), ("i", "b", 10.0), ("j", "a", None)]
    got = {(r[0], r[1]): (r[2], r[3]) for r in pivot_margins(spark.createDataFrame(rows, "x string, y string, v double"),
                                                              "x", "y", "v").collect()}
    assert got[("All", "All")] == (14.0 / 3, 3)
    assert got[("i", "All")] == (14.0 / 3, 3)
    assert ("j", "a") not in got


def test_lasso_soft_thresholds_an_orthogonal_design():
    c = np.eye(3)
    r = np.array([0.5, -0.05, -0.3])
    assert np.allclose(lasso_cd(c, r, 0.1), [0.4, 0.0, -0.2])


def test_windows_and_lags_cross_chunks(spark):
    t0 = dt.datetime(2023, 1, 1)
    rows = [(1, t0 + dt.timedelta(minutes=i), float(i) if i % 7 else None) for i in range(60)] + [(2, t0, 5.0)]
    pos = tsr.with_positions(spark.createDataFrame(rows, "sid long, ts timestamp, value double"), "sid", "ts").cache()
    lags = {(r["sid"], r["ts"]): r["frame"] for r in tsr.lag_frames(pos, "sid", "ts", "value", 3, chunk=8).collect()}
    vals = [r[2] for r in rows[:60]]
    for i in range(60):
        want = [vals[i - k] if i - k >= 0 else None for k in range(4)]
        assert lags[(1, t0 + dt.timedelta(minutes=i))] == want
    assert lags[(2, t0)] == [5.0, None, None, None]
    nn = pos.filter(F.col("value").isNotNull())
    nn = tsr.with_positions(nn.drop("pos"), "sid", "ts")
    win = tsr.sliding_windows(nn, "sid", "ts", "value", 5, chunk=8).toPandas()
    clean = [v for v in vals if v is not None]
    assert len(win) == len(clean) - 5
    for _, r in win.iterrows():
        p = int(r["start_pos"])
        assert list(r["inputs"]) == clean[p:p + 5] and list(r["targets"]) == clean[p + 1:p + 6]
