"""Laws of the jobs that have no fixed SQL answer, checked on the smallest tables."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from quarry.plans import digit_models, digits, readings, transitions


@pytest.fixture(scope="module")
def tiny(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_digit_pairs_laws(spark, tiny):
    train = {r["image_id"]: r["label"] for r in digits.images(spark, tiny).collect()}
    pairs = [tuple(r) for r in digits.digit_pairs(spark, tiny).collect()]
    n = len(train)
    assert len(pairs) == n and len({(a, b) for a, b, _ in pairs}) == n
    assert all(a != b and a in train and b in train for a, b, _ in pairs)
    assert all(s == (train[a] == train[b]) for a, b, s in pairs)
    assert sum(s for _, _, s in pairs) == n // 2


def test_folds_and_minibatches(spark, tiny):
    train = {r["image_id"]: r["label"] for r in digits.images(spark, tiny).collect()}
    folds = {r["image_id"]: r["fold"] for r in digits.digit_folds(spark, tiny).collect()}
    assert set(folds) == set(train)
    for lab in set(train.values()):
        sizes = [sum(1 for i, f in folds.items() if f == k and train[i] == lab) for k in range(3)]
        assert max(sizes) - min(sizes) <= 1
    mb = digits.digit_minibatches(spark, tiny).toPandas()
    for e, sub in mb.groupby("epoch"):
        assert sorted(sub["image_id"]) == sorted(train)
        sizes = sub.groupby("batch").size().sort_index().tolist()
        assert all(s == 50 for s in sizes[:-1]) and 0 < sizes[-1] <= 50


def test_lle_weights_sum_to_one(spark, tiny):
    w = digit_models.digit_lle_weights(spark, tiny).groupBy("image_id").agg(F.sum("weight").alias("s"),
                                                                              F.count("*").alias("k"))
    rows = w.collect()
    assert rows and all(abs(r["s"] - 1) < 1e-9 and r["k"] == 10 for r in rows)


def test_pca_reconstruction_matches_discarded_variance(spark, tiny):
    res = digit_models.digit_pca(spark, tiny).toPandas()
    errs = digit_models.digit_pca_reconstruction(spark, tiny).toPandas()
    from quarry.operators import decompose as dc
    full = dc.pca(digits.images(spark, tiny), "pixels")
    n, k = full.n, len(res)
    discarded = np.sum(np.maximum(full.eigenvalues[k:], 0)) * (n - 1) / n
    assert np.isclose(errs["reconstruction_error"].mean(), discarded, rtol=1e-6)
    assert res["cumulative_ratio"].iloc[-1] >= 0.95 > (res["cumulative_ratio"].iloc[-2] if k > 1 else 0)


def test_transition_probabilities_and_forecast_shape(spark, tiny):
    m = transitions.transition_model(spark, tiny).groupBy("state", "action").agg(F.sum("probability").alias("p"))
    assert all(abs(r["p"] - 1) < 1e-12 for r in m.collect())
    f = readings.readings_forecast(spark, tiny).groupBy("series_id").agg(F.count("*").alias("n"),
                                                                          F.count("forecast").alias("k"))
    assert all(r["n"] == 24 and r["k"] == 24 for r in f.collect())
