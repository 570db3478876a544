"""Pairwise classifiers against separate fits by MLlib."""

from __future__ import annotations

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from quarry.operators.pairwise import fit_pairs


def test_pairs_equal_separate_fits(spark):
    draw = np.random.default_rng(1)
    rows = [([*(draw.normal(size=3) * [1, 5, 0.2] + k % 3).tolist(), 7.0], [2, 5, 9][k % 3]) for k in range(300)]
    data = spark.createDataFrame(rows, "x array<double>, label int").cache()
    pairs, weights, biases = fit_pairs(data, "x", "label", penalty=0.01, tolerance=1e-10)
    assert pairs == [(2, 5), (2, 9), (5, 9)]
    for (a, b), w, bias in zip(pairs, weights, biases):
        two = data.where(F.col("label").isin(a, b)).select(array_to_vector("x").alias("features"), (F.col("label") == b).cast("double").alias("y"))
        alone = LogisticRegression(labelCol="y", regParam=0.01, maxIter=200, tol=1e-12).fit(two)
        assert np.allclose(w, alone.coefficients.toArray(), atol=1e-3) and abs(bias - alone.intercept) < 1e-3


def test_one_class_has_no_pairs(spark):
    data = spark.createDataFrame([([1.0], 3)], "x array<double>, label int")
    assert fit_pairs(data, "x", "label")[0] == []
