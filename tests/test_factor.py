"""Decompositions of tall tables against NumPy."""

from __future__ import annotations

import numpy as np

from quarry.operators import factor
from quarry.plans import embeddings, housing


def table(spark, x):
    return spark.createDataFrame([(k, row.tolist()) for k, row in enumerate(x)], "id long, x array<double>").repartition(5)


def test_values_and_vectors_equal_numpy(spark):
    x = np.random.default_rng(4).normal(size=(900, 6)) * [1, 10, 0.1, 3, 2, 1]
    values, right = factor.tall_svd(table(spark, x), "x")
    assert np.allclose(values, np.linalg.svd(x, compute_uv=False))
    r = factor.tall_qr(table(spark, x), "x")
    assert np.allclose(r.T @ r, x.T @ x) and np.allclose(r, np.triu(r)) and (np.diag(r) > 0).all()
    left = factor.left_vectors(table(spark, x), "x", values, right, "u").toPandas().sort_values("id")
    assert np.allclose(np.stack(left["u"]) * values @ right, x)


def test_nearly_dependent_columns_keep_their_small_values(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(400, 3))
    x = np.column_stack([base, base @ [1.0, -2.0, 0.5] + 1e-10 * draw.normal(size=400)])
    values, _ = factor.tall_svd(table(spark, x), "x")
    exact = np.linalg.svd(x, compute_uv=False)
    assert exact[-1] < 1e-8 and np.allclose(values, exact, rtol=1e-4)  # moments would give about 1e-7


def test_few_rows_and_none(spark):
    values, right = factor.tall_svd(table(spark, np.array([[3.0, 4.0, 0.0]])), "x")
    assert np.allclose(values, [5]) and np.allclose(right, [[0.6, 0.8, 0]])
    assert factor.tall_svd(table(spark, np.ones((1, 2))).limit(0), "x")[0].size == 0


def test_spectrum_of_the_embeddings(spark, sf, tmp_path):
    x = np.stack(spark.read.parquet(f"{sf}/embeddings.parquet").toPandas()["embedding"]).astype(np.float64)
    found = embeddings.embedding_spectrum(spark, sf).toPandas().sort_values("component")
    assert np.allclose(found["singular_value"], np.linalg.svd(x, compute_uv=False)) and np.isclose(found["energy_share"].iloc[-1], 1)
    odd = [(None,), ([1.0, None],), ([float("nan"), 1.0],), ([1.0],), ([0.0, 2.0],), ([3.0, 0.0],)]
    spark.createDataFrame(odd, "embedding array<double>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert np.allclose(sorted(r["singular_value"] for r in embeddings.embedding_spectrum(spark, str(tmp_path)).collect()), [2, 3])


def test_collinear_district_features(spark, sf):
    found = housing.district_collinearity(spark, sf).toPandas()
    x = housing.linear_rows(spark, sf).select(*housing.LINEAR_FEATURES).toPandas().to_numpy()
    z = (x - x.mean(0)) / x.std(0)
    values = found["singular_value"].to_numpy()
    assert np.allclose(values, np.linalg.svd(z, compute_uv=False), rtol=0, atol=1e-10 * values[0])
    right = np.array([[row[c] for c in housing.LINEAR_FEATURES] for row in found["loadings"]])
    assert np.allclose(right @ right.T, np.eye(len(right))) and np.allclose(np.linalg.norm(z @ right.T, axis=0), values)
