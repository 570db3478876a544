"""Draws, small trees and their vote."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from quarry.operators import forest
from quarry.plans.housing import for_forests


@pytest.mark.parametrize("n_rows", [3000, 40, 0])
def test_draws_have_their_size_and_do_not_depend_on_partitions(spark, n_rows):
    rows = spark.range(n_rows).select("id", (F.col("id") * 2).alias("twice"))
    found = []
    for parts in (1, 7):
        draws = forest.exact_draws(rows.repartition(parts), ["id"], 30, 50, seed=1).toPandas()
        assert (draws["twice"] == 2 * draws["id"]).all()
        found.append({k: tuple(d.sort_values("rank")["id"]) for k, d in draws.groupby("draw")})
    assert found[0] == found[1]
    assert len(found[0]) == (30 if n_rows else 0) and all(len(set(d)) == len(d) == min(n_rows, 50) for d in found[0].values())
    if n_rows == 3000:
        assert len(set(found[0].values())) == 30
        assert abs(np.mean([i for d in found[0].values() for i in d]) - 1500) < 100


def test_trees_reach_the_best_split_and_their_limits():
    x = np.array([[0.0, 5], [1, 5], [2, 5], [3, 5], [3, 5]])
    y = np.array([0, 0, 1, 1, 0])
    tree = forest.grow_tree(x, y, 2, 2)
    assert tree.threshold[0] == 1.5 and tree.predict(x).tolist() == [0, 0, 1, 1, 1]
    assert len(forest.grow_tree(x, y, 99, 2).answer) == 5 and len(forest.grow_tree(x, y, 99, 6).answer) == 1
    draw = np.random.default_rng(1)
    x, y = draw.integers(0, 9, (80, 2)).astype(float), draw.integers(0, 2, 80)
    best = forest._best_split(x, y)
    gini = lambda part: 2.0 * part.sum() * (len(part) - part.sum()) / max(len(part), 1)
    gains = [gini(y) - gini(y[x[:, j] <= v]) - gini(y[x[:, j] > v]) for j in (0, 1) for v in range(9)]
    assert np.isclose(best[0], max(gains))
    assert forest.grow_tree(x, y, 7, 2).predict(x).shape == (80,)


def test_forests_learn_from_few_partitions_of_all_rows(spark):
    rows = spark.range(0, 900, numPartitions=90).withColumnRenamed("id", "district_id")
    held = for_forests(rows)
    assert held.rdd.getNumPartitions() == 1
    assert held.distinct().count() == 900
    assert for_forests(rows.limit(0)).count() == 0
