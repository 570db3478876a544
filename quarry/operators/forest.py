"""Forests of many small trees, each grown on its own exact-size draw of rows.

All draws are taken in one pass. A draw is the rows with the smallest hashes of
draw number and row key, so the lists of two tasks merge into one, and the same
seed gives the same draws however the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructType

# Rows that are compared with all draws at once.
ROWS_AT_ONCE = 256


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


def exact_draws(rows: DataFrame, keys: list[str], n_draws: int, size: int, seed: int) -> DataFrame:
    """``n_draws`` independent draws of exactly ``size`` different rows, or of all rows if there are fewer.

    Adds ``draw`` (from 0) and ``rank`` (from 1) to the columns of ``rows``;
    ``keys`` must tell the rows apart. Each task passes on at most ``size``
    rows for each draw.
    """
    salts = _mixed(np.arange(1, n_draws + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n_new, limit = [], 0, np.full(n_draws, np.iinfo(np.int64).max)

        def smallest_held() -> pd.DataFrame:
            kept = pd.concat(held).sort_values(["draw", "_order"])
            return kept[kept.groupby("draw").cumcount() < size]

        for batch in batches:
            for first in range(0, len(batch), ROWS_AT_ONCE):
                part = batch.iloc[first : first + ROWS_AT_ONCE]
                order = (_mixed(part["_key"].to_numpy().astype(np.uint64)[:, None] ^ salts) >> np.uint64(1)).astype(np.int64)
                row, draw = np.nonzero(order < limit)
                held.append(part.iloc[row].assign(draw=draw.astype(np.int32), _order=order[row, draw]))
                n_new += len(row)
                if n_new > n_draws * size:  # sorting then costs no more than finding the rows did
                    held, n_new = [smallest_held()], 0
                    full = held[0].groupby("draw")["_order"].agg(["size", "max"])
                    full = full[full["size"] == size]
                    limit[full.index] = full["max"]
        if held:
            yield smallest_held()

    keyed = rows.withColumn("_key", F.xxhash64(F.lit(seed), *keys))
    schema = StructType([*keyed.schema.fields]).add("draw", IntegerType()).add("_order", LongType())
    kept = keyed.mapInPandas(smallest, schema).withColumn("_part", F.spark_partition_id() % 64)
    for group in (["draw", "_part"], ["draw"]):  # in two steps, so that no task meets the lists of all others
        kept = kept.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy("_order"))).where(F.col("rank") <= size)
    return kept.select(*rows.columns, "draw", "rank")


class Tree(NamedTuple):
    """Nodes as arrays: the feature tested (-1 in a leaf), its threshold, the first of the two next nodes, the class."""

    feature: np.ndarray
    threshold: np.ndarray
    below: np.ndarray
    answer: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), dtype=np.int64)
        while len(at := np.flatnonzero(self.feature[node] >= 0)):
            here = node[at]
            node[at] = self.below[here] + (x[at, self.feature[here]] > self.threshold[here])
        return self.answer[node]


def _best_split(x: np.ndarray, y: np.ndarray) -> tuple[float, int, float]:
    """The largest fall of the summed Gini impurity, with its feature and threshold halfway between two values."""
    impurity = lambda ones, n: 2.0 * ones * (n - ones) / n
    best, n = (0.0, -1, 0.0), len(y)
    for j in range(x.shape[1]):
        order = np.argsort(x[:, j], kind="stable")
        values = x[order, j]
        cut = np.flatnonzero(values[1:] > values[:-1])
        if len(cut):
            left = np.cumsum(y[order])[cut]
            gain = impurity(y.sum(), n) - impurity(left, cut + 1) - impurity(y.sum() - left, n - cut - 1)
            k = int(gain.argmax())
            if gain[k] > best[0] + 1e-12:
                best = (float(gain[k]), j, float(values[cut[k]] / 2 + values[cut[k] + 1] / 2))
    return best


def grow_tree(x: np.ndarray, y: np.ndarray, max_leaves: int, min_split: int) -> Tree:
    """Split the leaf with the largest gain until there are ``max_leaves``; ``y`` is 0 or 1, and a tie answers 0."""
    rows, nodes = [np.arange(len(y))], [[-1, 0.0, 0, int(2 * y.sum() > len(y))]]
    split = lambda at: _best_split(x[at], y[at]) if len(at) >= min_split else (0.0, -1, 0.0)
    open_leaves = {0: split(rows[0])}
    for _ in range(max_leaves - 1):
        k = max(open_leaves, key=lambda leaf: (open_leaves[leaf][0], -leaf))
        gain, feature, threshold = open_leaves.pop(k)
        if gain <= 0:
            break
        nodes[k][:3] = feature, threshold, len(nodes)
        right = x[rows[k], feature] > threshold
        for at in (rows[k][~right], rows[k][right]):
            open_leaves[len(nodes)] = split(at)
            rows.append(at)
            nodes.append([-1, 0.0, 0, int(2 * y[at].sum() > len(at))])
    feature, threshold, below, answer = zip(*nodes)
    return Tree(np.array(feature), np.array(threshold), np.array(below), np.array(answer))


def grow_forest(draws: DataFrame, features: list[str], target: str, max_leaves: int, min_split: int) -> list[Tree]:
    """A tree for each ``draw``; only the nodes reach the driver, fewer than two for each leaf."""
    def grow(draw: pd.DataFrame) -> pd.DataFrame:
        draw = draw.sort_values("rank")
        tree = grow_tree(draw[features].to_numpy(dtype=np.float64), draw[target].to_numpy(), max_leaves, min_split)
        return pd.DataFrame({"draw": draw["draw"].iloc[:1], **{name: [list(values)] for name, values in tree._asdict().items()}})

    schema = "draw int, feature array<int>, threshold array<double>, below array<int>, answer array<int>"
    grown = draws.select("draw", "rank", *features, target).groupBy("draw").applyInPandas(grow, schema)
    return [Tree(*map(np.array, r[1:])) for r in sorted(grown.collect(), key=lambda r: r["draw"])]


def with_votes(rows: DataFrame, trees: list[Tree], features: list[str], out: str = "votes") -> DataFrame:
    """Add how many trees answer 1."""
    shared = rows.sparkSession.sparkContext.broadcast(trees)

    @F.pandas_udf("int")
    def vote(*columns: pd.Series) -> pd.Series:
        x = np.column_stack([c.to_numpy(dtype=np.float64) for c in columns])
        return pd.Series(sum((tree.predict(x) for tree in shared.value), np.zeros(len(x), dtype=np.int64)))

    return rows.withColumn(out, vote(*features))
