"""Logistic regressions between every two classes, all fitted in the same passes over the rows.

Each pair of classes has its own objective, the mean logistic loss of their rows
plus ``penalty / 2`` times the squared weights of features scaled to unit
deviation. One pass is one Spark job that gives every pair its objective and
gradient at the point it asks for, so the number of jobs does not grow with the
number of pairs. What reaches the driver is as large as the weights.
"""

from __future__ import annotations

import warnings
from collections.abc import Callable, Generator, Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core.moments import FAN_IN, merge_in_tree

ROWS_PER_PARTITION = 4096
_SUMS = "part int, sums binary"


def _descend(start: np.ndarray, enough: float, memory: int = 10) -> Generator[np.ndarray, tuple[float, np.ndarray], None]:
    """Minimise by L-BFGS: yields points and is sent the value and gradient there; ends at a gradient of at most ``enough``."""
    here, steps = start, []
    value, slope = yield here
    while np.linalg.norm(slope) > enough:
        way, shares = slope.copy(), []
        for s, y in reversed(steps):
            shares.append(s @ way / (s @ y))
            way -= shares[-1] * y
        way *= steps[-1][0] @ steps[-1][1] / (steps[-1][1] @ steps[-1][1]) if steps else 1 / max(1.0, np.linalg.norm(slope))
        for s, y in steps:
            way += (shares.pop() - y @ way / (s @ y)) * s
        length = 1.0
        while True:
            there = here - length * way
            new_value, new_slope = yield there
            if new_value <= value - 1e-4 * length * (slope @ way):
                break
            length /= 2
            if length < 1e-9:  # rounding hides any further fall
                return
        if (there - here) @ (new_slope - slope) > 0:
            steps = [*steps, (there - here, new_slope - slope)][-memory:]
        here, value, slope = there, new_value, new_slope


def fit_pairs(rows: DataFrame, features: str, label: str, penalty: float = 1e-3, tolerance: float = 1e-6,
              most_passes: int = 300) -> tuple[list[tuple[int, int]], np.ndarray, np.ndarray]:
    """Fit a classifier for every two values of the integer ``label``.

    ``features`` is an array of finite numbers. Returns the pairs in ascending
    order, a row of weights for each, and the biases: ``x·w + b > 0`` speaks for
    the second class of a pair. A fit ends when its objective is within about
    ``tolerance`` of the optimum.
    """
    data = rows.select(F.col(label).cast("int").alias("c"), F.col(features).cast("array<double>").alias("x"))
    counts = {r["c"]: r["count"] for r in data.groupBy("c").count().collect()}
    pairs = list(combinations(sorted(counts), 2))
    if not pairs:
        return [], np.zeros((0, 0)), np.zeros(0)
    n_parts = max(1, sum(counts.values()) // ROWS_PER_PARTITION)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for c, some in batch.groupby("c"):
                yield pd.DataFrame({"c": [c], "n": [len(some)], "x": [np.vstack(some["x"].to_numpy()).astype(np.float32).tobytes()]})

    blocks = data.repartition(n_parts).mapInPandas(pack, "c int, n long, x binary").persist()

    def total(measure: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum of ``measure(class, rows)`` over all blocks."""
        def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            found = [measure(c, np.frombuffer(x, dtype=np.float32).reshape(n, -1).astype(np.float64)) for batch in batches for c, n, x in batch.itertuples(index=False)]
            if found:
                yield pd.DataFrame({"part": [TaskContext.get().partitionId()], "sums": [sum(found).tobytes()]})

        def add(some: pd.DataFrame) -> pd.DataFrame:
            return pd.DataFrame({"part": [some["part"].min()], "sums": [sum(np.frombuffer(s) for s in some.sort_values("part")["sums"]).tobytes()]})

        partials = blocks.mapInPandas(reduce, _SUMS)
        if n_parts > FAN_IN:
            partials = merge_in_tree(partials, [], n_parts, add, _SUMS)
        return sum(np.frombuffer(r["sums"]) for r in sorted(partials.collect(), key=lambda r: r["part"]))

    place = {c: k for k, c in enumerate(sorted(counts))}
    spot = np.array([(place[a], place[b]) for a, b in pairs])

    def moments(c: int, x: np.ndarray) -> np.ndarray:
        sums = np.zeros((len(place), 2, x.shape[1]))
        sums[place[c]] = x.sum(axis=0), np.square(x).sum(axis=0)
        return sums.ravel()

    n = np.array([counts[a] + counts[b] for a, b in pairs], dtype=np.float64)[:, None]
    sums = total(moments).reshape(len(place), 2, -1)[spot].sum(axis=1)
    mean = sums[:, 0] / n
    deviation = np.sqrt(np.maximum(sums[:, 1] - n * mean * mean, 0) / np.maximum(n - 1, 1))
    scale = np.divide(1.0, deviation, out=np.zeros_like(deviation), where=deviation > 1e-9 * np.abs(mean))

    def raw(points: np.ndarray, which: list[int]) -> np.ndarray:
        """Weights and bias for unscaled features."""
        weights = points[:, :-1] * scale[which]
        return np.column_stack([weights, points[:, -1] - (weights * mean[which]).sum(axis=1)])

    fits = [_descend(np.zeros(mean.shape[1] + 1), np.sqrt(2 * penalty * tolerance)) for _ in pairs]
    asked, passes = {k: next(fit) for k, fit in enumerate(fits)}, 0
    points = np.stack([asked[k] for k in range(len(pairs))])
    while asked and passes < most_passes:
        which = sorted(asked)
        weights, ends = raw(np.stack([asked[k] for k in which]), which), spot[which]

        def losses(c: int, x: np.ndarray) -> np.ndarray:
            out = np.zeros((len(ends), weights.shape[1] + 1))
            mine = np.flatnonzero((ends == place[c]).any(axis=1))
            side = np.where(ends[mine, 1] == place[c], 1.0, -1.0)
            margin = side * (x @ weights[mine, :-1].T + weights[mine, -1])
            pull = -side * np.exp(-np.logaddexp(0, margin))
            out[mine] = np.column_stack([np.logaddexp(0, -margin).sum(axis=0), pull.T @ x, pull.sum(axis=0)])
            return out.ravel()

        for k, (loss, *_), slope in zip(which, found := total(losses).reshape(len(which), -1), found[:, 1:]):
            point = points[k] = asked[k]
            free = np.append(point[:-1], 0.0)
            gradient = np.append((slope[:-1] - mean[k] * slope[-1]) * scale[k], slope[-1]) / n[k] + penalty * free
            try:
                asked[k] = fits[k].send((loss / n[k, 0] + penalty * (free @ free) / 2, gradient))
            except StopIteration:
                del asked[k]
        passes += 1
    blocks.unpersist()
    if asked:
        warnings.warn(f"{len(asked)} of {len(pairs)} pairs did not reach the tolerance in {passes} passes", stacklevel=2)
    weights = raw(points, list(range(len(pairs))))
    return pairs, weights[:, :-1], weights[:, -1]
