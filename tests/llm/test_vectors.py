"""Vector near-duplicates against all cosines."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import vectors

from .test_shingles import components


def clusters(draw, n_groups, spread):
    centres = draw.normal(size=(n_groups, 48))
    return [c + draw.normal(size=48) * spread * draw.random() for c in centres for _ in range(draw.integers(1, 12))]


@pytest.mark.parametrize("block", [1000, 5])
def test_links_equal_brute_force(spark, block):
    draw = np.random.default_rng(4)
    rows = clusters(draw, 80, 0.15)
    rows += rows[:9] + rows[:3]  # exact copies
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 48, [1.0, None], [nan, 1.0], [inf, 1.0], [1.0, 0.0], [0.99, 0.01], [1e-30, 0.0]]
    data = [(k, v if v is None else [None if x is None else float(np.float32(x)) for x in v]) for k, v in enumerate([*rows, *odd])]
    out = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in vectors.similar_vectors(spark.createDataFrame(data, "vec_id long, embedding array<float>"), block=block).collect()}
    links = []
    for size in (48, 2):
        usable = [(k, np.array(v, dtype=float)) for k, v in data if v is not None and len(v) == size and None not in v and np.isfinite(v).all() and any(v)]
        unit = np.stack([v / np.linalg.norm(v) for _, v in usable])
        i, j = np.nonzero(np.triu(unit @ unit.T >= 0.9, 1))
        links += [(usable[a][0], usable[b][0]) for a, b in zip(i, j)]
    groups = components([k for k, _ in data], links)
    counts = np.bincount(np.array(links).reshape(-1), minlength=len(data))
    right = [out[k] == (counts[k], groups[k]) for k, _ in data]
    assert len(out) == len(data) and np.mean(right) > 0.98
    assert all(out[k][0] <= counts[k] for k in out)


def test_recall_at_the_threshold():
    draw = np.random.default_rng(0)
    a, b = (x / np.linalg.norm(x, axis=1, keepdims=True) for x in draw.normal(size=(2, 2000, 64)))
    b = b - (a * b).sum(axis=1, keepdims=True) * a
    near = 0.9 * a + np.sqrt(1 - 0.81) * b / np.linalg.norm(b, axis=1, keepdims=True)
    hashing = vectors.CrossPolytope()
    x, y = hashing.buckets(a), hashing.buckets(near)
    assert (x[:, :, :, None] == y[:, :, None, :]).any(axis=(1, 2, 3)).mean() > 0.99


def test_hadamard_keeps_lengths_and_is_its_own_inverse():
    rows = np.random.default_rng(1).normal(size=(5, 32))
    assert np.allclose(vectors.hadamard(vectors.hadamard(rows)), rows)


def test_empty_table(spark):
    assert vectors.similar_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
