"""Quality scores by Naive Bayes support vectors.

The presence of hashed words and word pairs is scaled by the log-count ratio of
good to bad texts, and a linear hinge-loss model is fitted on the result by
dual coordinate descent. A logistic curve, fitted on rows that the model did
not see, turns margins into scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import words
from .language import bounded_sample

FEATURE_BITS = 18


def ngram_indices(texts: list[str | None]) -> Iterator[np.ndarray]:
    """For each text the distinct hashed words and pairs of neighbouring words, as indices."""
    shift = np.uint64(64 - FEATURE_BITS)
    for _, raws in words.chunks(texts):
        single, bounds = words.word_hashes(raws)
        pairs = (words.mix(single[:-1] * np.uint64(3) + single[1:]) >> shift).astype(np.int32)
        single = (single >> shift).astype(np.int32)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            found = np.sort(np.concatenate([single[a:b], pairs[a : max(a, b - 1)]]))
            yield found[np.diff(found, prepend=-1) != 0]


@dataclass
class QualityModel:
    """Weights of the features (ratio times fitted weight), their ratios, and the logistic curve."""

    weights: np.ndarray
    ratios: np.ndarray
    bias: float
    slope: float
    offset: float

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, epochs: int = 12, smooth: float = 1.0) -> QualityModel:
        """Every fifth row is kept for the logistic curve."""
        kept = np.arange(len(rows)) % 5 == 4
        learn = np.flatnonzero(~kept)
        counts = np.full((2, 1 << FEATURE_BITS), smooth)
        for k in learn:
            counts[int(labels[k]), rows[k]] += 1
        counts /= counts.sum(axis=1, keepdims=True)
        ratios = np.log(counts[1] / counts[0])
        model = cls(np.zeros_like(ratios), ratios, 0.0, 1.0, 0.0)

        inputs = {k: ratios[rows[k]] / model.norm(rows[k]) for k in learn}
        weights, bias, duals, draw = np.zeros_like(ratios), 0.0, np.zeros(len(rows)), np.random.default_rng(5)
        for _ in range(epochs):
            for k in draw.permutation(learn):
                x, y = inputs[k], 2.0 * labels[k] - 1.0
                dual = min(max(duals[k] + (1.0 - y * (weights[rows[k]] @ x + bias)) / (x @ x + 1.0), 0.0), cost)
                step, duals[k] = (dual - duals[k]) * y, dual
                if step:
                    weights[rows[k]] += step * x
                    bias += step
        model.weights, model.bias = weights * ratios, bias
        test = np.flatnonzero(kept) if len(set(labels[kept].tolist())) == 2 else learn
        model.slope, model.offset = _logistic_curve(np.array([model.margin(rows[k]) for k in test]), labels[test])
        return model

    def norm(self, row: np.ndarray) -> float:
        return float(np.sqrt(np.square(self.ratios[row]).sum())) or 1.0

    def margin(self, row: np.ndarray) -> float:
        return float(self.weights[row].sum()) / self.norm(row) + self.bias

    def score(self, texts: list[str | None]) -> np.ndarray:
        margins = np.array([self.margin(row) for row in ngram_indices(texts)])
        return 1.0 / (1.0 + np.exp(-np.clip(self.slope * margins + self.offset, -500, 500)))


def _logistic_curve(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Slope and offset by Newton's method, with labels drawn in a little (Platt) and a weak pull to slope 1."""
    good = labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (len(labels) - good + 2))
    x, beta = np.stack([margins, np.ones_like(margins)], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (p - target) + 1e-3 * (beta - [1.0, 0.0])
        beta = beta - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), gradient)
        beta = np.clip(beta, [1e-3, -50], [50, 50])
    return float(beta[0]), float(beta[1])


def fit_quality_model(docs: DataFrame, labels: DataFrame, learn_from: Column, max_rows: int = 12_000) -> QualityModel:
    """Fit on whole texts with a ``quality`` of 0 or 1, at most about ``max_rows`` of those for which ``learn_from`` holds.

    ``labels`` has ``doc_id`` and ``quality``; rows without one are left out.
    Unless both classes occur, every text gets the score 0.5.
    """
    labelled = bounded_sample(labels.where(learn_from & F.col("quality").isin(0, 1)).groupBy("doc_id").agg(F.max("quality").alias("quality")), "doc_id", max_rows)

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "quality": batch["quality"], "row": [x.tobytes() for x in ngram_indices(batch["text"].tolist())]})

    rows = docs.select("doc_id", "text").join(F.broadcast(labelled), "doc_id").mapInPandas(features, "doc_id long, quality int, row binary").collect()
    rows.sort(key=lambda r: (r["doc_id"], r["row"]))
    quality = np.array([r["quality"] for r in rows], dtype=np.int64)
    if len(set(quality.tolist())) < 2:
        nothing = np.zeros(1 << FEATURE_BITS)
        return QualityModel(nothing, nothing, 0.0, 1.0, 0.0)
    return QualityModel.fit([np.frombuffer(r["row"], dtype=np.int32) for r in rows], quality)


def with_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """``docs`` with ``score`` (0 to 1; higher: more likely good). A null text is scored like an empty one."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(shared.value.score(texts.tolist()))

    return docs.withColumn("score", score("text"))
