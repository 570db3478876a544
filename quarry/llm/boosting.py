"""Gradient-boosted trees for yes-or-no questions, on arrays."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of equal depth; node ``k`` splits into ``2k + 1`` (value at most the cut) and ``2k + 2``."""

    depth: int = 4
    base: float = 0.0
    trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = field(default_factory=list)

    @classmethod
    def fit(cls, rows: np.ndarray, labels: np.ndarray, n_trees: int = 40, depth: int = 4, rate: float = 0.3, n_cuts: int = 32, ridge: float = 1.0) -> BoostedTrees:
        """Newton boosting of the logistic loss; candidate cuts are quantiles of each column."""
        good = min(max(float(labels.mean()), 1e-3), 1 - 1e-3)
        model = cls(depth, float(np.log(good / (1 - good))))
        cuts = [np.unique(np.quantile(column, np.arange(1, n_cuts) / n_cuts, method="lower")) for column in rows.T]
        binned = np.stack([np.searchsorted(c, column, side="left") for c, column in zip(cuts, rows.T)], axis=1)
        score = np.full(len(rows), model.base)
        for _ in range(n_trees):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = labels - chance, chance * (1 - chance)
            feature, cut, place = np.zeros(2**depth - 1, dtype=np.int64), np.full(2**depth - 1, np.inf), np.zeros(len(rows), dtype=np.int64)
            for level in range(depth):
                first, width = 2**level - 1, 2**level
                gains, best = np.zeros(width), np.zeros((width, 2), dtype=np.int64)
                for f in range(rows.shape[1]):
                    key = (place - first) * n_cuts + binned[:, f]
                    g, h = (np.bincount(key, w, minlength=width * n_cuts).reshape(width, n_cuts).cumsum(axis=1) for w in (slope, bend))
                    gain = g**2 / (h + ridge) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + ridge) - g[:, -1:] ** 2 / (h[:, -1:] + ridge)
                    gain[:, len(cuts[f]) :] = 0
                    top = gain.argmax(axis=1)
                    better = gain[np.arange(width), top] > gains + 1e-9
                    gains[better], best[better] = gain[np.arange(width), top][better], np.stack([np.full(width, f), top], axis=1)[better]
                for k in np.flatnonzero(gains > 0):
                    feature[first + k], cut[first + k] = best[k, 0], cuts[best[k, 0]][best[k, 1]]
                place = 2 * place + 1 + (rows[np.arange(len(rows)), feature[place]] > cut[place])
            leaf = place - (2**depth - 1)
            value = rate * np.bincount(leaf, slope, minlength=2**depth) / (np.bincount(leaf, bend, minlength=2**depth) + ridge)
            model.trees.append((feature, cut, value))
            score += value[leaf]
        return model

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.base), np.arange(len(rows))
        for feature, cut, value in self.trees:
            place = np.zeros(len(rows), dtype=np.int64)
            for _ in range(self.depth):
                place = 2 * place + 1 + (rows[every, feature[place]] > cut[place])
            out += value[place - (2**self.depth - 1)]
        return out
