"""Dimensionality reduction on distributed rows with small dense summaries.

Rows never leave the executors: covariance and scatter matrices come from
the mergeable moments of ``core.moments`` (d×d, d the dimension), the
randomised range finder only ever aggregates d×l sketches, and projections
apply a broadcast basis whose size is fixed by the dimension.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core.moments import (_BLOCK_SCHEMA, _row_blocks, fold_batches, group_means, scatter_summary,
                            sum_row_blocks, within_scatter)


def eigen_desc(sym: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues (descending) and eigenvectors (columns) of a symmetric matrix; largest loading positive."""
    vals, vecs = np.linalg.eigh(sym)
    order = np.argsort(vals)[::-1]
    vals, vecs = vals[order], vecs[:, order]
    idx = np.argmax(np.abs(vecs), axis=0)
    signs = np.sign(vecs[idx, np.arange(vecs.shape[1])])
    signs[signs == 0] = 1.0
    return vals, vecs * signs


class PCAResult:
    """Mean, components (rows), eigenvalues and the sample count of a fitted PCA."""

    def __init__(self, n: float, mean: np.ndarray, eigenvalues: np.ndarray, components: np.ndarray):
        self.n, self.mean, self.eigenvalues, self.components = n, mean, eigenvalues, components

    @property
    def total_variance(self) -> float:
        return float(np.sum(np.maximum(self.eigenvalues, 0.0)))

    def ratios(self) -> np.ndarray:
        return np.maximum(self.eigenvalues, 0.0) / self.total_variance

    def n_for(self, ratio: float) -> int:
        """Smallest number of components whose cumulative ratio reaches ``ratio``."""
        cum = np.cumsum(self.ratios())
        return int(min(np.searchsorted(cum, ratio - 1e-12) + 1, len(cum)))

    def table(self, spark, k: int, cumulative: bool = True) -> DataFrame:
        r = self.ratios()
        cum = np.cumsum(r)
        rows = [(i + 1, float(self.eigenvalues[i]), float(r[i])) + ((float(cum[i]),) if cumulative else ())
                for i in range(k)]
        schema = "component int, explained_variance double, explained_ratio double" + \
                 (", cumulative_ratio double" if cumulative else "")
        return spark.createDataFrame(rows, schema)

    def save(self, spark, path: str, k: int) -> None:
        """Write the mean and the first ``k`` components as a small Parquet table."""
        rows = [(-1, [float(x) for x in self.mean], None)] + \
               [(i + 1, [float(x) for x in self.components[i]], float(self.eigenvalues[i])) for i in range(k)]
        spark.createDataFrame(rows, "component int, vector array<double>, eigenvalue double") \
            .write.mode("overwrite").parquet(path)


def pca(df: DataFrame, vec: str) -> PCAResult:
    """Exact PCA from the sample covariance (divisor n-1) of ``vec``."""
    n, mean, scatter = scatter_summary(df, vec)[0]
    cov = scatter / max(n - 1.0, 1.0)
    vals, vecs = eigen_desc(cov)
    return PCAResult(n, mean, vals, vecs.T)


def incremental_pca(df: DataFrame, vec: str, batch: str) -> PCAResult:
    """PCA whose moments are merged batch after batch (same result as :func:`pca`)."""
    means = group_means(df, vec, batch)
    n, mean, scatter = fold_batches(means, within_scatter(df, vec, batch, means))
    vals, vecs = eigen_desc(scatter / max(n - 1.0, 1.0))
    return PCAResult(n, mean, vals, vecs.T)


def reconstruction_errors(df: DataFrame, id_col: str, vec: str, model: PCAResult, k: int) -> DataFrame:
    """Squared distance between each row and its restoration from the first ``k`` components."""
    mean = model.mean
    comp = model.components[:k]

    def run(it):
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[vec].to_numpy()).astype(np.float64) - mean
            z = x @ comp.T
            restored = z @ comp
            err = ((x - restored) ** 2).sum(1)
            yield pd.DataFrame({id_col: pdf[id_col].to_numpy(np.int64), "reconstruction_error": err})

    return df.select(id_col, vec).mapInPandas(run, f"{id_col} long, reconstruction_error double")


def _sketch_product(df: DataFrame, vec: str, mean: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Σ_rows (x-μ)ᵀ((x-μ)·basis): a d×l aggregate computed per partition and summed."""
    d, l = basis.shape

    def run(it):
        acc = np.zeros((d, l))
        seen = False
        for pdf in it:
            if len(pdf) == 0:
                continue
            x = np.vstack(pdf[vec].to_numpy()).astype(np.float64) - mean
            acc += x.T @ (x @ basis)
            seen = True
        if seen:
            yield from _row_blocks(acc)

    parts = df.select(vec).mapInPandas(run, _BLOCK_SCHEMA)
    return sum_row_blocks(parts, d, l)


def randomized_pca(df: DataFrame, vec: str, k: int, seed: int, oversample: int = 20, power_iter: int = 6) -> PCAResult:
    """Leading ``k`` components by a randomised range finder (Halko, Martinsson and Tropp 2011).

    Each pass over the rows aggregates only a d×(k+p) sketch ``C·Q``; the
    driver orthonormalises it and finally diagonalises the small
    (k+p)×(k+p) projection ``QᵀCQ``.
    """
    from pyspark.ml.stat import Summarizer
    from pyspark.ml.functions import array_to_vector
    s = df.select(array_to_vector(F.col(vec).cast("array<double>")).alias("v")) \
        .agg(Summarizer.metrics("mean", "count").summary(F.col("v")).alias("s")).first()["s"]
    mean = np.asarray(s["mean"].toArray(), dtype=np.float64)
    n = float(s["count"])
    d = len(mean)
    l = min(d, k + oversample)
    rng = np.random.default_rng(seed)
    q = np.linalg.qr(rng.standard_normal((d, l)))[0]
    for _ in range(power_iter):
        q = np.linalg.qr(_sketch_product(df, vec, mean, q) / max(n - 1, 1))[0]
    y = _sketch_product(df, vec, mean, q) / max(n - 1, 1)
    small = q.T @ y
    small = (small + small.T) / 2
    vals, vecs = eigen_desc(small)
    comps = (q @ vecs).T
    # Total variance (trace of the covariance) comes from per-column variances.
    var = df.select(F.posexplode(F.col(vec).cast("array<double>")).alias("j", "x")) \
        .groupBy("j").agg(F.var_samp("x").alias("v")).agg(F.sum("v")).first()[0]
    res = PCAResult(n, mean, vals[:k], comps[:k])
    res.trace = float(var or 0.0)
    return res


def lda_ratios(df: DataFrame, vec: str, label: str, max_axes: int) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues of pinv(Sw)·Sb (non-zero, at most ``max_axes``) and their shares."""
    per = group_means(df, vec, label)
    n_all = sum(v[0] for v in per.values())
    mean_all = sum(v[0] * v[1] for v in per.values()) / n_all
    d = len(mean_all)
    sw = within_scatter(df, vec, label, per)
    sb = np.zeros((d, d))
    for n, mean in per.values():
        diff = (mean - mean_all)[:, None]
        sb += n * (diff @ diff.T)
    m = np.linalg.pinv(sw, hermitian=True) @ sb
    vals = np.linalg.eigvals(m).real
    vals = np.sort(vals)[::-1]
    tol = max(abs(vals[0]) if len(vals) else 0.0, 1.0) * 1e-9
    vals = vals[vals > tol][:max_axes]
    return vals, vals / vals.sum() if len(vals) else vals
