"""QR and singular value decompositions of tables with many rows and few columns.

Every task reduces its rows to one triangular factor, a batch at a time, and the
factors are reduced in a tree. Nothing is squared on the way, so singular values
are right down to the rounding error of the largest, also for columns that
nearly depend on each other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tasks that reduce the factors of all others before the last one does.
FAN_IN = 16


def _reduced(rows: np.ndarray) -> np.ndarray:
    """The triangular factor, with a diagonal that is not negative."""
    r = np.linalg.qr(rows, mode="r")
    return r * np.where(np.diag(r) < 0, -1.0, 1.0)[:, None]


def tall_qr(df: DataFrame, vector: str) -> np.ndarray:
    """The triangular factor R of the table whose rows are the arrays in ``vector``.

    All arrays have the same length d, without nulls. R has d columns and at most d rows; an
    empty table gives an array of shape (0, 0).
    """
    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = None
        for batch in batches:
            if len(batch):
                rows = np.stack(batch["row"].to_numpy()).astype(np.float64)
                r = _reduced(rows if r is None else np.concatenate([r, rows]))
        if r is not None:
            yield pd.DataFrame({"row": list(r)})

    factors = df.select(F.col(vector).cast("array<double>").alias("row")).mapInPandas(reduce, "row array<double>")
    for parts in (FAN_IN, 1):
        factors = factors.repartition(parts).mapInPandas(reduce, "row array<double>")
    rows = [r["row"] for r in factors.collect()]
    return np.array(rows, dtype=np.float64) if rows else np.zeros((0, 0))


def tall_svd(df: DataFrame, vector: str) -> tuple[np.ndarray, np.ndarray]:
    """Singular values, largest first, and the right singular vectors as rows, the largest entry of each positive."""
    r = tall_qr(df, vector)
    if not r.size:
        return np.zeros(0), r
    _, values, right = np.linalg.svd(r, full_matrices=False)
    return values, right * np.sign(right[np.arange(len(right)), np.abs(right).argmax(axis=1)])[:, None]


def left_vectors(df: DataFrame, vector: str, values: np.ndarray, right: np.ndarray, out: str) -> DataFrame:
    """Add the row of left singular vectors for every row of the table; those of vanishing singular values are 0."""
    kept = values > values.max(initial=0) * len(values) * np.finfo(float).eps
    turn = right.T * np.where(kept, 1.0 / np.where(kept, values, 1.0), 0.0)

    @F.pandas_udf("array<double>")
    def project(rows: pd.Series) -> pd.Series:
        return pd.Series(list(np.stack(rows.to_numpy()).astype(np.float64) @ turn)) if len(rows) else pd.Series([], dtype=object)

    return df.withColumn(out, project(F.col(vector).cast("array<double>")))
