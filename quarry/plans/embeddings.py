"""Jobs over the table of embedding vectors."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.factor import tall_svd
from ..sources.tables import read_table


def embedding_spectrum(spark: SparkSession, root: str) -> DataFrame:
    """How many directions the embeddings really use: singular values and the share of all energy up to each.

    Vectors that are null, hold a null or non-finite component, or have another
    length than most are left out.
    """
    rows = read_table(spark, root, "embeddings", ["embedding"]).select(F.col("embedding").cast("array<double>").alias("x"))
    rows = rows.where(F.forall("x", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))))
    size = rows.agg(F.mode(F.size("x"))).first()[0] or 0
    values, _ = tall_svd(rows.where(F.size("x") == size), "x")
    energy = np.cumsum(values**2) / max((values**2).sum(), np.finfo(float).tiny)
    return spark.createDataFrame([(k, float(v), float(e)) for k, (v, e) in enumerate(zip(values, energy), 1)], "component int, singular_value double, energy_share double")
