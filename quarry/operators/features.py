"""Feature preparation as Spark ML stages.

The learned values (fill values, category levels, scaling moments, kernel
landmarks) are small and live in string parameters, so the stages save and
load with ``PipelineModel`` like any built-in stage. Statistics are exact:
medians by the bucketed selection in ``core.quantiles``, modes with ties to
the smaller value, standard deviations with divisor n (population).
"""

from __future__ import annotations

import json
import re

import numpy as np
import pandas as pd
from pyspark import keyword_only
from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from ..core.quantiles import exact_quantiles


def exact_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over non-null values (mean of the two middle ones when even)."""
    long = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot([], cols, "colname", "colvalue")
    rows = exact_quantiles(long, ["colname"], "colvalue", [0.5], names=["m"]).collect()
    got = {r["colname"]: r["m"] for r in rows}
    return {c: got.get(c) for c in cols}


def level_counts(df: DataFrame, cols: list[str]) -> dict[str, list[tuple[object, int]]]:
    """Counts of every non-null value of each categorical column, in one aggregate job.

    The result has one entry per category level, so it is bounded by the
    number of levels, not by the rows.
    """
    if not cols:
        return {}
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot([], cols, "colname", "level") \
        .filter(F.col("level").isNotNull())
    rows = long.groupBy("colname", "level").count().collect()
    out: dict = {c: [] for c in cols}
    for r in rows:
        out[r["colname"]].append((r["level"], int(r["count"])))
    types = {c: df.schema[c].dataType.typeName() for c in cols}
    for c in cols:
        if types[c] in ("integer", "long", "short", "byte"):
            out[c] = [(int(v), k) for v, k in out[c]]
        elif types[c] in ("double", "float"):
            out[c] = [(float(v), k) for v, k in out[c]]
    return out


def modes(df: DataFrame, cols: list[str], counts: dict | None = None) -> dict[str, object]:
    """Most frequent non-null value of each column, ties to the smaller value."""
    counts = counts if counts is not None else level_counts(df, cols)
    out = {}
    for c in cols:
        items = sorted(counts.get(c, []), key=lambda t: (-t[1], t[0]))
        out[c] = items[0][0] if items else None
    return out


def sorted_levels(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Sorted distinct non-null values of each column (the category levels)."""
    return {c: [r[0] for r in df.select(c).filter(F.col(c).isNotNull()).distinct().orderBy(c).collect()]
            for c in cols}


def safe_name(text) -> str:
    return re.sub(r"[^0-9a-zA-Z]+", "_", str(text)).strip("_").lower() or "blank"


class _JsonParams(Params):
    state = Param(Params._dummy(), "state", "learned values as JSON", typeConverter=TypeConverters.toString)

    def _state(self) -> dict:
        return json.loads(self.getOrDefault(self.state))


class FillValues(Transformer, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace nulls column by column with learned values (``{"col": value}``)."""

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, v in self._state().items():
            if v is not None:
                df = df.withColumn(c, F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)))
        return df


class LevelIndicators(Transformer, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """One 0/1 column per learned level of each column; unseen or null values give all zeros.

    ``state`` is ``{"col": {"levels": [...], "names": [...]}}``.
    """

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def output_names(self) -> list[str]:
        return [n for spec in self._state().values() for n in spec["names"]]

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, spec in self._state().items():
            for lv, name in zip(spec["levels"], spec["names"]):
                df = df.withColumn(name, F.coalesce((F.col(c) == F.lit(lv)).cast("double"), F.lit(0.0)))
        return df


class StandardizeArray(Transformer, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """(x - mean) / std on named columns; a zero std divides by 1. ``{"col": [mean, std]}``."""

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        for c, (m, s) in self._state().items():
            df = df.withColumn(c, (F.col(c).cast("double") - F.lit(m)) / F.lit(s if s else 1.0))
        return df


def fit_standardizer(df: DataFrame, cols: list[str]) -> StandardizeArray:
    """Learn population means and standard deviations of ``cols`` in one aggregate."""
    aggs = []
    for c in cols:
        aggs += [F.avg(c).alias(f"m_{c}"), F.stddev_pop(c).alias(f"s_{c}")]
    r = df.agg(*aggs).first()
    state = {c: [float(r[f"m_{c}"] or 0.0), float(r[f"s_{c}"] or 0.0)] for c in cols}
    return StandardizeArray(state=json.dumps(state))


def fit_tabular_prep(train: DataFrame, numeric: list[str], categorical: list[str],
                     categorical_fill: bool = True, output: str = "features") -> tuple[PipelineModel, list[str]]:
    """Median fill for numeric columns, mode fill and sorted-level indicators for categorical ones.

    Everything is learned from ``train`` only. Returns the fitted pipeline
    and the names of the assembled feature slots, in order.
    """
    fills: dict = {}
    if numeric:
        fills.update(exact_medians(train, numeric))
    counts = level_counts(train, categorical)
    cat_fill = modes(train, categorical, counts) if (categorical and categorical_fill) else {}
    fills.update(cat_fill)
    # Filling nulls with the mode adds no new level, so the levels come from the same counts.
    levels = {c: sorted(v for v, _ in counts.get(c, [])) for c in categorical}
    spec = {c: {"levels": lv, "names": [f"{c}_{safe_name(v)}" for v in lv]} for c, lv in levels.items()}
    fill = FillValues(state=json.dumps(fills, default=str))
    ind = LevelIndicators(state=json.dumps(spec, default=str))
    names = list(numeric) + ind.output_names()
    assembler = VectorAssembler(inputCols=names, outputCol=output, handleInvalid="keep")
    return PipelineModel(stages=[fill, ind, assembler]), names


class NystroemRBF(Transformer, _JsonParams, DefaultParamsReadable, DefaultParamsWritable):
    """RBF-kernel features through landmarks: ``k(x, L)·K_LL^(-1/2)`` (Williams and Seeger 2001).

    ``state`` holds the landmarks, gamma, the normalising matrix and the
    input and output column names. Landmark count is a fixed parameter, so
    the broadcast state does not grow with the data.
    """

    @keyword_only
    def __init__(self, state: str = "{}"):
        super().__init__()
        self._setDefault(state="{}")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = self._state()
        lm = np.asarray(st["landmarks"], dtype=np.float64)
        norm = np.asarray(st["normaliser"], dtype=np.float64)
        gamma = float(st["gamma"])

        @F.pandas_udf(ArrayType(DoubleType()))
        def kernel_map(x: pd.Series) -> pd.Series:
            if len(x) == 0:
                return pd.Series([], dtype=object)
            xm = np.vstack(x.to_numpy()).astype(np.float64)
            d2 = (xm * xm).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2.0 * xm @ lm.T
            k = np.exp(-gamma * np.maximum(d2, 0.0)) @ norm
            return pd.Series(list(k))

        from pyspark.ml.functions import vector_to_array
        return df.withColumn(st["output"], array_to_vector(kernel_map(vector_to_array(F.col(st["input"])))))


def fit_nystroem(df: DataFrame, input_col: str, output_col: str, n_landmarks: int, gamma: float | None,
                 seed: int, id_col: str) -> NystroemRBF:
    """Choose landmarks by the smallest keyed hashes of ``id_col`` and build the kernel map.

    ``gamma=None`` uses 1 / (d · variance of all feature values), the usual default scale.
    """
    from pyspark.ml.functions import vector_to_array
    from ..core.keyed import uniform
    picked = df.select(vector_to_array(F.col(input_col)).alias("x"), uniform(seed, id_col).alias("_u")) \
        .orderBy("_u").limit(n_landmarks).collect()
    lm = np.vstack([np.asarray(r["x"], dtype=np.float64) for r in picked])
    if gamma is None:
        arr = df.select(F.explode(vector_to_array(F.col(input_col))).alias("v")).agg(F.var_pop("v")).first()[0]
        var = float(arr or 1.0) or 1.0
        gamma = 1.0 / (lm.shape[1] * var)
    d2 = (lm * lm).sum(1)[:, None] + (lm * lm).sum(1)[None, :] - 2.0 * lm @ lm.T
    kmm = np.exp(-gamma * np.maximum(d2, 0.0))
    u, s, vt = np.linalg.svd(kmm)
    s = np.maximum(s, 1e-12)
    normaliser = (u / np.sqrt(s)) @ vt
    state = {"landmarks": lm.tolist(), "gamma": gamma, "normaliser": normaliser.T.tolist(),
             "input": input_col, "output": output_col}
    return NystroemRBF(state=json.dumps(state))


def pipeline_of(*stages) -> PipelineModel:
    """A fitted pipeline from already fitted stages."""
    flat = []
    for s in stages:
        if isinstance(s, PipelineModel):
            flat.extend(s.stages)
        else:
            flat.append(s)
    return PipelineModel(stages=flat)


__all__ = ["FillValues", "LevelIndicators", "StandardizeArray", "NystroemRBF", "fit_tabular_prep",
           "fit_standardizer", "fit_nystroem", "exact_medians", "modes", "sorted_levels", "pipeline_of"]
