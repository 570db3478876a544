"""The fading maximum against a plain loop."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.operators.timeseries import fading_maximum
from quarry.plans import readings


def loop(values):
    level, out = None, []
    for v in values:
        level = None if level is None else level / 2
        if v is not None and not np.isnan(v):
            level = v if level is None else max(level, v)
        out.append(np.nan if level is None else level)
    return out


def test_long_series_in_chunks(spark):
    rng = np.random.default_rng(3)
    values = [None if k < 5 or 2300 < k < 4700 or rng.random() < 0.2 else float(rng.exponential() ** 6) for k in range(7000)]
    values[2199], values[10] = 1e12, 0.0
    df = spark.createDataFrame([(1, k, v) for k, v in enumerate(values)] + [(2, 0, None), (2, 1, 0.0)], "s int, pos long, v double").repartition(5)
    found = fading_maximum(df, "s", "v", "level", chunk=2200).orderBy("s", "pos").toPandas()
    assert np.allclose(found["level"], loop(values) + [np.nan, 0.0], rtol=1e-10, atol=1e-12, equal_nan=True)
    with pytest.raises(ValueError):
        fading_maximum(df, "s", "v", "level", chunk=10)


def test_disturbance_of_sensors(spark, sf):
    found = readings.readings_disturbance(spark, sf).toPandas().sort_values(["series_id", "ts"])
    rows = readings.merged(spark, sf).select("series_id", "ts", "value").toPandas().sort_values(["series_id", "ts"])
    assert len(found) == len(rows)
    deviation = (rows["value"] - rows.groupby("series_id")["value"].transform("mean")).abs()
    assert np.allclose(found["deviation"], deviation, atol=1e-9, equal_nan=True)
    expected = [v for _, part in deviation.groupby(rows["series_id"].to_numpy()) for v in loop(part)]
    assert np.allclose(found["level"], expected, atol=1e-9, equal_nan=True)
