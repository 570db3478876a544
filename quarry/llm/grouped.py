"""Many small groups in one Python task.

``applyInPandas`` builds a data frame for each group, which costs more than the
work when groups hold a few rows. Here rows are dealt by key and sorted, and a
task walks through the groups of its part as slices of arrays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame


def each_group(batches: Iterator[pd.DataFrame], keys: list[str]) -> Iterator[dict[str, np.ndarray]]:
    """Columns of one group after the other, from batches of rows sorted by ``keys``."""
    held: pd.DataFrame | None = None
    for batch in batches:
        if len(batch):
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            starts = _starts(rows, keys)
            yield from _slices(rows, starts)
            held = rows.iloc[starts[-1] :]  # may go on in the next batch
    if held is not None:
        yield from _slices(held, np.array([0, len(held)]))


def _starts(rows: pd.DataFrame, keys: list[str]) -> np.ndarray:
    new = np.zeros(len(rows), dtype=bool)
    new[0] = True
    for key in keys:
        values = rows[key].to_numpy()
        new[1:] |= values[1:] != values[:-1]
    return np.flatnonzero(new)


def _slices(rows: pd.DataFrame, bounds: np.ndarray) -> Iterator[dict[str, np.ndarray]]:
    columns = {c: rows[c].to_numpy() for c in rows.columns}
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        yield {c: v[a:b] for c, v in columns.items()}


def map_groups(rows: DataFrame, keys: list[str], order: list[str], work: Callable[[dict[str, np.ndarray]], tuple[np.ndarray, ...]], schema: str, at_once: int = 1000) -> DataFrame:
    """Apply ``work`` to the columns of each group, sorted by ``order``; it returns the columns of its result."""
    names = [part.split()[0].strip("`") for part in schema.split(",")]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out: list[tuple[np.ndarray, ...]] = []
        for group in each_group(batches, keys):
            result = work(group)
            if len(result[0]):
                out.append(result)
            if len(out) == at_once:
                yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*out))})
                out = []
        if out:
            yield pd.DataFrame({n: np.concatenate(c) for n, c in zip(names, zip(*out))})

    return rows.repartition(*keys).sortWithinPartitions(*keys, *order).mapInPandas(run, schema)
