"""Connected components of links between documents or vectors."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..core.session import ensure_checkpoint_dir


# Links that one task joins by itself.
LINKS_AT_ONCE = 1_000_000


def _smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All ids in ``a`` and ``b``, and the smallest id that links lead to from each."""
    ids, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(ids))
    while (root[x] != root[y]).any():
        least = np.minimum(root[x], root[y])
        np.minimum.at(root, root[x], least)
        np.minimum.at(root, root[y], least)
        while (root[root] != root).any():
            root = root[root]
    return ids, ids[root]


def connected_components(links: DataFrame, links_at_once: int = LINKS_AT_ONCE) -> DataFrame:
    """Smallest id reachable from each linked id.

    ``links`` has two long columns ``a`` and ``b``. Returns ``node,
    component`` for every id that is linked with another. Each round links the
    neighbours of an id with the smallest of them, first the larger ones, then
    the smaller ones, which leaves stars after a number of rounds that grows
    with the logarithm of the longest path. Rounds are checkpointed. As soon as
    at most ``links_at_once`` links are left, one task joins them.
    """
    def join(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat([pd.DataFrame({"high": [], "low": []}, dtype=np.int64), *batches])
        node, component = _smallest_reachable(rows["high"].to_numpy(), rows["low"].to_numpy())
        yield pd.DataFrame({"node": node, "component": component})

    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct().checkpoint()
    before = None
    while True:
        state = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state[0] <= links_at_once:
            return pairs.coalesce(1).mapInPandas(join, "node long, component long")
        if state == before:
            return pairs.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(pairs.select(F.col("low").alias("node"), F.col("low").alias("component"))).distinct()
        before = state
        both = pairs.select(F.col("high").alias("node"), F.col("low").alias("near")).unionByName(pairs.select(F.col("low").alias("node"), F.col("high").alias("near")))
        least = both.groupBy("node").agg(F.min("near").alias("least"))
        larger = both.where("near > node").join(least, "node").select(F.col("near").alias("high"), F.least("node", "least").alias("low")).distinct()
        least = larger.groupBy("high").agg(F.min("low").alias("least"))
        smaller = larger.join(least, "high").where("low != least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        pairs = smaller.unionByName(least.select("high", F.col("least").alias("low"))).distinct().checkpoint()
