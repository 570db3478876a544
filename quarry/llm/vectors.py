"""Near-duplicates among embedding vectors by cross-polytope hashing.

A vector is rotated by random signs and fast Hadamard transforms; its hash is
the axis it then lies closest to, over a few rotations. Besides this bucket it
enters the next likeliest ones (multiprobe). Vectors that share a bucket are
compared by their exact cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected_components
from .grouped import map_groups


@dataclass(frozen=True)
class CrossPolytope:
    """``tables`` hash tables of ``rotations`` rotations each; a vector enters ``1 + rotations`` buckets of every table."""

    tables: int = 12
    rotations: int = 3
    seed: int = 11

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        """Bucket numbers as (vector, table, probe), the likeliest bucket first; ``vectors`` are rows of equal length."""
        size = 1 << max(1, (vectors.shape[1] - 1).bit_length())
        padded = np.zeros((len(vectors), size))
        padded[:, : vectors.shape[1]] = vectors
        draw = np.random.default_rng([self.seed, vectors.shape[1]])
        out = np.zeros((len(vectors), self.tables, 1 + self.rotations), dtype=np.int64)
        rows = np.arange(len(vectors))
        for table in range(self.tables):
            out[:, table] = table + self.tables * vectors.shape[1]
            for rotation in range(self.rotations):
                turned = padded
                for _ in range(3):
                    turned = hadamard(turned * draw.choice([-1.0, 1.0], size))
                two = np.argpartition(-np.abs(turned), 1, axis=1)[:, :2]
                swap = np.abs(turned[rows, two[:, 0]]) < np.abs(turned[rows, two[:, 1]])
                two[swap] = two[swap][:, ::-1]
                axes = 2 * two + (turned[rows[:, None], two] < 0)
                out[:, table] = out[:, table] * 2 * size + axes[:, :1]
                out[:, table, 1 + rotation] += axes[:, 1] - axes[:, 0]
        return out


def hadamard(rows: np.ndarray) -> np.ndarray:
    """The Hadamard transform of each row, scaled to keep lengths; the row length is a power of two."""
    n, step = rows.shape[1], 1
    while step < n:
        halves = rows.reshape(len(rows), -1, 2, step)
        rows = np.stack([halves[:, :, 0] + halves[:, :, 1], halves[:, :, 0] - halves[:, :, 1]], axis=2).reshape(len(rows), n)
        step *= 2
    return rows / np.sqrt(n)


def similar_vectors(vectors: DataFrame, least: float = 0.9, hashing: CrossPolytope = CrossPolytope(), block: int = 1000) -> DataFrame:
    """Links between vectors with a cosine of at least ``least``, in double precision.

    ``vectors`` has ``vec_id`` and ``embedding``. Vectors that are null, empty,
    zero or hold a null, NaN or infinite component, and vectors of different
    length, link with nothing. Returns a row for each row of ``vectors``:
    ``vec_id``, ``n_links`` (other rows linked directly) and ``component_id``
    (smallest ``vec_id`` reachable, itself included).

    Equal vectors are compared once. A bucket of more than ``block`` vectors is
    compared block by block in separate tasks. Pairs never become rows: a task
    returns the number of links of each vector and the group it belongs to.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x))
    valid = F.coalesce(finite & F.exists("embedding", lambda x: x != 0), F.lit(False))
    keyed = vectors.select("vec_id", "embedding", F.when(valid, F.struct(F.xxhash64("embedding").alias("one"), F.xxhash64(F.lit(1), "embedding").alias("two"))).alias("key"))
    classes = keyed.where("key is not null").groupBy("key").agg(F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.first("embedding").alias("embedding"))

    def hash_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, rows in batch.groupby(batch["embedding"].map(len)):
                found = hashing.buckets(_unit(rows["embedding"]))
                yield pd.DataFrame({"first_id": rows["first_id"], "copies": rows["copies"], "embedding": rows["embedding"], "buckets": list(found.reshape(len(rows), -1))})

    hashed = classes.where("first_id is not null").select("first_id", "copies", F.col("embedding").cast("array<double>").alias("embedding")).mapInPandas(
        hash_all, "first_id long, copies long, embedding array<double>, buckets array<long>").checkpoint()
    entries = hashed.select("first_id", F.explode("buckets").alias("bucket"))
    crowded = entries.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / block).cast("int")
    placed = entries.join(crowded, "bucket").withColumn("parts", parts).withColumn("part", F.pmod(F.xxhash64("first_id"), "parts").cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1))
    met = placed.select("first_id", "bucket", "part", other.alias("other")).select("first_id", "bucket", "part", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"))

    def compare(rows: dict[str, np.ndarray]) -> tuple[np.ndarray, ...]:
        unit, ids = _unit(rows["embedding"]), rows["first_id"]
        linked = unit @ unit.T >= least
        np.fill_diagonal(linked, False)
        if rows["low"][0] != rows["high"][0]:
            linked &= rows["part"][:, None] != rows["part"]
        if not linked.any():
            return ids[:0], ids[:0], ids[:0]
        here, keys = rows["bucket"][0], np.stack(rows["buckets"])
        counted = linked.copy()  # a pair counts in the first bucket that both are in
        place = np.arange(len(keys[0])) // (1 + hashing.rotations)
        table = place[(keys[0] == here).argmax()]
        for a in np.flatnonzero(place <= table):
            for b in np.flatnonzero(place == place[a]):
                counted &= (keys[:, a][:, None] != keys[:, b]) | ((keys[:, a] >= here)[:, None] if place[a] == table else False)
        group = ids.copy()
        while True:
            smaller = np.minimum(group, np.where(linked, group, np.iinfo(np.int64).max).min(axis=1))
            if (smaller == group).all():
                break
            group = smaller
        found = linked.any(axis=1)
        return ids[found], (counted @ rows["copies"])[found], group[found]

    links = map_groups(met.join(hashed, "first_id"), ["bucket", "low", "high"], ["first_id"], compare, "first_id long, links long, near long").checkpoint()
    groups = connected_components(links.select(F.col("first_id").alias("a"), F.col("near").alias("b")))
    found = (classes.select("key", "first_id", "copies").join(links.groupBy("first_id").agg(F.sum("links").alias("links")), "first_id", "left")
             .join(groups.withColumnRenamed("node", "first_id"), "first_id", "left"))
    return keyed.select("vec_id", "key").join(found, "key", "left").select(
        "vec_id", F.coalesce(F.col("links"), F.lit(0)).alias("others"), F.coalesce(F.col("copies") - 1, F.lit(0)).alias("same"),
        F.coalesce("component", "first_id", "vec_id").alias("component_id")).select("vec_id", (F.col("others") + F.col("same")).alias("n_links"), "component_id")


def _unit(vectors: pd.Series | np.ndarray) -> np.ndarray:
    rows = np.stack([np.asarray(v, dtype=np.float64) for v in vectors])
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)
