"""Mixes against the targets of a direct computation, and the splitting tree's quotas."""

from __future__ import annotations

import numpy as np
import pytest

from quarry.llm import mixture
from quarry.llm.queries import source_weights

from .conftest import words_of


def test_targets_share_the_excess():
    sizes, weights = {"a": 100, "b": 100, "c": 100}, {"a": 10.0, "b": 1.0, "c": 1.0}
    assert mixture.targets_of(sizes, weights, 450, 2.0) == pytest.approx({"a": 200, "b": 125, "c": 125})
    assert mixture.targets_of({"a": 0}, {"a": 1.0}, 0, 2.0) == {"a": 0}


@pytest.mark.parametrize("n_shards", [1, 2, 7, 64])
def test_shards_partition_the_blocks(n_shards):
    quotas = [50, 0, 3, 400]
    dealt = [mixture.deal_blocks(quotas, n_shards, s, 3) for s in range(n_shards)]
    for k, quota in enumerate(quotas):
        assert sorted(x for a, b in dealt for x in range(a[k], b[k])) == list(range(quota))
    sizes = [int((b - a).sum()) for a, b in dealt]
    assert max(sizes) - min(sizes) <= 1 + int(np.log2(n_shards))


def test_documents(spark, sf, docs_of):
    df = spark.read.parquet(f"{sf}/documents.parquet")
    out = mixture.mix_sources(df, source_weights).select("row.doc_id", "row.source", "size", "source_size", "target", "copies", "taken", "shards").toPandas()
    assert sorted(out.doc_id) == sorted(docs_of.doc_id)
    assert dict(zip(out.doc_id, out["size"])) == {d: len(words_of(t)) for d, t in zip(docs_of.doc_id, docs_of.text)}
    assert (out.taken <= 2 * out["size"]).all() and (out.shards.map(len) == out.copies).all()
    by = out.groupby("source", dropna=False).agg(size=("size", "sum"), source_size=("source_size", "first"), target=("target", "first"), taken=("taken", "sum"))
    assert (by["size"] == by.source_size).all()
    assert by.target.sum() == pytest.approx(1.5 * by["size"].sum())
    assert (abs(by.taken - by.target) <= 0.01 * by.target).all()
    again = mixture.mix_sources(df.repartition(5), source_weights).select("row.doc_id", "taken").toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(out.doc_id, out.taken))


def test_odd_rows(odd_docs):
    mixed = mixture.mix_sources(odd_docs, source_weights)
    assert mixed.count() == odd_docs.count()
    written = mixture.write_order(mixed)
    assert written.columns == odd_docs.columns
    assert written.count() == mixed.selectExpr("sum(copies)").first()[0]
    assert mixture.mix_sources(odd_docs.limit(0), source_weights).count() == 0
