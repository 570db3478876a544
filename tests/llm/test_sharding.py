"""Rendezvous hashing and places within shards."""

from __future__ import annotations

import zlib

import pytest
from pyspark.sql import functions as F

from quarry.llm import queries, sharding


def test_new_shards_only_take_rows(spark):
    keys = spark.range(20_000).select("id", sharding.shard_of(F.col("id"), [1.0] * 7).alias("before"), sharding.shard_of(F.col("id"), [1.0] * 8).alias("after")).toPandas()
    moved = keys[keys["before"] != keys["after"]]
    assert (moved["after"] == 7).all() and 0.9 < len(moved) / (20_000 / 8) < 1.1
    assert (keys.groupby("before").size() / (20_000 / 7) - 1).abs().max() < 0.1


def test_shares_follow_weights(spark):
    weights = [1.0, 0.0, 3.0, 0.5]
    found = spark.range(30_000).groupBy(sharding.shard_of(F.col("id"), weights).alias("shard")).count().toPandas().set_index("shard")["count"]
    assert set(found.index) == {0, 2, 3}
    assert all(abs(found[k] / 30_000 - weights[k] / 4.5) < 0.015 for k in found.index)
    grown = spark.range(5000).select(sharding.shard_of(F.col("id"), weights).alias("a"), sharding.shard_of(F.col("id"), [1.0, 0.0, 4.0, 0.5]).alias("b"))
    assert grown.where("a != b and b != 2").count() == 0  # more weight only draws rows in
    with pytest.raises(ValueError):
        sharding.shard_of(F.col("id"), [0.0, 0.0])


@pytest.mark.parametrize("rows_per_task", [500_000, 30])
def test_slots_have_no_gaps(spark, odd_docs, rows_per_task):
    docs = odd_docs.select("doc_id", "text").unionByName(spark.range(100, 900).select(F.col("id").alias("doc_id"), F.lit("x").alias("text")))
    placed = sharding.with_slots(docs.withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0] * 5)), "doc_id", rows_per_task=rows_per_task)
    shards = placed.toPandas().groupby("shard")["slot"].apply(sorted)
    assert sum(map(len, shards)) == docs.count()
    assert all(slots == list(range(len(slots))) for slots in shards)


def test_written_shards(spark, tmp_path):
    rows = spark.range(500).withColumn("shard", sharding.shard_of(F.col("id"), [1.0] * 3))
    sharding.write_shards(sharding.with_slots(rows, "id"), str(tmp_path / "shards"), files_per_shard=2)
    read = spark.read.parquet(str(tmp_path / "shards"))
    assert sorted(map(tuple, read.select("id", "shard").collect())) == sorted(map(tuple, rows.collect()))
    assert 1 <= len(list((tmp_path / "shards" / "shard=1").glob("*.parquet"))) <= 2


def test_documents_in_shards(spark, sf, docs_of):
    found = queries.document_shards(spark, sf).toPandas().set_index("doc_id")
    texts = docs_of.set_index("doc_id")["text"]
    assert len(found) == len(texts) and found["shard"].between(0, 23).all()
    for doc_id, text in texts.items():
        raw = (text or "").encode()
        assert (found.at[doc_id, "size"], found.at[doc_id, "text_crc32"]) == (len(raw) + 8, zlib.crc32(raw))
    assert (found["grown_shard"].eq(found["shard"]) | found["grown_shard"].eq(24)).all()
    assert all(sorted(slots) == list(range(len(slots))) for _, slots in found.groupby("shard")["slot"])


def test_empty_table(spark, odd_docs):
    none = odd_docs.limit(0).withColumn("shard", sharding.shard_of(F.col("doc_id"), [1.0, 2.0]))
    assert sharding.with_slots(none, "doc_id").count() == 0
