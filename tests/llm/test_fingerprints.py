"""Fingerprints against a computation in Python, and the laws of likeness."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from quarry.llm import fingerprints

from .conftest import ENGLISH, ascii_lower


def chains(text, reach=8):
    words = [w for w in re.split(r"[\W_]+", ascii_lower(text)) if w]
    common = [w in fingerprints.ANCHORS for w in words]
    out, last = set(), -reach
    for k, word in enumerate(words):
        last = k if common[k] else last
        if k - last >= reach or common[k]:
            after = [w for w, c in zip(words[k + 1 :], common[k + 1 :]) if not c][:2]
            out.add((word, *after))
    return out


def test_chains_are_those_of_a_direct_reading(spark, docs_of):
    texts = ["", "a", "the", "the a of", "one two three four five six seven eight nine ten", " ".join(ENGLISH), *docs_of.text.tolist()[:200]]
    rows = fingerprints.with_spots(spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "k long, text string"), "text", "spots")
    sizes = {r["k"]: r["n"] for r in rows.select("k", F.size("spots").alias("n")).collect()}
    assert sizes == {k: len(chains(t)) for k, t in enumerate(texts)}


def test_edited_texts_and_likeness(spark, sf, docs_of):
    out = fingerprints.compare_with_edited(spark.read.parquet(f"{sf}/documents.parquet")).toPandas().sort_values("doc_id")
    texts = docs_of.sort_values("doc_id").text.tolist()
    edited = [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, texts[1:] + texts[:1])]
    assert out.edited.tolist() == edited and out.n_chars.tolist() == list(map(len, texts))
    sets = [set(s) for s in out.spots]
    for near, others in ((out.near_edited, [set(s) for s in out.edited_spots]), (out.near_next, sets[1:] + sets[:1])):
        for value, a, b in zip(near, sets, others):
            exact = len(a & b) / len(a | b) if a | b else 1.0
            assert abs(value - exact) < 1e-9
    assert out.near_edited.mean() > 0.5 > 0.05 > out.near_next.mean()


def test_next_row_over_many_ranges(spark):
    ids = [k * k * k for k in range(300)] + [7, 7, None]
    rows = spark.createDataFrame([(i, f"t{k:03}") for k, i in enumerate(ids)], "id long, text string").repartition(4)
    for per_range in (1000, 10, 1):
        got = {r["text"]: r["next"]["text"] for r in fingerprints.with_next(rows, "id", ["text"], rows_per_range=per_range).collect()}
        order = [f"t{k:03}" for k in sorted(range(len(ids)), key=lambda k: (ids[k] is None, ids[k] or 0, k))]
        assert got == dict(zip(order, order[1:] + order[:1]))


def test_odd_rows(odd_docs):
    out = fingerprints.compare_with_edited(odd_docs).select("doc_id", "near_edited", "near_next", fingerprints.fingerprint(F.col("spots")).alias("print")).collect()
    assert len(out) == odd_docs.count() and all(0 <= r["near_edited"] <= 1 and 0 <= r["near_next"] <= 1 for r in out)
    prints = {r["doc_id"]: r["print"] for r in out}
    assert prints[9] == prints[10] != prints[8] and prints[0] == prints[1]
    assert fingerprints.compare_with_edited(odd_docs.limit(0)).count() == 0
    assert fingerprints.compare_with_edited(odd_docs.limit(1)).count() == 1
