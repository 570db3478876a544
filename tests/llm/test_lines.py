"""Repeated lines against a direct computation."""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import functions as F

from quarry.llm import lines

from .conftest import SPACES, ascii_lower


def expected(rows):
    holders = defaultdict(set)
    order = lambda d: (d is None, d or 0)
    key = lambda line: ascii_lower(line.strip(SPACES))
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            holders[key(line)].add(doc_id)
    out = []
    for doc_id, text in rows:
        all_lines = (text or "").split("\n")
        kept = [x for x in all_lines if len(key(x)) < 10 or min(holders[key(x)], key=order) == doc_id]
        out.append((doc_id, len(all_lines), len(all_lines) - len(kept), "\n".join(kept)))
    return sorted(out, key=lambda r: (order(r[0]), r[3]))


def found(df):
    rows = lines.drop_repeated_lines(df).select("row.doc_id", "n_lines", "n_dropped", "kept_text").collect()
    return sorted(map(tuple, rows), key=lambda r: (r[0] is None, r[0] or 0, r[3]))


def test_odd_rows(odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.collect()]
    assert found(odd_docs) == expected(rows)


def test_documents(spark, sf, docs_of):
    df = spark.read.parquet(f"{sf}/documents.parquet")
    assert found(df) == expected(list(zip(docs_of.doc_id.tolist(), docs_of.text.tolist())))


def test_bitmap_and_columns(odd_docs):
    out = lines.drop_repeated_lines(odd_docs)
    assert out.select("row.*").columns == odd_docs.columns
    held = F.aggregate("keep", F.lit(0), lambda a, s: a + s["length"])
    assert out.where("keep is not null").where(held != F.col("n_lines") - F.col("n_dropped")).count() == 0


def test_empty_table(odd_docs):
    assert lines.drop_repeated_lines(odd_docs.limit(0)).count() == 0
