"""Tokens against the tokenizer itself, and packings against the laws of a packing."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pytest

from quarry.llm import packing, words

from .conftest import ODD_TEXTS


def test_tokens_equal_the_tokenizers(tokenizer_path, docs_of):
    random.seed(1)
    odd = ["It's 'really' OK?? we'll 12345 x²", "İstanbul É́ ﬁ Σας", "a<|endoftext|>b <|x", "5€ “q”, (a)'s 'S", "×÷é×", "漢字 한글 각", "\ud800x"]
    odd += ["".join(random.choice("aé'.,3 ×“İ́sS<|§ ") for _ in range(random.randint(1, 30))) for _ in range(500)]
    tokenizer = packing.WordTokenizer(tokenizer_path)
    texts = odd + ODD_TEXTS + docs_of.text.tolist()[:300]
    found = [ids.tolist() for _, raws in words.chunks(texts) for ids in tokenizer(raws)]
    assert found == [tokenizer.encode(t or "") for t in texts]


@pytest.mark.parametrize("counts", [{}, {10: 1}, {10: 7, 3: 5, 1: 2}, {6: 1000, 4: 10, 3: 999}, {k: k * 7 % 5 + 1 for k in range(1, 11)}])
def test_plan_is_a_packing(counts):
    plan = packing.best_fit(counts, 10)
    used = {}
    for size, n in counts.items():
        runs = plan[plan["size"] == size].reset_index(drop=True)
        assert n == 0 or runs.first_rank[0] == 0
        for first, until, sequence, offset in zip(runs.first_rank, [*runs.first_rank[1:], n], runs.sequence, runs.offset):
            for k in range(until - first):
                used.setdefault(sequence + k, []).append((offset, size))
    for places in used.values():
        places.sort()
        assert [a for a, _ in places] == [sum(s for _, s in places[:k]) for k in range(len(places))]
        assert sum(s for _, s in places) <= 10
    assert sum(map(len, used.values())) == sum(counts.values())
    assert len(used) <= 11 / 9 * -(-sum(k * n for k, n in counts.items()) // 10) + 1 or 6 in counts


def test_documents(spark, sf, tokenizer_path, docs_of):
    pieces = packing.token_pieces(spark.read.parquet(f"{sf}/documents.parquet"), tokenizer_path).cache()
    out = packing.pack(pieces).toPandas().sort_values(["sequence_id", "offset"])
    ends = out.offset + out.length
    assert (out.offset == np.where(out.sequence_id == out.sequence_id.shift(), ends.shift(), 0)).all() and ends.max() <= 4096
    assert out.sequence_id.nunique() <= out.length.sum() / 4096 * 1.01 + 1
    tokenizer = packing.WordTokenizer(tokenizer_path)
    texts = dict(zip(docs_of.doc_id, docs_of.text))
    for doc_id, rows in out.sort_values("piece").groupby("doc_id"):
        ids = np.array(tokenizer.encode(texts[doc_id] or "") + [1], dtype="<u4")
        assert zlib.crc32(ids.tobytes()) == zlib.crc32(b"".join(rows.ids))
        assert rows.start.tolist() == list(range(0, len(ids), 4096)) and rows.length.sum() == len(ids)


def test_odd_rows(odd_docs, tokenizer_path):
    pieces = packing.token_pieces(odd_docs, tokenizer_path).cache()
    out = packing.pack(pieces)
    assert out.count() == pieces.count() >= odd_docs.count()
    assert out.groupBy("sequence_id", "offset").count().where("count > 1").count() == 0
    assert packing.pack(pieces.limit(0)).count() == 0
