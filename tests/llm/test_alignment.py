"""Alignment of two tokenisations against a byte-by-byte version."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from quarry.llm import alignment, queries


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.fixture(scope="module")
def tokenizers(folder):
    return alignment.byte_tokenizer(f"{folder}/byte_bpe_50k.tiktoken"), alignment.piece_tokenizer(f"{folder}/piece_bpe_32k.model")


def test_ranks_give_the_ids_of_the_whole_tokenizer(folder, tokenizers):
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    whole.encode_special_tokens = True
    for text in ["It's  odd:\n\n\t<|endoftext|> 漢字 ÉCOLE 12345!!", "<s>x</s>", "a▁b 　 \x1c\x85", "🙂" * 9]:
        assert tokenizers[0].encode(text) == whole.encode(" " + text, add_special_tokens=False).ids


def plain_alignment(text, first, second):
    """Groups and links, from the set of all ends."""
    a, b = (side.encode(text) for side in (first, second)) if text else ([], [])
    if not text or any(b"".join(t.tokens[k] for k in ids) != b" " + text.encode() for t, ids in ((first, a), (second, b))):
        return 0, 0, [], []
    groups, links, i, j, at_a, at_b = [], [], 0, 0, 0, 0
    open_a, open_b = [], []
    while i < len(a) or j < len(b):
        if at_a <= at_b:
            at_a += len(first.tokens[a[i]])
            open_a.append(a[i])
            i += 1
        else:
            at_b += len(second.tokens[b[j]])
            open_b.append(b[j])
            j += 1
        if at_a == at_b:
            groups.append(f"{','.join(map(str, open_a))}|{','.join(map(str, open_b))}")
            links.append((open_a[-1], open_b[-1]))
            open_a, open_b = [], []
    return len(a), len(b), groups, links


ODD = [None, "", " ", "  two  spaces ", "a▁b", "<s>plain</s> <|endoftext|>", "漢字かな交じり文 と emoji 🙂🙂", "\x00\x01 nul", "Ünïcödé naïveté\n\n\tTabs\r\n", "é é\xa0 \xa0é \x85 é\u3000 \u3000 × \x1c  \x7f ß", "don't we'll 3.14159", "word " * 20_000, "x" * 5000, "same text", "same text"]


def test_every_document_equals_plain_alignment(spark, tokenizers, folder, tmp_path, sf):
    rows = [(k, t, "kept") for k, t in enumerate(ODD)] + [(None, "no id", "kept"), (2**60 + 1, "large id", "kept")]
    rows += [(1000 + r["doc_id"], r["text"], "kept") for r in spark.read.parquet(f"{sf}/documents.parquet").where("doc_id < 150").select("doc_id", "text").collect()]
    spark.createDataFrame(rows, "doc_id long, text string, links string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {r["doc_id"]: r for r in queries.aligned_tokenizers(spark, str(tmp_path), folder).collect()}
    plain = {doc_id: plain_alignment(text, *tokenizers) for doc_id, text, _ in rows}
    counts = Counter(link for *_, links in plain.values() for link in links)
    highest = {}
    for (_, b), n in counts.items():
        highest[b] = max(n, highest.get(b, 0))
    assert len(found) == len(rows)
    for doc_id, (n_a, n_b, groups, links) in plain.items():
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else ""
        assert tuple(found[doc_id]) == (doc_id, n_a, n_b, len(groups), len(links), sum(counts[x] == highest[x[1]] for x in links), sum(counts[x] for x in links), digest), doc_id


def test_empty_table(spark, odd_docs, tokenizers, folder, tmp_path):
    odd_docs.limit(0).write.parquet(str(tmp_path / "documents.parquet"))
    assert queries.aligned_tokenizers(spark, str(tmp_path), folder).count() == 0
