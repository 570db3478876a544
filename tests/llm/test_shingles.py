"""The similarity join against all pairs."""

from __future__ import annotations

import random

import numpy as np
import pytest

from quarry.llm import shingles, sigtree
from quarry.llm.components import connected_components

from .conftest import ascii_lower, words_of


def components(ids, links):
    root = {i: i for i in ids}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {i: find(i) for i in ids}


def expected(rows):
    sets = {}
    for doc_id, text in rows:
        words = words_of(ascii_lower(text or ""))
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    holders = {}
    for doc_id, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(doc_id)
    near = {(a, b) for held in holders.values() for a in held for b in held if a < b}
    links = [(a, b) for a, b in near if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    groups = components(sets, links)
    return {d: (len(s), groups[d]) for d, s in sets.items()}


def found(df):
    return {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in shingles.similar_documents(df).collect()}


def made_up_copies():
    """Groups of texts of invented words with a few words changed, some with a long passage in common."""
    draw = random.Random(3)
    vocabulary = [f"w{k}" for k in range(3000)]
    passage = draw.choices(vocabulary, k=80)
    texts = []
    for group in range(60):
        base = (passage if group % 3 == 0 else []) + draw.choices(vocabulary, k=draw.randint(1, 200))
        for _ in range(draw.randint(1, 12)):
            text = list(base)
            for _ in range(draw.randint(0, max(1, len(text) // 25))):
                text[draw.randrange(len(text))] = draw.choice(vocabulary)
            texts.append(" ".join(text))
    return texts + texts[:3] + ["a b", "A  b", "a b c", "", None]


@pytest.mark.parametrize("at_once", [2048, 7])
def test_all_links_are_found(spark, monkeypatch, at_once):
    monkeypatch.setattr(shingles, "MEMBERS_AT_ONCE", at_once)
    rows = list(enumerate(made_up_copies()))
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == expected(rows)


def test_large_groups_are_compared_in_blocks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MEMBERS_AT_ONCE", 40)
    component = {k: 1000 if k >= 250 else k for k in range(400)}  # the first member is not in the largest component
    groups = spark.createDataFrame([(7, k, c) for k, c in component.items()], "`group` long, set_id long, component long")
    met = {}
    for r in shingles._dealt(groups).collect():
        met.setdefault((r["one"], r["other"]), []).append(r["set_id"])
    assert max(map(len, met.values())) <= 80
    pairs = {(a, b) for ids in met.values() for a in ids for b in ids if a < b}
    assert pairs >= {(a, b) for b in component for a in range(b) if component[a] != component[b]}
    assert shingles._blocks(groups).first()["cost"] == sum(map(len, met.values()))


def test_a_passage_in_many_different_texts(spark, monkeypatch):
    monkeypatch.setattr(shingles, "MEMBERS_AT_ONCE", 20)
    draw = random.Random(5)  # texts of invented words
    passage = [f"p{k}" for k in range(30)]
    texts = [passage + [f"w{draw.randrange(10**6)}" for _ in range(draw.randint(20, 60))] for _ in range(150)]
    texts += [t[:-1] + ["changed"] for t in texts[::10]]
    rows = [(k, " ".join(t)) for k, t in enumerate(texts)]
    assert found(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)) == expected(rows)


def test_odd_rows(spark, odd_docs):
    rows = [(r["doc_id"], r["text"]) for r in odd_docs.where("doc_id is not null").collect()]
    assert found(odd_docs.where("doc_id is not null")) == expected(rows)
    assert shingles.similar_documents(odd_docs).count() == odd_docs.count()
    large = [((1 << 62) + 1, "a b c d e f"), (None, "x"), ((1 << 62) + 3, "a b c d e f")]
    assert found(spark.createDataFrame(large, "doc_id long, text string").coalesce(1))[(1 << 62) + 3] == (2, (1 << 62) + 1)
    assert shingles.similar_documents(odd_docs.limit(0)).count() == 0


def test_trees_lose_no_pair():
    draw = np.random.default_rng(0)
    sets = []
    for _ in range(40):
        base = draw.integers(0, 2**63, draw.integers(1, 400), dtype=np.int64).astype(np.uint64)
        sets += [np.unique(np.where(draw.random(len(base)) < 0.08, draw.integers(0, 2**63, len(base)).astype(np.uint64), base)) for _ in range(4)]
    i, j = sigtree.candidate_pairs([sigtree.bitmap(s) for s in sets], np.array([len(s) for s in sets]), 75)
    pairs = {(min(a, b), max(a, b)) for a, b in zip(i.tolist(), j.tolist())}
    similar = {(a, b) for b in range(len(sets)) for a in range(b) if 100 * len(np.intersect1d(sets[a], sets[b])) >= 75 * len(np.union1d(sets[a], sets[b]))}
    assert similar <= pairs and len(pairs) < 0.2 * len(sets) ** 2 / 2


def test_components_of_paths_and_stars(spark):
    draw = random.Random(1)
    ids = draw.sample(range(10_000), 400)
    links = list(zip(ids[:150], ids[1:150])) + [(ids[200], x) for x in ids[201:300]] + [(draw.choice(ids[300:]), draw.choice(ids[300:])) for _ in range(60)]
    got = {r["node"]: r["component"] for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    want = components(ids, links)
    assert got == {x: want[x] for a, b in links if a != b for x in (a, b)}


def test_overlaps_are_exact():
    draw = np.random.default_rng(2)
    sets = [np.unique(draw.integers(0, 300, draw.integers(1, 90))).astype(np.uint64) for _ in range(30)]
    common = shingles.overlaps(sets, at_once=50)
    assert all(common[i, j] == len(np.intersect1d(sets[i], sets[j])) for i in range(30) for j in range(i))
