"""Alignment of the tokens that two tokenizers make of one text.

Whole texts are tokenised first. Both tokenisations are then cut into windows
where both end just before a token that starts with a space. Such windows repeat
a great deal, so of those with the same ids only one is aligned. Tokens are linked
when they end together; how often two tokens of the vocabularies are linked in
all documents says how well they translate each other.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator
from itertools import chain
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import words

# How byte-level vocabularies split a text before they look up tokens.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Bytes of text that are aligned together; a longer text is aligned alone.
BYTES_AT_ONCE = 1 << 18


class Tokenizer(NamedTuple):
    """Token ids of a text, which follow a space, and the bytes of every token."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]


@functools.lru_cache(2)
def byte_tokenizer(path: str) -> Tokenizer:
    """A byte-level tokenizer from a file of ranks."""
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    return Tokenizer(lambda text: encoding.encode_ordinary(" " + text), sorted(ranks, key=ranks.get))


@functools.lru_cache(2)
def piece_tokenizer(path: str) -> Tokenizer:
    """A SentencePiece tokenizer that puts a space before each text and falls back to bytes."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    tokens = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return Tokenizer(model.encode, tokens)


def runs(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """All positions of the runs [start, end), one run after the other."""
    sizes = ends - starts
    return np.repeat(ends - np.cumsum(sizes), sizes) + np.arange(sizes.sum())


def _shared(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which places of ``a`` are in ``b`` and the other way round; both ascend to about the same place."""
    out = []
    for places, others in ((a, b), (b, a)):
        there = np.zeros(max(a.max(initial=0), b.max(initial=0)) + 1, dtype=bool)
        there[others] = True
        out.append(there[places])
    return out[0], out[1]


class Aligner:
    """Aligns the tokens of many texts at once."""

    def __init__(self, first: Tokenizer, second: Tokenizer) -> None:
        self.sides = (first, second)
        self.sizes = [np.array([len(t) for t in side.tokens]) for side in self.sides]
        self.spelled = [np.frombuffer(b"".join(side.tokens), dtype=np.uint8) for side in self.sides]
        self.spaced = [np.array([t[:1] == b" " for t in side.tokens]) for side in self.sides]
        # Every id as text, first with the sign that follows it within a group, then with the one at its end.
        names = [f"{k}{sign}" for side, end in zip(self.sides, "|;") for sign in (",", end) for k in range(len(side.tokens))]
        self.names, self.lengths = np.array(names, dtype=object), np.array([len(n) for n in names])

    def encode(self, raws: list[bytes]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Ids of both tokenizers for all texts together, and how many each text has.

        An empty text, and one of which the tokens of either tokenizer do not spell a space and the text, has none.
        """
        texts = [raw.decode("utf-8", "replace") for raw in raws]
        size = np.array([len(raw) + 1 for raw in raws])
        right, ids, counts = size > 1, [], []
        for side, sizes, spelled in zip(self.sides, self.sizes, self.spelled):
            encoded = [side.encode(text) if text else [] for text in texts]
            n = np.array([len(x) for x in encoded])
            flat = np.fromiter(chain.from_iterable(encoded), dtype=np.int64, count=n.sum())
            fits = right & (np.bincount(np.repeat(np.arange(len(n)), n), sizes[flat], len(n)) == size)
            held = flat[np.repeat(fits, n)]
            ends = np.cumsum(sizes)[held]
            found = spelled[runs(ends - sizes[held], ends)]
            wanted = np.frombuffer(b"".join([b" " + raw for raw, ok in zip(raws, fits.tolist()) if ok]), dtype=np.uint8)
            owner = np.repeat(np.flatnonzero(fits), size[fits])
            fits[owner[found != wanted]] = False
            right = right & fits
            ids.append(flat)
            counts.append(n)
        return [flat[np.repeat(right, n)] for flat, n in zip(ids, counts)], [n * right for n in counts]

    def align(self, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Align tokens that cover the same bytes.

        Returns the texts of all ids in the order of their groups, as positions
        in ``names``; a link for each group; and which tokens of ``a`` end a group.
        """
        last_a, last_b = _shared(np.cumsum(self.sizes[0][a]), np.cumsum(self.sizes[1][b]))
        until_a, until_b = (np.concatenate([[0], np.flatnonzero(last) + 1]) for last in (last_a, last_b))
        order = np.zeros(len(a) + len(b), dtype=np.int64)
        n_a, n_b = len(self.sides[0].tokens), len(self.sides[1].tokens)
        order[np.arange(len(a)) + until_b[np.cumsum(last_a) - last_a]] = a + last_a * n_a
        order[np.arange(len(b)) + until_a[np.cumsum(last_b) - last_b + 1]] = b + last_b * n_b + 2 * n_a
        return order, a[last_a] << 32 | b[last_b], last_a

    def __call__(self, raws: list[bytes]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text the numbers of its tokens, their groups and their links."""
        (a, b), counts = self.encode(raws)
        starts, marks = [], []
        for ids, sizes, spaced in zip((a, b), self.sizes, self.spaced):
            marks.append(np.flatnonzero(np.append(spaced[ids], True)))
            starts.append(np.concatenate([[0], np.cumsum(sizes[ids])])[marks[-1]])
        cut_a, cut_b = (mark[there] for mark, there in zip(marks, _shared(*starts)))
        hashes = [words.run_hashes(words.mix(ids.astype(np.uint64) + np.uint64(1)), cut[:-1], cut[1:]) for ids, cut in ((a, cut_a), (b, cut_b))]
        _, first, which = np.unique(words.mix(hashes[0]) + hashes[1], return_index=True, return_inverse=True)
        size_a, size_b = cut_a[first + 1] - cut_a[first], cut_b[first + 1] - cut_b[first]
        order, links, last = self.align(a[runs(cut_a[first], cut_a[first + 1])], b[runs(cut_b[first], cut_b[first + 1])])
        text = "".join(self.names[order].tolist())
        ends = np.concatenate([[0], np.cumsum(self.lengths[order])])[np.cumsum(size_a + size_b)].tolist()
        windows = np.array([text[i : j - 1] for i, j in zip([0, *ends], ends)], dtype=object)
        link_ends = np.concatenate([[0], np.cumsum(last)])[np.concatenate([[0], np.cumsum(size_a)])]
        at = np.searchsorted(cut_a[:-1], np.concatenate([[0], np.cumsum(counts[0])]))
        for n_a, n_b, i, j in zip(*[n.tolist() for n in counts], at[:-1].tolist(), at[1:].tolist()):
            k = which[i:j]
            yield n_a, n_b, ";".join(windows[k].tolist()), links[runs(link_ends[k], link_ends[k + 1])]


def aligned_tokens(docs: DataFrame, tokenizers: Callable[[], tuple[Tokenizer, Tokenizer]]) -> DataFrame:
    """Align the tokens of every text: ``doc_id, n_a, n_b, groups, links``.

    ``tokenizers`` is called in every task. ``groups`` lists the ids of the
    first and second tokenizer that cover the same bytes, as
    ``a1,a2|b1;a3|b2,b3``; ``links`` has one number for each group, with the
    id of its last token of the first tokenizer in the upper and that of the
    second in the lower 32 bits. A null or empty text, and one that the tokens
    do not spell exactly, has no tokens.
    """
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(*tokenizers())
        for batch in batches:
            for first, raws in words.chunks(batch["text"], BYTES_AT_ONCE):
                found = aligner(raws)
                out = [(doc_id, *row) for doc_id, row in zip(batch["id"].iloc[first : first + len(raws)], found)]
                yield pd.DataFrame(out, columns=["id", "n_a", "n_b", "groups", "links"])

    # Ids pass through Python as text: pandas would round large ones next to a null.
    rows = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(align, "id string, n_a long, n_b long, groups string, links array<long>")
    return rows.select(F.col("id").cast(docs.schema["doc_id"].dataType).alias("doc_id"), "n_a", "n_b", "groups", "links")


def link_counts(aligned: DataFrame) -> DataFrame:
    """How often each two tokens are linked, as ``link, n``.

    Of two linked tokens one ends in the other, so there are at most as many
    rows as the tokens of both vocabularies have bytes, for any number of documents.
    """
    return aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))


def with_link_scores(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    """Add ``n_best``, the links to the most frequent partner of their second token, and ``count_sum``, the sum of the counts of all links."""
    table = counts.toPandas().sort_values("link")
    link, n = table["link"].to_numpy(), table["n"].to_numpy()
    best = n == table.groupby(table["link"] & 0xFFFFFFFF)["n"].transform("max").to_numpy()
    shared = aligned.sparkSession.sparkContext.broadcast((link, n, best))

    @F.pandas_udf("n_best long, count_sum long")
    def score(links: pd.Series) -> pd.DataFrame:
        known, count, is_best = shared.value
        at = [np.searchsorted(known, x) for x in links]
        return pd.DataFrame({"n_best": [int(is_best[k].sum()) for k in at], "count_sum": [int(count[k].sum()) for k in at]})

    return aligned.withColumn("_scores", score("links")).select(*aligned.columns, "_scores.*")
