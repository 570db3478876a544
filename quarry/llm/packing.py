"""Tokenising documents and packing them into sequences of a fixed length.

The packing is planned on the histogram of lengths, by best fit over counts:
all sequences with the same space left are handled as one group, so the plan
takes as long for a thousand documents as for a trillion. A document then finds
its place by joining its rank among the documents of its length with the plan.
"""

from __future__ import annotations

import unicodedata
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from . import words

# Distinct words whose token ids a task remembers before it starts anew.
REMEMBERED_WORDS = 200_000

# Bytes of text that are tokenised together.
CHUNK_BYTES = 1 << 18

# Byte classes: 0 white space, 1 letters, 2 digits, 3 punctuation, 4 bytes that are never cut from their neighbours.
_CLASS = np.full(256, 4, dtype=np.uint8)
_CLASS[[9, 10, 11, 12, 13, 32]] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = 1
_CLASS[48:58] = 2
_CLASS[[c for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'"]] = 3


class WordTokenizer:
    """Token ids of whole texts from a tokenizer that never joins words, encoding each distinct word once.

    For tokenizers that drop white space and split texts into runs of letters,
    single digits and runs of other characters before they look up tokens, the
    last of which ends in ``end``.
    """

    def __init__(self, path: str, end: str = "</w>") -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        vocabulary = self.tokenizer.get_vocab(with_added_tokens=True)
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.ends = np.zeros(max(vocabulary.values()) + 1, dtype=bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith(end)]] = True
        self.forget()

    def forget(self) -> None:
        self.known, self.slots = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int32)  # sorted hashes of words, and where their ids are
        self.ids, self.starts = np.zeros(0, dtype=np.uint32), np.zeros(1, dtype=np.int64)

    def learn(self, hashes: np.ndarray, spans: list[bytes]) -> None:
        """Encode new words: plain ones many at a time, told apart by the tokens that end a word."""
        plain, others = [], []
        for k, raw in enumerate(spans):
            text = raw.decode("utf-8", "surrogatepass")
            (plain if unicodedata.normalize("NFC", text).lower().isalpha() else others).append((k, text))
        parts, sizes = [self.ids], [np.diff(self.starts)]
        for i in range(0, len(plain), 1000):
            ids = np.array(self.encode(" ".join(text for _, text in plain[i : i + 1000])), dtype=np.uint32)
            parts.append(ids)
            sizes.append(np.diff(np.flatnonzero(self.ends[ids]), prepend=-1))
        encoded = self.tokenizer.encode_batch_fast([text.encode("utf-8", "replace").decode() for _, text in others], add_special_tokens=False)
        parts += [np.array(e.ids, dtype=np.uint32) for e in encoded]
        sizes.append(np.array([len(e.ids) for e in encoded], dtype=np.int64))
        slots = np.empty(len(hashes), dtype=np.int32)
        slots[[k for k, _ in plain + others]] = len(self.slots) + np.arange(len(hashes))
        places = np.searchsorted(self.known, hashes)
        self.known, self.slots = np.insert(self.known, places, hashes), np.insert(self.slots, places, slots)
        self.ids = np.concatenate(parts)
        self.starts = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])

    def encode(self, text: str) -> list[int]:
        return self.tokenizer.encode(text.encode("utf-8", "replace").decode(), add_special_tokens=False).ids

    def __call__(self, raws: list[bytes]) -> Iterator[np.ndarray]:
        data, text_starts = words.joined(raws)
        kind = _CLASS[data]
        lead = np.flatnonzero(data[:-1] == 0xC3)  # two-byte letters from À to ÿ, but for the signs × and ÷
        lead = lead[(data[lead + 1] != 0x97) & (data[lead + 1] != 0xB7)]
        kind[lead] = kind[lead + 1] = 1
        before, here = kind[:-1], kind[1:]
        cut = (before == 0) | (here == 0) | ((before < 4) & (here < 4) & ((before != here) | (here == 2)))
        starts = np.flatnonzero(np.concatenate([[True], cut]))
        ends = np.append(starts[1:], len(data))
        solid = kind[starts] > 0
        starts, ends = starts[solid], ends[solid]
        hashes, first, which = np.unique(words.span_hashes(data, starts, ends), return_index=True, return_inverse=True)
        if len(self.slots) > REMEMBERED_WORDS:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.known, assume_unique=True))
        if len(new):
            self.learn(hashes[new], [data[starts[k] : ends[k]].tobytes() for k in first[new]])
        slots = self.slots[np.searchsorted(self.known, hashes)][which]
        sizes = self.starts[slots + 1] - self.starts[slots]
        until = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.repeat(self.starts[slots] - until[:-1], sizes) + np.arange(until[-1])]
        bounds = until[np.searchsorted(starts, text_starts)]
        for raw, a, b in zip(raws, bounds[:-1], bounds[1:]):
            if any(s.encode() in raw for s in self.special):
                yield np.array(self.encode(raw.decode("utf-8", "surrogatepass")), dtype=np.uint32)
            else:
                yield ids[a:b]


def token_pieces(docs: DataFrame, tokenizer_path: str, length: int = 4096, end_id: int = 1) -> DataFrame:
    """Token ids of every document, cut into pieces of at most ``length``.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. ``end_id``
    closes each document, so every document has a piece. Returns ``doc_id,
    piece, start, length, ids``: ``ids`` holds little-endian unsigned 32-bit
    integers, ``start`` is the number of the document's ids before the piece.
    """
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(tokenizer_path)
        for batch in batches:
            for first, raws in words.chunks(batch["text"], CHUNK_BYTES):
                out = []
                for doc_id, ids in zip(batch["id"].iloc[first : first + len(raws)], tokenizer(raws)):
                    ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                    out += [(doc_id, k, a, min(length, len(ids) - a), ids[a : a + length].tobytes()) for k, a in enumerate(range(0, len(ids), length))]
                yield pd.DataFrame(out, columns=["id", "piece", "start", "length", "ids"])

    # Ids pass through Python as text: pandas would round large ones next to a null.
    pieces = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(cut, "id string, piece int, start long, length long, ids binary")
    return pieces.select(F.col("id").cast("long").alias("doc_id"), "piece", "start", "length", "ids")


def best_fit(counts: dict[int, int], length: int) -> pd.DataFrame:
    """Plan sequences for ``counts[n]`` pieces of each length ``n``, longest first, each where the least space stays free.

    A row of the plan is a run of pieces of one length: those of rank
    ``first_rank`` and up go to the sequences from ``sequence`` on, one each,
    at ``offset``.
    """
    spaces: dict[int, list[tuple[int, int]]] = defaultdict(list)  # space left: runs of sequences as (first, number)
    plan, n_sequences = [], 0
    open_spaces = np.zeros(length + 1, dtype=bool)
    for size in sorted(counts, reverse=True):
        left, rank = counts[size], 0
        while left:
            fitting = np.flatnonzero(open_spaces[size:])
            if len(fitting):
                space = size + int(fitting[0])
                first, number = spaces[space].pop()
                open_spaces[space] = bool(spaces[space])
            else:
                space, first, number = length, n_sequences, -(-left // (length // size))
                n_sequences += number
            fit = space // size
            full = min(number, left // fit)
            for first, number, times, rest in ((first, full, fit, 0), (first + full, min(1, number - full), left - full * fit if full < number else 0, number - full - 1)):
                if number and times:
                    for k in range(times):
                        plan.append((size, rank, first, length - space + k * size))
                        rank += number
                    left -= number * times
                if number and space - times * size:
                    spaces[space - times * size].append((first, number))
                    open_spaces[space - times * size] = True
                if rest > 0:
                    spaces[space].append((first + 1, rest))
                    open_spaces[space] = True
    return pd.DataFrame(plan, columns=["size", "first_rank", "sequence", "offset"], dtype=np.int64).sort_values(["size", "first_rank"])


def pack(pieces: DataFrame, length: int = 4096, parts: int = 64) -> DataFrame:
    """Give every piece a sequence and a place in it.

    ``pieces`` has ``doc_id``, ``piece`` and ``length`` (1 to ``length``) and
    is read twice, so callers store it first. Adds ``sequence_id`` and
    ``offset``; the pieces of a sequence follow each other without gaps.
    Only the histogram of lengths reaches the driver. A length that many
    pieces share is ranked in ``parts`` parts.
    """
    placed = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts)))
    sizes = placed.groupBy("length", "part").count()
    counts = {int(r["length"]): int(r["n"]) for r in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    plan = best_fit(counts, length)
    keys = (plan["size"].to_numpy() << 48) + plan["first_rank"].to_numpy()
    first, sequence, offset = (plan[c].to_numpy() for c in ("first_rank", "sequence", "offset"))

    @F.pandas_udf("sequence_id long, offset long")
    def place(size: pd.Series, rank: pd.Series) -> pd.DataFrame:
        k = np.searchsorted(keys, (size.to_numpy() << 48) + rank.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[k] + rank.to_numpy() - first[k], "offset": offset[k]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select("length", "part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy("length", "part").orderBy("doc_id", "piece")
    ranked = placed.withColumn("rank", F.row_number().over(within)).join(before, ["length", "part"])
    return ranked.withColumn("at", place("length", F.col("before") + F.col("rank") - 1)).select(*pieces.columns, "at.sequence_id", "at.offset")
