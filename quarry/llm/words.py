"""Hashes of the words and word shingles of many texts at once, as NumPy arrays.

A word is a longest run of characters other than space, tab, line feed,
vertical tab, form feed and carriage return, with A-Z lower-cased. Its hash is
a polynomial over its UTF-8 bytes modulo 2**64, taken from running sums over
the bytes of a whole batch, so no Python code runs for a single word.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

# Bytes of text that are hashed together; a longer text is a chunk of its own.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers (the finaliser of SplitMix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))[_LOWER]
_powers: list[np.ndarray] = []


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse, kept for the next batch."""
    if not _powers or len(_powers[0]) < n:
        size = max(n, CHUNK_BYTES + 1)
        tables = []
        for base in (_BASE, _INVERSE):
            table = np.full(size, base, dtype=np.uint64)
            table[0] = 1
            tables.append(np.cumprod(table, dtype=np.uint64))
        _powers[:] = tables
    return _powers[0], _powers[1]


def chunks(texts: Sequence[str | None], most: int = CHUNK_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """Cut a batch into runs of texts of about ``most`` bytes: (index of the first, their UTF-8 bytes)."""
    first, held, size = 0, [], 0
    for i, text in enumerate(texts):
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if held and size + len(raw) > most:
            yield first, held
            first, held, size = i, [], 0
        held.append(raw)
        size += len(raw)
    if held:
        yield first, held


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the runs [start, end) of 64-bit values."""
    power, inverse = _power_tables(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * power[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans [start, end) of UTF-8 bytes, with A-Z lower-cased."""
    return run_hashes(_BYTE_VALUES[data], starts, ends)


def joined(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts, each followed by a line feed, and where each text starts (one more at the end)."""
    return np.frombuffer(b"\n".join(raws) + b"\n", dtype=np.uint8), np.concatenate([[0], np.cumsum([len(r) + 1 for r in raws])])


def word_hashes(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words in order, and for each text the position of its first word (one more at the end)."""
    data, text_starts = joined(raws)
    edges = np.flatnonzero(np.diff(_SPACE[data], prepend=True))
    starts, ends = edges[0::2], edges[1::2]
    return span_hashes(data, starts, ends), np.searchsorted(starts, text_starts)


def shingle_hashes(words: np.ndarray, bounds: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its runs of ``width`` words.

    A text with fewer words gives one hash of the whole run, a text without
    words an empty array.
    """
    runs = np.zeros(max(0, len(words) - width + 1), dtype=np.uint64)
    factors = [np.uint64(pow(_BASE, k + 1, 1 << 64)) for k in range(width)]
    for k in range(width):
        runs += words[k : k + len(runs)] * factors[k]
    runs = mix(runs)
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        if b - a >= width:
            found = np.sort(runs[a : b - width + 1])
            yield found[np.concatenate([[True], found[1:] != found[:-1]])]
        elif b > a:
            run = words[a:b] * np.array(factors[: b - a], dtype=np.uint64)
            yield mix(run.sum(keepdims=True) ^ np.uint64(b - a))
        else:
            yield np.zeros(0, dtype=np.uint64)
