"""Signature trees: which sets of a group can overlap enough.

A set is represented by a bitmap of its hashed members. A tree node holds the
OR of the bitmaps below it and the range of their sizes. Two trees are walked
together; a pair of nodes is left out, with all pairs below it, when even the
largest possible overlap is too small. No pair that overlaps enough is lost.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

FANOUT = 8
# 64-bit words of bitmaps that are compared at once.
WORDS_AT_ONCE = 1 << 21


def bitmap_width(size: int) -> int:
    """Bits for a set of ``size``: a power of two, at least twice the size."""
    return max(64, 1 << (2 * size - 1).bit_length())


def bitmap(hashes: np.ndarray) -> bytes:
    bits = np.zeros(bitmap_width(len(hashes)), dtype=np.uint8)
    bits[(hashes & np.uint64(len(bits) - 1)).astype(np.int64)] = 1
    return np.packbits(bits, bitorder="little").tobytes()


@dataclass
class Level:
    bits: np.ndarray
    least: np.ndarray
    most: np.ndarray
    extra: np.ndarray  # members that share a bit with others of their set, at most


def grow(bits: np.ndarray, sizes: np.ndarray) -> list[Level]:
    """Levels of a tree over sets in the given order, the sets themselves first, up to one that fits a node."""
    levels = [Level(bits, sizes, sizes, sizes - np.bitwise_count(bits).sum(axis=1, dtype=np.int64))]
    while len(levels[-1].least) > FANOUT:
        below, starts = levels[-1], np.arange(0, len(levels[-1].least), FANOUT)
        levels.append(Level(np.bitwise_or.reduceat(below.bits, starts), np.minimum.reduceat(below.least, starts), np.maximum.reduceat(below.most, starts), np.maximum.reduceat(below.extra, starts)))
    return levels


def _possible(a: Level, b: Level, i: np.ndarray, j: np.ndarray, percent: int) -> np.ndarray:
    """Whether a set below node ``i`` and one below ``j`` can have ``percent`` of their union in common."""
    fits = (100 * a.most[i] >= percent * b.least[j]) & (100 * b.most[j] >= percent * a.least[i])
    needed = percent * (a.least[i] + b.least[j])  # overlap * (100 + percent) is at least this
    at, step = np.flatnonzero(fits), max(1, WORDS_AT_ONCE // a.bits.shape[1])
    for k in (at[n : n + step] for n in range(0, len(at), step)):
        common = np.bitwise_count(a.bits[i[k]] & b.bits[j[k]]).sum(axis=1, dtype=np.int64)
        fits[k] = (common + np.minimum(a.extra[i[k]], b.extra[j[k]])) * (100 + percent) >= needed[k]
    return fits


def walk(a: list[Level], b: list[Level], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets, one from each tree, that can overlap enough; for a tree with itself each pair once."""
    same = a is b
    i, j = (x.reshape(-1) for x in np.indices((len(a[-1].least), len(b[-1].least))))
    if same:
        i, j = i[i <= j], j[i <= j]
    if same and len(a) == 1:
        i, j = i[i < j], j[i < j]
    for depth in range(max(len(a), len(b)) - 1, -1, -1):
        level_a, level_b = a[min(depth, len(a) - 1)], b[min(depth, len(b) - 1)]
        keep = _possible(level_a, level_b, i, j, percent)
        i, j = i[keep], j[keep]
        if depth:
            step = np.arange(FANOUT)
            below_a = i[:, None] * FANOUT + step if depth < len(a) else i[:, None]
            below_b = j[:, None] * FANOUT + step if depth < len(b) else j[:, None]
            i, j = (x.reshape(-1) for x in np.broadcast_arrays(below_a[:, :, None], below_b[:, None, :]))
            inside = (i < len(a[min(depth - 1, len(a) - 1)].least)) & (j < len(b[min(depth - 1, len(b) - 1)].least))
            if same:
                inside &= i <= j
            i, j = i[inside], j[inside]
    return (i[i < j], j[i < j]) if same else (i, j)


def candidate_pairs(bitmaps: list[bytes], sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of sets that can have ``percent`` of their union in common."""
    widths: dict[int, list[int]] = {}
    for k, b in enumerate(bitmaps):
        widths.setdefault(len(b), []).append(k)
    pairs = [(np.zeros(0, dtype=np.int64),) * 2]
    rows = {w: np.array(at) for w, at in widths.items() if len(at) > 1 or 2 * w in widths or w // 2 in widths}
    bits = {w: np.frombuffer(b"".join(bitmaps[k] for k in at), dtype=np.uint64).reshape(len(at), -1) for w, at in rows.items()}
    for w, at in rows.items():
        tree = grow(bits[w], sizes[at])
        i, j = walk(tree, tree, percent)
        pairs.append((at[i], at[j]))
        if 2 * w in rows:  # sets that can be similar differ by one width at most; the wider bitmap is folded
            wide = rows[2 * w]
            folded = bits[2 * w][:, : w // 8] | bits[2 * w][:, w // 8 :]
            i, j = walk(tree, grow(folded, sizes[wide]), percent)
            pairs.append((at[i], wide[j]))
    return np.concatenate([i for i, _ in pairs]), np.concatenate([j for _, j in pairs])
