"""Secrets in texts: known patterns, and tokens that look random.

Tokens of letters, digits and the signs of base64 are tested against the
hypothesis that their characters were drawn at random from the alphabet of the
encoding they seem to be in: a chi-squared test for uniformity, a runs test and
a test for serial correlation. For true random strings the combined p-value is
uniform, for words it is close to 0. So the upper half of the p-values of all
tokens of one encoding and length shows how many are random, and from that the
lowest threshold follows at which few reported tokens are not.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")
# An equals sign is padding at the end of a token; elsewhere it separates a name from its value.
TOKEN = re.compile(r"[A-Za-z0-9+/_-]+(?:=+(?![A-Za-z0-9+/_=-]))?")
LEAST_LENGTH = 16
# Names and paths may stand before a secret, joined by signs that only one of the two base64 alphabets has.
PARTS = (re.compile(r"[A-Za-z0-9+/=]+"), re.compile(r"[A-Za-z0-9_=-]+"), re.compile(r"[A-Za-z0-9=]+"))

# Encodings by name, from the narrowest alphabet to the widest.
ENCODINGS = (
    ("hex", "0123456789abcdef"), ("HEX", "0123456789ABCDEF"), ("base32", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"), ("base36", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("BASE36", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"), ("base62", "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"),
    ("base64", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"), ("base64url", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_"))
_CODES = [(name, len(letters), frozenset(letters), {c: k for k, c in enumerate(letters)}) for name, letters in ENCODINGS]
BINS = 50
# Weight, in tokens, of what other lengths of an encoding say about a group; it fades as the group grows.
PRIOR = 20


def known_spans(text: str) -> list[tuple[int, int, int]]:
    """Spans of the known patterns as (start, kind, end), in order; positions are code points."""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    return sorted(found)


def _tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def randomness(token: str) -> tuple[str, float] | None:
    """The encoding of a token and the p-value of its randomness; None if no encoding has all its characters."""
    body = token.rstrip("=")
    letters = set(body)
    coding = next(((name, size, code) for name, size, known, code in _CODES if letters <= known), None)
    n = len(body)
    if coding is None or n < 8:
        return None
    name, size, code = coding
    values = np.fromiter((code[c] for c in body), dtype=np.int64, count=n)
    # Chi-squared uniformity over the alphabet, by the cube-root approximation with the exact mean and variance for short strings.
    counts = np.bincount(values, minlength=size)
    chi, mean = float(size / n * (counts**2).sum() - n), size - 1
    freedom = mean * n / (n - 1)
    cube = (chi * freedom / mean / freedom) ** (1 / 3)
    uniform = 0.5 * math.erfc((cube - (1 - 2 / (9 * freedom))) / math.sqrt(2 / (9 * freedom)) / math.sqrt(2))
    # Uniformity over classes of characters: random strings mix digits and letters.
    kinds = [sum(map(str.isdigit, x)) for x in (body, code)]
    share = kinds[1] / size
    mixed = _tail((kinds[0] - n * share) / math.sqrt(n * share * (1 - share))) if 0 < share < 1 else 1.0
    # Runs above and below the middle of the alphabet, and correlation of neighbours.
    high = values >= size // 2
    runs = _tail((1 + int((high[1:] != high[:-1]).sum()) - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    centred = (values - (size - 1) / 2) / math.sqrt((size**2 - 1) / 12)
    serial = _tail(float((centred[1:] * centred[:-1]).sum()) / math.sqrt(n - 1))
    return name, min(1.0, 4 * min(uniform, mixed, runs, serial))


def random_parts(text: str) -> list[tuple[int, int, str, float]]:
    """Tested tokens of a text as (start, end, encoding, p-value), in order.

    A token that fits no encoding or is clearly not random is also tested in
    parts between separators; of parts that overlap, the longest one that may
    be random counts.
    """
    out = []
    for m in TOKEN.finditer(text):
        if m.end() - m.start() < LEAST_LENGTH:
            continue
        whole = randomness(m[0])
        if whole and whole[1] >= 1 / BINS:
            out.append((m.start(), m.end(), *whole))
            continue
        spans = {(part.start(), part.end()) for parts in PARTS for part in parts.finditer(text, m.start(), m.end()) if LEAST_LENGTH <= part.end() - part.start() < len(m[0])}
        tested = [(a, b, *result) for a, b in spans if (result := randomness(text[a:b])) and result[1] >= 1 / BINS]
        taken: list[tuple[int, int, str, float]] = []
        for part in sorted(tested, key=lambda t: (t[0] - t[1], t[0])):
            if all(part[1] <= a or b <= part[0] for a, b, *_ in taken):
                taken.append(part)
        out += sorted(taken) or ([(m.start(), m.end(), *whole)] if whole else [])
    return out


def length_class(n: int) -> int:
    """Lengths by half powers of two: longer tokens are easier to tell from words."""
    return int(2 * math.log2(n))


def candidates(docs: DataFrame) -> DataFrame:
    """Known spans and tested tokens of every document, one row each; a null text is empty.

    Returns ``doc_id, known`` (start, kind, end) and ``tested`` (start, end,
    encoding with length class, p-value), without tokens that a known span covers.
    """
    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            known, tested = [], []
            for text in batch["text"]:
                text = text if isinstance(text, str) else ""
                spans, found = known_spans(text), []
                for start, end, coding, p in random_parts(text):
                    if not any(a < end and start < b for a, _, b in spans):
                        found.append({"start": start, "end": end, "group": f"{coding}:{length_class(end - start)}", "p": p})
                known.append([{"start": a, "kind": k, "end": b} for a, k, b in spans])
                tested.append(found)
            yield pd.DataFrame({"id": batch["id"], "known": known, "tested": tested})

    # Ids pass through Python as text: pandas would round large ones next to a null.
    found = docs.select(F.col("doc_id").cast("string").alias("id"), "text").mapInPandas(
        scan, "id string, known array<struct<start: int, kind: int, end: int>>, tested array<struct<start: int, end: int, `group`: string, p: double>>")
    return found.select(F.col("id").cast("long").alias("doc_id"), "known", "tested")


def thresholds(histogram: dict[str, np.ndarray], false_share: float = 0.05) -> dict[str, float]:
    """For each group the lowest p-value to report, so that at most about ``false_share`` of the reports are not random.

    ``histogram`` counts p-values in equal bins of [0, 1]. Groups in which no threshold does get 2.
    Groups lean on those of the same encoding, the more the nearer their lengths are. The number of
    random tokens is known to about the root of the number reported, which is allowed for.
    """
    out = {}
    places = {group: group.partition(":")[::2] for group in histogram}
    for group, own in histogram.items():
        coding, length = places[group]
        near = sum(0.5 ** abs(int(other or 0) - int(length or 0)) * histogram[g] for g, (name, other) in places.items() if name == coding)
        counts = own + PRIOR * near / near.sum()
        half = len(counts) // 2
        random_in_bin = counts[half:].sum() / (len(counts) - half)
        reported = counts[::-1].cumsum()[::-1]
        expected = random_in_bin * np.arange(len(counts), 0, -1)
        good = np.flatnonzero((reported > 0) & (reported - expected <= false_share * reported + np.sqrt(reported)))
        good = good[good > 0]  # the first bin holds the words
        out[group] = good[0] / len(counts) if len(good) else 2.0
    return out


def find_secrets(found: DataFrame) -> DataFrame:
    """All secrets of each row of :func:`candidates`, which is read twice, so callers store it first.

    Returns ``doc_id`` and ``secrets``: ``kind, start, end`` by start, then in
    the order of ``KINDS``. The histograms, of a bounded number of encodings
    and lengths, are all that reaches the driver.
    """
    bins = F.least(F.floor(F.col("t.p") * BINS), F.lit(BINS - 1)).cast("int")
    histogram: dict[str, np.ndarray] = {}
    for r in found.select(F.explode("tested").alias("t")).groupBy(F.col("t.group").alias("group"), bins.alias("bin")).count().collect():
        histogram.setdefault(r["group"], np.zeros(BINS, dtype=np.int64))[r["bin"]] = r["count"]
    limits = F.create_map(*[F.lit(x) for item in {"": 2.0, **thresholds(histogram)}.items() for x in item])
    kind = F.array(*[F.lit(k) for k in KINDS])
    random = F.transform(F.filter("tested", lambda t: t["p"] >= F.element_at(limits, t["group"])), lambda t: F.struct(t["start"].alias("start"), F.lit(3).alias("kind"), t["end"].alias("end")))
    spans = F.array_sort(F.concat("known", random))
    return found.select("doc_id", F.transform(spans, lambda s: F.struct(F.get(kind, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end"))).alias("secrets"))
