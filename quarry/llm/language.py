"""Language identification with string kernels.

Two texts are as alike as the sets of character n-grams of length 1 to 4 they
hold (a blended-spectrum presence kernel, normalised like a cosine). Ridge
regression of one language against the rest is fitted in the span of a few
landmark texts (Nyström's method). As the kernel is an inner product of hashed
n-gram sets, the landmarks fold into one matrix, and a batch of texts is scored
by one matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

N_FEATURES = 1 << 14
UNKNOWN = "und"


def has_letter(text: str | None) -> bool:
    return isinstance(text, str) and any(map(str.isalpha, text))


def ngram_sets(texts: list[str | None]) -> np.ndarray:
    """A row of 0 and 1 for each text: which hashed n-grams it holds. Works on lower-cased UTF-8 bytes."""
    out = np.zeros((len(texts), N_FEATURES), dtype=np.uint8)
    for row, text in zip(out, texts):
        raw = np.frombuffer((text or "").lower().encode("utf-8", "replace"), dtype=np.uint8)
        gram = np.zeros(len(raw), dtype=np.uint32)
        for n in range(min(4, len(raw))):
            gram = (gram[: len(raw) - n] << np.uint32(8)) | raw[n:]
            row[(gram * np.uint32(2654435761) + np.uint32(n * 40503)) * np.uint32(2246822519) >> np.uint32(18)] = 1
    return out


@dataclass
class LanguageModel:
    """Languages and the matrix that scores a normalised n-gram set."""

    languages: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, sets: np.ndarray, languages: list[str], n_landmarks: int = 300, ridge: float = 1e-3) -> LanguageModel:
        """``sets`` are rows of :func:`ngram_sets` as packed bits; the first rows of each language serve as landmarks."""
        names = sorted(set(languages))
        codes = np.array([names.index(x) for x in languages], dtype=np.int64)
        turn = np.zeros(len(codes), dtype=np.int64)
        for k in range(len(names)):
            turn[codes == k] = np.arange((codes == k).sum())
        marks = _unit(sets[np.argsort(turn, kind="stable")[:n_landmarks]])
        kernel = np.concatenate([_unit(sets[i : i + 500]) @ marks.T for i in range(0, len(sets), 500)]).astype(np.float64)
        target = np.where(codes[:, None] == np.arange(len(names)), 1.0, -1.0)
        among = (marks @ marks.T).astype(np.float64)
        left = kernel.T @ kernel + ridge * len(sets) * among + 1e-6 * np.eye(len(marks))
        return cls(names, (marks.T @ np.linalg.solve(left, kernel.T @ target)).astype(np.float32))

    def predict(self, texts: list[str | None]) -> tuple[list[str], np.ndarray]:
        """The language of each text and its softmax score; texts without a letter are unknown, with score 0."""
        if not self.languages:
            return [UNKNOWN] * len(texts), np.zeros(len(texts))
        sets = ngram_sets(texts).astype(np.float32)
        margins = (sets @ self.weights) / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))
        odds = np.exp(4.0 * (margins - margins.max(axis=1, keepdims=True)).astype(np.float64))
        known = np.array([has_letter(t) for t in texts], dtype=bool)
        best = margins.argmax(axis=1)
        return [self.languages[k] if ok else UNKNOWN for k, ok in zip(best, known)], np.where(known, 1.0 / odds.sum(axis=1), 0.0)


def _unit(packed: np.ndarray) -> np.ndarray:
    sets = np.unpackbits(packed, axis=1).astype(np.float32)
    return sets / np.sqrt(np.maximum(sets.sum(axis=1, keepdims=True), 1))


def bounded_sample(rows: DataFrame, key: str, most: int) -> DataFrame:
    """About ``most`` rows chosen by a hash of ``key``; all of them if there are fewer."""
    total = rows.count()
    share = min(1.0, most / max(total, 1))
    return rows.where(F.pmod(F.xxhash64(F.lit(29), key), F.lit(1 << 30)) < int(share * (1 << 30))) if share < 1 else rows


def fit_language_model(docs: DataFrame, learn_from: Column, max_rows: int = 4000) -> LanguageModel:
    """Fit on the texts and ``lang`` of at most about ``max_rows`` rows for which ``learn_from`` holds.

    Rows without a text or ``lang`` are left out. If none is left, the model
    knows no language and finds every text unknown.
    """
    usable = docs.where(learn_from & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")

    def features(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[batch["text"].map(has_letter).astype(bool)]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "lang": batch["lang"], "grams": [np.packbits(x).tobytes() for x in ngram_sets(batch["text"].tolist())]})

    rows = bounded_sample(usable, "doc_id", max_rows).mapInPandas(features, "doc_id long, lang string, grams binary").collect()
    if not rows:
        return LanguageModel([], np.zeros((N_FEATURES, 0), dtype=np.float32))
    rows.sort(key=lambda r: (r["doc_id"] is None, r["doc_id"] or 0, r["grams"]))
    return LanguageModel.fit(np.stack([np.frombuffer(r["grams"], dtype=np.uint8) for r in rows]), [r["lang"] for r in rows])


def with_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with a struct ``found`` of ``lang`` and ``score``; the language of a text without letters is ``und``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double")
    def identify(texts: pd.Series) -> pd.DataFrame:
        parts = [shared.value.predict(texts.iloc[i : i + 256].tolist()) for i in range(0, len(texts), 256)]
        return pd.DataFrame({"lang": [x for names, _ in parts for x in names], "score": np.concatenate([s for _, s in parts] or [[]])})

    # Spark moves filters on deterministic columns below them, and would identify every text twice.
    return docs.withColumn("found", identify.asNondeterministic()("text"))
