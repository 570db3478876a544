"""Helpers of the tests in this folder."""

from __future__ import annotations

import os
import re

import pytest

SPACES = " \t\n\x0b\f\r"
ENGLISH = "the house on the hill was sold to a man from the next town who said that he would paint it in the spring".split()
GERMAN = "das haus auf dem berg wurde an einen mann aus der stadt verkauft der es im frühling streichen will".split()


def words_of(text: str | None) -> list[str]:
    return re.findall("[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


# Rows made up for the tests: null and empty texts, repeats, ties, accents and a very long text.
ODD_TEXTS = [None, "", " \t\n", "ÉCOLE École école", "\n\n\n", "one", "One line that repeats here\nshort\nÉtage repeated line", "one line THAT repeats here  \nétage repeated line\nshort",
             "\tOne line that repeats here\nOne line that repeats here\n", "a b c d e f g", "a b c d e f g", "x y z\x1cq", "12345 !!", " ".join(["long"] * 50_000), "Étage repeated line\nshort"]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Odd texts with null sources and languages, a repeated row, and columns whose names operators might use themselves."""
    rows = [(k, t, None if k % 5 == 0 else "en", None if k % 4 == 0 else f"s{k % 3}", k, "kept") for k, t in enumerate(ODD_TEXTS)]
    rows += [rows[6], (None, "One line that repeats here", None, "s1", None, "kept")]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, size long, line string")


@pytest.fixture(scope="session")
def docs_of(spark, sf):
    return spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text", "lang", "source").toPandas()


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
