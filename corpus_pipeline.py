"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes ``(spark, docs, root)``, works on
every row of ``docs`` that the step before it kept, and returns the documents
that it keeps, with their columns; the last returns packed pieces. ``root`` is
the folder of the source tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.core.session import prepare
from quarry.llm import language, lines, mixture, packing, shingles
from quarry.llm.queries import source_weights
from quarry.llm.storage import stored
from quarry.sources.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Drop documents without a text in some language; set ``lang`` of the others to the language found.

    Where no document names its language, there is nothing to learn from and all are kept.
    """
    prepare(spark)
    model = language.fit_language_model(docs, F.lit(True))
    if not model.languages:
        return docs
    found = language.with_language(docs.select(F.struct("*").alias("row"), "text"), model)
    return found.where(F.col("found.lang") != language.UNKNOWN).select(F.col("row").withField("lang", F.col("found.lang")).alias("row")).select("row.*")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take out the lines that an earlier document holds, and the documents of which only white space is left."""
    prepare(spark)
    kept = lines.drop_repeated_lines(docs).where(F.char_length(F.btrim("kept_text", F.lit(lines.SPACES))) > 0)
    row = F.col("row").withField("text", F.col("kept_text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.char_length("kept_text").cast(docs.schema["n_chars"].dataType))
    return kept.select(row.alias("row")).select("row.*")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep of each group of similar documents the one with the smallest ``doc_id``."""
    prepare(spark)
    groups = shingles.similar_documents(docs)
    others = groups.where("doc_id != component_id").select(F.col("doc_id").alias("other_id")).distinct()
    return docs.join(others, docs["doc_id"] == others["other_id"], "left_anti")


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Take each source as often as its weight asks; a document comes up to twice. Shards are written in shuffled order."""
    prepare(spark)
    return mixture.write_order(mixture.mix_sources(docs, source_weights))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Token ids of all pieces with their places in sequences of 4,096 tokens."""
    prepare(spark)
    pieces = stored(packing.token_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")), "pieces")
    return packing.pack(pieces)


STAGES = [
    ("language", keep_known_languages),
    ("repeated lines", drop_repeated_lines),
    ("similar documents", keep_one_of_similar),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the table of documents; each result is stored before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, root)
