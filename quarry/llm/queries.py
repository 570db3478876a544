"""Jobs over whole tables of documents, web pages and vectors.

Each function takes ``(spark, root)``, where ``root`` holds ``<table>.parquet``,
applies one operator of this package with production settings to every row and
returns one row for each document, page, vector or piece.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import alignment, fingerprints, language, lines, maintext, mixture, packing, quality, secretscan, sharding, shingles, vectors
from .storage import stored


def fold(key: str, folds: int) -> Column:
    """Fold of a row: the CRC-32 of its key as text, modulo ``folds``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document; one fold in three is held out from learning."""
    docs, labels = read_table(spark, root, "documents", ["doc_id", "text"]), read_table(spark, root, "labels", ["doc_id", "quality"])
    held_out = fold("doc_id", 3) == 1
    model = quality.fit_quality_model(docs, labels, ~held_out)
    return quality.with_quality(docs, model).select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_language(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document; one fold in four is held out from learning."""
    docs = read_table(spark, root, "documents", ["doc_id", "text", "lang"])
    held_out = fold("doc_id", 4) == 2
    model = language.fit_language_model(docs, ~held_out)
    return language.with_language(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def unrepeated_lines(spark: SparkSession, root: str) -> DataFrame:
    """What is left of every document without the lines that an earlier document holds."""
    kept = lines.drop_repeated_lines(read_table(spark, root, "documents", ["doc_id", "text"]))
    return kept.select("row.doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))


def source_weights(sources: list[str | None]) -> list[float]:
    """Weights 3, 1, 2 in turn."""
    return [(3.0, 1.0, 2.0)[k % 3] for k in range(len(sources))]


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of one and a half times the corpus takes."""
    mixed = mixture.mix_sources(read_table(spark, root, "documents", ["doc_id", "text", "source"]), source_weights)
    return mixed.select("row.doc_id", "size", "source_size", "target", "taken", "shards")


def packed_documents(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Place of every piece of every document in sequences of 4,096 tokens. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = packing.token_pieces(read_table(spark, root, "documents", ["doc_id", "text"]), path)
    digests = stored(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(digests)


def similar_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate groups among all embedding vectors."""
    found = vectors.similar_vectors(read_table(spark, root, "embeddings", ["vec_id", "embedding"]))
    return found.select("vec_id", "n_links", "component_id", (F.col("vec_id") == F.col("component_id")).alias("kept"))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprint of every document, and how alike it stays to an edited copy and to the next document."""
    found = fingerprints.compare_with_edited(read_table(spark, root, "documents", ["doc_id", "text"]))
    return found.select(
        "doc_id", "n_chars", F.sha2(F.col("edited").cast("binary"), 256).alias("edited_sha256"), fingerprints.fingerprint(F.col("spots")).alias("fingerprint"),
        fingerprints.fingerprint(F.col("edited_spots")).alias("edited_fingerprint"), "near_edited", "near_next")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every document: counts by kind, a digest of the known ones, and all spans."""
    found = stored(secretscan.candidates(read_table(spark, root, "documents", ["doc_id", "text"])), "secret-candidates")
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    known = F.filter("secrets", lambda s: s["kind"] != "random")
    kinds = F.transform("secrets", lambda s: s["kind"])
    counts = [(F.size("secrets") - F.size(F.array_remove(kinds, k))).cast("long").alias(f"n_{k}") for k in secretscan.KINDS]
    return secretscan.find_secrets(found).select("doc_id", *counts[:3], F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"), counts[3])


def page_text(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    pages = read_table(spark, root, "pages", ["page_id", "url", "html"])
    found = maintext.with_main_text(pages, maintext.fit_page_model(pages))
    return found.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Groups of documents that share at least three quarters of their five-word shingles, directly or through others."""
    return shingles.similar_documents(read_table(spark, root, "documents", ["doc_id", "text"]))


def document_shards(spark: SparkSession, root: str, shards: int = 24) -> DataFrame:
    """Shard of every document and its place there, and the shard it would have if there were one more."""
    docs = read_table(spark, root, "documents", ["doc_id", "text"])
    raw = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    dealt = docs.select("doc_id", (F.octet_length(raw) + 8).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"), sharding.shard_of(F.col("doc_id"), [1.0] * shards).alias("shard"))
    return sharding.with_slots(dealt, "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", sharding.shard_of(F.col("doc_id"), [1.0] * (shards + 1)).alias("grown_shard"))


def aligned_tokenizers(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece vocabulary match in every document. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    load = lambda: (alignment.byte_tokenizer(os.path.join(folder, "byte_bpe_50k.tiktoken")), alignment.piece_tokenizer(os.path.join(folder, "piece_bpe_32k.model")))
    found = alignment.aligned_tokens(read_table(spark, root, "documents", ["doc_id", "text"]), load)
    digest = F.when(F.col("n_a") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    aligned = stored(found.select("doc_id", "n_a", "n_b", F.size("links").cast("long").alias("n_groups"), F.size("links").cast("long").alias("n_links"), "links", digest.alias("groups_sha256")), "aligned-tokens")
    scored = alignment.with_link_scores(aligned, alignment.link_counts(aligned))
    return scored.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
