"""Removal of lines that repeat across documents.

The hashes of all lines are range-partitioned and sorted by document and
position, so that the first occurrence of a line streams past before its
repeats. What comes back for a document is a run-length encoded bitmap of the
lines that it keeps; texts are never grouped by line.

Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z lower-cased and all other characters left alone."""
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def repeated_lines(docs: DataFrame, min_chars: int = 10, slices: int = 64) -> DataFrame:
    """Positions of the lines that an earlier document holds too.

    ``docs`` has ``doc_id`` and ``text``. A line is compared without its outer
    white space and with A-Z lower-cased, and counts from ``min_chars``
    characters. Documents are ordered by ``doc_id``, nulls last. Returns
    ``doc_id, text_key, dropped``: the sorted positions from 0, for documents
    that lose lines; ``text_key`` tells apart rows that share a ``doc_id``.

    A line held by a large share of all documents is first reduced within
    ``slices`` groups of documents, so that no task meets all its occurrences.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    lines = docs.select("doc_id", F.xxhash64(text).alias("text_key"), F.posexplode(F.split(ascii_lower(text), "\n")).alias("position", "line"))
    key = F.btrim("line", F.lit(SPACES))
    hashed = lines.where(F.char_length(key) >= min_chars).select(
        "doc_id", "text_key", "position", F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("slice"))

    def with_first(rows: DataFrame, *keys: str) -> DataFrame:
        order = Window.partitionBy(*keys).orderBy(F.col("doc_id").asc_nulls_last(), "position").rowsBetween(Window.unboundedPreceding, 0)
        return rows.withColumn("is_first", F.first("doc_id").over(order).eqNullSafe(F.col("doc_id")))

    in_slice = with_first(hashed, "hash", "check", "slice")
    firsts = in_slice.where("is_first").drop("is_first", "slice").repartitionByRange("hash", "check")
    repeats = in_slice.where("not is_first").drop("slice").unionByName(with_first(firsts, "hash", "check").where("not is_first"))
    return repeats.groupBy("doc_id", "text_key").agg(F.sort_array(F.collect_set("position")).alias("dropped"))


def drop_repeated_lines(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Every row of ``docs`` with ``text`` reduced to the lines first seen in it.

    Lines of at least ``min_chars`` characters that also occur in a document
    with a smaller ``doc_id`` go; shorter lines and repeats within a document
    stay. Returns all columns of ``docs`` in a struct ``row`` whose ``text`` is
    the original, next to ``n_lines``, ``n_dropped``, ``keep`` (the bitmap of
    kept lines as stretches of ``start`` and ``length``; null if all stay) and
    ``kept_text``. A null text counts as one empty line.
    """
    marks = repeated_lines(docs.select("doc_id", "text"), min_chars)
    rows = docs.select(F.struct("*").alias("row")).select("row", F.coalesce("row.text", F.lit("")).alias("body"))
    rows = rows.withColumns({"row_id": F.col("row.doc_id"), "row_key": F.xxhash64("body")})
    joined = rows.join(marks, F.col("row_id").eqNullSafe(F.col("doc_id")) & (F.col("row_key") == F.col("text_key")), "left")
    split = joined.select("row", "body", "dropped", F.split("body", "\n").alias("lines"))
    before = F.concat(F.array(F.lit(-1)), F.col("dropped"))
    after = F.concat(F.col("dropped"), F.array(F.size("lines")))
    stretches = F.filter(F.zip_with(before, after, lambda a, b: F.struct((a + 1).alias("start"), (b - a - 1).alias("length"))), lambda s: s["length"] > 0)
    kept = F.array_join(F.transform("keep", lambda s: F.array_join(F.slice("lines", s["start"] + 1, s["length"]), "\n")), "\n")
    return (split.withColumn("keep", F.when(F.col("dropped").isNotNull(), stretches))
            .select("row", F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.array_size("dropped"), F.lit(0)).cast("long").alias("n_dropped"), "keep",
                    F.when(F.col("keep").isNull(), F.col("body")).otherwise(kept).alias("kept_text")))
