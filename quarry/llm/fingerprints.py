"""Document fingerprints from spots: the content words that follow a common word.

Every common word of a text anchors a chain of the next two content words; the
set of chains is the text's fingerprint. Menus and link lists hold few common
words, so prose makes up most of it. Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .lines import ascii_lower

# Common function words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from in is it of on or that the this to was with "
    "auf das dem den der des die ein eine ist mit nicht sich und von zu "
    "au avec dans de des du elle est et il la le les pas pour que qui sur un une "
    "con del el en es los las no para por se su una y").split()


def with_spots(rows: DataFrame, text: str, out: str, anchors: list[str] = ANCHORS, reach: int = 8) -> DataFrame:
    """Add the sorted distinct hashes of the chains of ``text`` as ``out``.

    A word that has no anchor among the ``reach - 1`` words before it and is
    none itself serves as one, so lists and texts in other languages have
    chains too. A text without words has none.
    """
    words, places, content = f"{out}_words", f"{out}_places", f"{out}_content"
    rows = rows.withColumn(words, F.filter(F.split(ascii_lower(F.col(text)), "[^\\p{L}\\p{N}]+"), lambda w: w != ""))
    common = F.filter(F.transform(words, lambda w, i: F.when(w.isin(*anchors), i)), lambda i: i.isNotNull())
    rows = rows.withColumn(places, F.concat(F.array(F.lit(-reach)), common))
    rows = rows.withColumn(content, F.filter(words, lambda w: ~w.isin(*anchors)))

    def spots(place: Column, k: Column) -> Column:
        """Places of the k-th anchor (none for k = 0) and its substitutes up to the next one, each with the number of content words up to it."""
        until = F.coalesce(F.get(places, k + 1), F.size(words)) - 1
        others = F.when(place + reach <= until, F.transform(F.sequence(place + reach, until), lambda q: F.struct(q.alias("place"), (q - k + 1).alias("after"))))
        own = F.when(k > 0, F.array(F.struct(place.alias("place"), (place - k + 1).alias("after"))))
        return F.concat(F.coalesce(own, F.array()), F.coalesce(others, F.array()))

    chains = F.transform(F.flatten(F.transform(places, spots)), lambda s: F.hash(F.get(words, s["place"]), F.get(content, s["after"]), F.get(content, s["after"] + 1)))
    return rows.withColumn(out, F.array_sort(F.array_distinct(chains))).drop(words, places, content)


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two sets of chains; two empty sets get 1."""
    common = F.size(F.array_intersect(a, b))
    either = F.size(a) + F.size(b) - common
    return F.when(either == 0, 1.0).otherwise(common / either)


def fingerprint(spots: Column) -> Column:
    """The fingerprint as text: the binary order of magnitude of the set's size, then its hashes.

    Sets more than one order apart have a likeness of at most one half, so
    fingerprints can be grouped by this prefix before they are compared.
    """
    return F.concat_ws(":", F.floor(F.log2(F.size(spots) + 1)).cast("string"), F.array_join(spots.cast("array<string>"), " "))


def with_next(rows: DataFrame, key: str, values: list[str], rows_per_range: int = 5000, most_ranges: int = 100_000) -> DataFrame:
    """Add a struct ``next`` of the ``values`` of the row that follows by ``key``; the first row follows the last.

    Nulls come last, rows with equal keys follow each other by ``values``. The
    keys are cut into ranges, and the first row of each range is copied to the
    end of the range before, so rows move once and no task holds more than a
    range. Only the first keys of the ranges, at most ``most_ranges``, are
    broadcast.
    """
    n, low, high = rows.agg(F.count("*"), F.min(key), F.max(key)).first()
    n_ranges = max(1, min(n // rows_per_range, most_ranges))
    cuts = sorted({low, *rows.approxQuantile(key, [k / 64 for k in range(1, 64)], 0.002), high}) if n_ranges > 1 else []
    if len(cuts) > 1:
        # 64 ranges with about as many rows each, cut evenly into smaller ones.
        starts = F.array(*[F.lit(int(c)) for c in cuts])
        step = F.greatest(F.size(F.filter(starts, lambda c: c <= F.col(key))), F.lit(1))
        start, end = F.get(starts, step - 1), F.coalesce(F.get(starts, step), F.lit(int(high) + 1))
        fine = -(-n_ranges // 64)
        place = F.coalesce(step * fine + F.floor((F.col(key) - start) * fine / (end - start)), F.lit((len(cuts) + 1) * fine)).cast("long")
    else:
        place = F.lit(0).cast("long")
    placed = rows.withColumn("range", place)
    firsts = placed.select("range", key).groupBy("range").agg(F.min(key).alias("first_key"))
    in_order = Window.orderBy("range")
    before = F.coalesce(F.lag("range").over(in_order), F.last("range").over(in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    firsts = firsts.select("first_key", before.alias("before"))
    copied = (placed.join(F.broadcast(firsts), F.col(key).eqNullSafe(F.col("first_key")), "left")
              .select(*rows.columns, F.explode(F.array(F.struct(F.col("range"), F.lit(False).alias("copy")), F.struct(F.col("before").alias("range"), F.lit(True).alias("copy")))).alias("at"))
              .where("at.range is not null").select(*rows.columns, "at.range", "at.copy"))
    order = Window.partitionBy("range").orderBy("copy", F.col(key).asc_nulls_last(), *values)
    return copied.withColumn("next", F.lead(F.struct(*values)).over(order)).where("not copy").drop("range", "copy")


def compare_with_edited(docs: DataFrame) -> DataFrame:
    """Fingerprint every document, and a copy whose last quarter is the start of the next document.

    ``docs`` has ``doc_id`` and ``text``; a null text is empty. Returns
    ``doc_id, n_chars, edited, spots, edited_spots, near_edited, near_next``:
    the likeness of the document to its edited copy and to the next document.
    """
    rows = with_spots(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")), "text", "spots")
    rows = with_next(rows, "doc_id", ["text", "spots"]).withColumn("n_chars", F.char_length("text").cast("long"))
    moved = F.floor(F.col("n_chars") / 4).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - moved), F.substring("next.text", F.lit(1), moved))
    rows = rows.select("doc_id", "n_chars", edited.alias("edited"), "spots", F.col("next.spots").alias("next_spots"))
    return with_spots(rows, "edited", "edited_spots").select(
        "doc_id", "n_chars", "edited", "spots", "edited_spots",
        likeness(F.col("spots"), F.col("edited_spots")).alias("near_edited"), likeness(F.col("spots"), F.col("next_spots")).alias("near_next"))
