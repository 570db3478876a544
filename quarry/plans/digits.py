"""Scanned-digit jobs: validation and split, sampling helpers, augmentation and pairs.

``ingest`` is the shared first step: one row per image id, a status, and
the ordered train/test split (the first 6/7 of valid images by id train).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..core.keyed import hashed_int, uniform
from ..core.position import position_within
from ..core.session import job_path
from ..operators.split import shuffled_batches, stratified_folds
from ..sources.tables import read_table

SIDE = 28
N_PIXELS = SIDE * SIDE
SEED = 42


def ingest(spark: SparkSession, root: str) -> DataFrame:
    """Distinct images with ``status`` and ``split``; pixels kept for the jobs that need them."""
    d = read_table(spark, root, "digits", ["image_id", "pixels", "label", "scanned_at"]).dropDuplicates(["image_id"])
    bad_value = F.exists("pixels", lambda x: x.isNull() | (x < 0) | (x > 255))
    status = F.when(F.size("pixels") != N_PIXELS, "bad_length") \
        .when(bad_value, "bad_value") \
        .when(F.col("label").isNull() | (F.col("label") < 0) | (F.col("label") > 9), "unlabelled") \
        .otherwise("ok")
    d = d.withColumn("status", status).cache()
    ok = d.filter(F.col("status") == "ok")
    m = ok.count()
    n_train = (6 * m) // 7
    ranked = position_within(ok.select("image_id").withColumn("_id", F.col("image_id").cast("double")), [],
                             [F.col("image_id")], "_id", out="_pos", n_rows=m)
    split = ranked.select("image_id", F.when(F.col("_pos") < n_train, "train").otherwise("test").alias("split"))
    return d.join(split, "image_id", "left")


def digit_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Status and split per distinct image; bad scans quarantined, clean images written with their split."""
    d = ingest(spark, root)
    d.filter(F.col("status") != "ok").write.mode("overwrite").parquet(job_path(spark, "digit_ingest", "quarantine"))
    d.filter(F.col("status") == "ok").select("image_id", "pixels", "label", "split", "scanned_at") \
        .write.mode("overwrite").parquet(job_path(spark, "digit_ingest", "clean"))
    return d.select("image_id", "status", "split", "label")


DIGIT_INGEST_SQL = """
WITH d AS (SELECT DISTINCT ON (image_id) * FROM digits),
s AS (SELECT image_id, label,
             CASE WHEN len(pixels) <> 784 THEN 'bad_length'
                  WHEN len(list_filter(pixels, lambda x: x IS NULL OR x < 0 OR x > 255)) > 0 THEN 'bad_value'
                  WHEN label IS NULL OR label < 0 OR label > 9 THEN 'unlabelled' ELSE 'ok' END AS status FROM d),
o AS (SELECT image_id, row_number() OVER (ORDER BY image_id) - 1 AS pos, count(*) OVER () AS m FROM s WHERE status = 'ok')
SELECT s.image_id, s.status, CASE WHEN o.pos IS NULL THEN NULL WHEN o.pos < (6 * o.m) // 7 THEN 'train' ELSE 'test' END AS split,
       s.label
FROM s LEFT JOIN o USING (image_id)
"""

_INGEST_CTE = DIGIT_INGEST_SQL.strip()


def images(spark: SparkSession, root: str, split: str | None = "train") -> DataFrame:
    """Valid images (optionally of one split): image_id, pixels, label."""
    d = ingest(spark, root).filter(F.col("status") == "ok")
    if split:
        d = d.filter(F.col("split") == split)
    return d.select("image_id", "pixels", "label", "split")


def digit_baseline(spark: SparkSession, root: str) -> DataFrame:
    """Accuracy of 'never 5' and 'most frequent label' on training images."""
    t = images(spark, root)
    counts = t.groupBy("label").count().cache()
    total = counts.agg(F.sum("count")).first()[0] or 0
    top = counts.orderBy(F.col("count").desc(), F.col("label")).first()
    fives = counts.filter(F.col("label") == 5).agg(F.sum("count")).first()[0] or 0
    rows = [("never_5", 5, (total - fives) / total if total else None),
            ("most_frequent", int(top["label"]) if top else None, (top["count"] / total) if top else None)]
    return spark.createDataFrame(rows, "strategy string, predicted_label int, accuracy double")


DIGIT_BASELINE_SQL = f"""
WITH s AS ({_INGEST_CTE}), t AS (SELECT * FROM s WHERE split = 'train'),
c AS (SELECT label, count(*) AS n FROM t GROUP BY label),
top AS (SELECT label, n FROM c ORDER BY n DESC, label LIMIT 1)
SELECT 'never_5' AS strategy, 5 AS predicted_label, (SELECT count(*) FROM t WHERE label <> 5) / (SELECT count(*) FROM t) AS accuracy
UNION ALL
SELECT 'most_frequent', CAST(label AS INTEGER), n / (SELECT count(*) FROM t) FROM top
"""


def digit_first_per_class(spark: SparkSession, root: str) -> DataFrame:
    """The 500 earliest-scanned training images of each digit (smallest ids)."""
    t = images(spark, root)
    w = Window.partitionBy("label").orderBy("image_id")
    return t.withColumn("position", F.row_number().over(w)).filter(F.col("position") <= 500) \
        .select("image_id", "label", F.col("position").cast("int"))


DIGIT_FIRST_PER_CLASS_SQL = f"""
WITH s AS ({_INGEST_CTE}),
r AS (SELECT image_id, label, row_number() OVER (PARTITION BY label ORDER BY image_id) AS position
      FROM s WHERE split = 'train')
SELECT image_id, label, CAST(position AS INTEGER) AS position FROM r WHERE position <= 500
"""


def digit_folds(spark: SparkSession, root: str) -> DataFrame:
    """Three stratified folds of the training images, dealt in keyed-random order per label."""
    t = images(spark, root)
    return stratified_folds(t, "image_id", "label", 3, SEED).select("image_id", "fold")


def digit_minibatches(spark: SparkSession, root: str) -> DataFrame:
    """A fresh keyed shuffle of the training images per epoch (0–2), cut into batches of 50."""
    t = images(spark, root)
    return shuffled_batches(t, "image_id", 50, [0, 1, 2], SEED).select(
        F.col("epoch").cast("int"), "image_id", F.col("batch").cast("int"))


def shifted(pixels: str, shift: str):
    """The image moved one pixel in a direction; vacated pixels are 0."""
    src = F.col(pixels)
    if shift == "none":
        return src
    if shift == "right":
        return F.transform(src, lambda x, i: F.when(i % SIDE == 0, F.lit(0)).otherwise(F.element_at(src, i)))
    if shift == "left":
        return F.transform(src, lambda x, i: F.when(i % SIDE == SIDE - 1, F.lit(0)).otherwise(F.element_at(src, i + 2)))
    if shift == "down":
        return F.transform(src, lambda x, i: F.when(i < SIDE, F.lit(0)).otherwise(F.element_at(src, i + 1 - SIDE)))
    if shift == "up":
        return F.transform(src, lambda x, i: F.when(i >= N_PIXELS - SIDE, F.lit(0))
                           .otherwise(F.element_at(src, i + 1 + SIDE)))
    raise ValueError(shift)


def digit_shift_augment(spark: SparkSession, root: str) -> DataFrame:
    """Each training image plus its four one-pixel shifts, label kept."""
    t = images(spark, root)
    shifts = ["none", "left", "right", "up", "down"]
    per = F.array(*[F.struct(F.lit(s).alias("shift"), shifted("pixels", s).alias("px")) for s in shifts])
    return t.select("image_id", "label", F.explode(per).alias("s")) \
        .select("image_id", F.col("s.shift").alias("shift"), F.col("s.px").alias("pixels"), "label")


DIGIT_SHIFT_AUGMENT_SQL = f"""
WITH s AS ({_INGEST_CTE}), t AS (SELECT d.image_id, d.pixels, s.label FROM s JOIN (SELECT DISTINCT ON (image_id) * FROM digits) d
                               USING (image_id) WHERE split = 'train')
SELECT image_id, 'none' AS shift, pixels, label FROM t
UNION ALL SELECT image_id, 'right', list_transform(range(0, 784), lambda i: CASE WHEN i % 28 = 0 THEN 0 ELSE pixels[i] END), label FROM t
UNION ALL SELECT image_id, 'left', list_transform(range(0, 784), lambda i: CASE WHEN i % 28 = 27 THEN 0 ELSE pixels[i + 2] END), label FROM t
UNION ALL SELECT image_id, 'down', list_transform(range(0, 784), lambda i: CASE WHEN i < 28 THEN 0 ELSE pixels[i - 27] END), label FROM t
UNION ALL SELECT image_id, 'up', list_transform(range(0, 784), lambda i: CASE WHEN i >= 756 THEN 0 ELSE pixels[i + 29] END), label FROM t
"""


def noisy_copies(spark: SparkSession, root: str) -> DataFrame:
    """Training images with uniform integer noise 0–99 drawn per (seed, image, position)."""
    t = images(spark, root)
    noise = lambda x, i: x + hashed_int(SEED, F.col("image_id"), i, modulus=100).cast("int")
    return t.select("image_id", "label", F.col("pixels").alias("clean"), F.transform("pixels", noise).alias("noisy"))


def digit_noisy_copies(spark: SparkSession, root: str) -> DataFrame:
    """Clean and noisy versions of each training image, the denoising model's inputs and targets."""
    return noisy_copies(spark, root).select("image_id", "clean", "noisy")


def digit_pairs(spark: SparkSession, root: str) -> DataFrame:
    """n pairs of distinct training images: floor(n/2) of the same digit, the rest of different digits.

    Images are ordered by (label, keyed uniform); a same pair joins an image
    to its successor within its label (cyclically), a different pair joins
    it to the image ``max label count`` places further on, which always lies
    in another label while no label holds more than half the images. All
    pairings are equi-joins on computed positions.
    """
    t = images(spark, root).select("image_id", "label")
    counts = t.groupBy("label").count().collect()
    n = sum(int(r["count"]) for r in counts)
    big = max((int(r["count"]) for r in counts), default=0)
    label_n = {int(r["label"]): int(r["count"]) for r in counts}
    offsets, acc = [], 0
    for lab in sorted(label_n):
        offsets.append((lab, acc, label_n[lab]))
        acc += label_n[lab]
    off = spark.createDataFrame(offsets, "label int, _off long, _n long")
    ranked = position_within(t.withColumn("_u", uniform(SEED, "image_id")), ["label"],
                             [F.col("_u"), F.col("image_id")], "_u", out="_p", uniform=True, n_rows=n) \
        .join(F.broadcast(off), "label")
    ranked = ranked.withColumn("_g", F.col("_off") + F.col("_p")) \
        .withColumn("_v", uniform(SEED, "image_id", F.lit("role"))).cache()
    n_same = n // 2
    eligible = ranked.filter(F.col("_n") >= 2)
    roles = position_within(eligible.select("image_id", "_v"), [], [F.col("_v"), F.col("image_id")], "_v",
                            out="_r", uniform=True).select("image_id", (F.col("_r") < n_same).alias("_same"))
    with_role = ranked.join(roles, "image_id", "left").withColumn("_same", F.coalesce("_same", F.lit(False)))
    succ = ranked.select("label", F.col("_p").alias("_sp"), F.col("image_id").alias("right_id"))
    same = with_role.filter("_same").withColumn("_sp", F.pmod(F.col("_p") + 1, F.col("_n"))) \
        .join(succ, ["label", "_sp"]).select(F.col("image_id").alias("left_id"), "right_id", F.lit(True).alias("same"))
    other = ranked.select(F.col("_g").alias("_tg"), F.col("image_id").alias("right_id"))
    shift = max(big, 1)
    diff = with_role.filter(~F.col("_same")).withColumn("_tg", F.pmod(F.col("_g") + F.lit(shift), F.lit(max(n, 1)))) \
        .join(other, "_tg").select(F.col("image_id").alias("left_id"), "right_id", F.lit(False).alias("same"))
    return same.unionByName(diff)
