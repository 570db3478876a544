"""A forest of small trees over the ingested CSV records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core.session import fresh_path, job_path
from ..operators import forest
from .records import SEED, labelled_records, record_tree_tuning

FEATURES = ["x1", "x2"]


def small_forest(records: DataFrame, max_leaves: int, min_split: int, n_trees: int = 1000, rows_per_tree: int = 100) -> DataFrame:
    """Votes of ``n_trees`` trees, each grown on its own draw of training records, for every test record.

    The draws are stored under ``record_small_forest/draws``, and the mean test
    accuracy of the trees beside that of their vote under ``record_small_forest/accuracy``.
    """
    spark = records.sparkSession
    columns = ["file_name", "line_no", *FEATURES, "target"]
    training = records.where("not is_test").select(*columns)
    stored = job_path(spark, "record_small_forest", "draws")
    forest.exact_draws(training, ["file_name", "line_no"], n_trees, rows_per_tree, SEED).write.mode("overwrite").parquet(stored)
    trees = forest.grow_forest(spark.read.parquet(stored), FEATURES, "target", max_leaves, min_split)
    voted = forest.with_votes(records.where("is_test").select(*columns), trees, FEATURES)
    result = fresh_path(spark, "record_small_forest", "votes")
    voted.select("file_name", "line_no", "target", "votes", (F.col("votes") > n_trees / 2).cast("int").alias("predicted")).write.parquet(result)
    voted = spark.read.parquet(result)
    right = F.when(F.col("target") == 1, F.col("votes")).otherwise(n_trees - F.col("votes"))
    voted.agg((F.avg(right) / n_trees).alias("trees"), F.avg((F.col("target") == F.col("predicted")).cast("int")).alias("vote")) \
        .write.mode("overwrite").parquet(job_path(spark, "record_small_forest", "accuracy"))
    return voted


def record_small_forest(spark: SparkSession, root: str) -> DataFrame:
    """Classify test records by the vote of 1,000 trees with the leaf count and split size that tuning finds best."""
    best = record_tree_tuning(spark, root).first()
    return small_forest(labelled_records(spark, root), best["best_max_leaf_nodes"], best["best_min_samples_split"])
