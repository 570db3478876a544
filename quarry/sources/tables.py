"""Reading the raw tables.

Every job reads its inputs through :func:`read_table`, which only names
the columns it needs so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..core.session import prepare


def table_path(root: str, name: str) -> str:
    """Path of table ``name`` stored as ``<root>/<name>.parquet``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Read one Parquet table, optionally projecting ``columns`` at the scan."""
    prepare(spark)
    df = spark.read.parquet(table_path(root, name))
    return df.select(*columns) if columns else df


def table_identity(spark: SparkSession, root: str, name: str) -> str:
    """A short text that changes when the files of a table do; names what was learned from the table."""
    prepare(spark)
    files = spark.read.parquet(table_path(root, name)).select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    total = files.agg(F.sum(F.xxhash64("*").cast("decimal(38,0)"))).first()[0]
    return hashlib.md5(f"{name}:{total}".encode()).hexdigest()[:12]
