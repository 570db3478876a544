"""Raw files as rows: labelled folders and archives.

``read_labelled_files`` uses Spark's ``binaryFile`` source (one row per
file, read by executors) and takes each file's label from its folder.
``read_archives`` expands tar and zip archives with one task per archive.
"""

from __future__ import annotations

import io
import tarfile
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Folder names and the label they carry: spam is 1, the ham folders 0.
FOLDER_LABELS = {"spam": 1, "easy_ham": 0, "hard_ham": 0, "ham": 0}


def _label_of(path_col):
    folder = F.regexp_extract(path_col, r"([^/]+)/[^/]+$", 1)
    expr = F.lit(None).cast("int")
    for name, lab in FOLDER_LABELS.items():
        expr = F.when(folder == name, F.lit(lab)).otherwise(expr)
    return expr


def read_labelled_files(spark: SparkSession, root: str, min_name_len: int = 1) -> DataFrame:
    """One row per file below ``root``: path relative to it, bytes, label from the parent folder."""
    df = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    rel = F.regexp_extract("path", r"([^/]+/[^/]+)$", 1)
    return df.select(rel.alias("path"), F.col("content"), _label_of(F.col("path")).alias("label")) \
        .filter(F.length(F.regexp_extract("path", r"([^/]+)$", 1)) >= min_name_len)


def _members(it):
    for pdf in it:
        out = {"path": [], "content": []}
        for path, blob in zip(pdf["path"], pdf["content"]):
            data = bytes(blob)
            if path.endswith(".zip"):
                with zipfile.ZipFile(io.BytesIO(data)) as z:
                    for info in z.infolist():
                        if not info.is_dir():
                            out["path"].append(info.filename)
                            out["content"].append(z.read(info))
            else:
                with tarfile.open(fileobj=io.BytesIO(data), mode="r:*") as tf:
                    for m in tf.getmembers():
                        if m.isfile():
                            out["path"].append(m.name)
                            out["content"].append(tf.extractfile(m).read())
        yield pd.DataFrame(out)


def read_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """One row per member file of the tar, tar.gz, tar.bz2 or zip archives matching ``pattern``."""
    arch = spark.read.format("binaryFile").load(pattern).select("path", "content").repartition("path")
    members = arch.mapInPandas(_members, "path string, content binary")
    return members.select("path", "content", _label_of(F.col("path")).alias("label"))


def message_table(files: DataFrame) -> DataFrame:
    """Files as the message table: a stable id from the path, the bytes and the folder label."""
    return files.select(F.xxhash64("path").alias("email_id"), "path", "content", "label")
