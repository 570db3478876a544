"""Session settings and shared storage locations.

Jobs that persist models, checkpoints or result tables write below the
folder that the session names in ``spark.checkpoint.dir``. On a cluster
that setting must point at shared storage (HDFS, object store); it is read
from the session and never overridden. Only when it is unset on a local
master (tests, a laptop) is a fresh temporary folder chosen.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.ansi.enabled": "false",
}


def build_session(master: str = "local[8]", app: str = "quarry",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """A session with the settings every job here assumes (UTC, AQE, Arrow)."""
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.setdefault("spark.driver.memory", "16g")
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Pin the session settings that results and the memory of Python workers depend on, and ship this package to executors."""
    for name in ("spark.sql.session.timeZone", "spark.sql.ansi.enabled", "spark.sql.execution.arrow.maxRecordsPerBatch"):
        spark.conf.set(name, DEFAULT_CONF[name])
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make ``quarry`` importable in Python workers (once per SparkContext) via ``addPyFile``."""
    sc = spark.sparkContext
    if getattr(sc, "_quarry_shipped", False):
        return
    import zipfile
    pkg_dir = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    fd, zpath = tempfile.mkstemp(prefix="quarry-", suffix=".zip")
    os.close(fd)
    with zipfile.ZipFile(zpath, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _dirs, files in os.walk(pkg_dir):
            if "__pycache__" in base:
                continue
            for f in files:
                if f.endswith(".py") or f.endswith(".sql"):
                    full = os.path.join(base, f)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(zpath)
    sc._quarry_shipped = True


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, choosing one only where none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError("spark.checkpoint.dir must name shared storage on a cluster")
        configured = tempfile.mkdtemp(prefix="quarry-ckpt-")
        spark.conf.set("spark.checkpoint.dir", configured)
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def storage_root(spark: SparkSession) -> str:
    """Root folder for tables and models written by jobs (under the checkpoint folder)."""
    root = ensure_checkpoint_dir(spark)
    return root.rstrip("/") + "/quarry"


def job_path(spark: SparkSession, *parts: str) -> str:
    """A stable path for one job's outputs, e.g. ``job_path(spark, 'housing', 'model')``."""
    return "/".join([storage_root(spark)] + [p.strip("/") for p in parts])


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new, unused path below ``job_path`` for one run."""
    return job_path(spark, *parts, uuid.uuid4().hex[:12])


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when the path exists on the file system Hadoop resolves for it."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Sorted names of the files and folders in ``path``; none if it does not exist."""
    if not path_exists(spark, path):
        return []
    where = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(where)
    return sorted(f.getPath().getName() for f in found)


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python can open a local path."""
    if path.startswith("file:"):
        path = path[5:]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)
