"""Session-level helpers: where a job may write its working files."""

from __future__ import annotations

import io
import os
import tempfile
import uuid
import zipfile

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to storage every executor can reach.  In a
    local session without it, a fresh temporary folder is created and set,
    so tests and laptops work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder")
    root = tempfile.mkdtemp(prefix="postlake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a reliable directory."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    return spark.sparkContext.getCheckpointDir()


def _located(spark: SparkSession, path: str):
    """A path and the file system it belongs to (local, HDFS, object store)."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists."""
    p, fs = _located(spark, path)
    return fs.exists(p)


def is_single_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a file, not a folder."""
    p, fs = _located(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def first_data_file(spark: SparkSession, path: str) -> str | None:
    """The name of some data file at or under ``path``, if there is one."""
    p, fs = _located(spark, path)
    if fs.exists(p):
        files = fs.listFiles(p, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
    return None


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run of a job under the checkpoint root, made by
    the file system that the path belongs to."""
    path = checkpoint_root(spark).rstrip("/") + f"/postlake-work/{label}-{uuid.uuid4().hex[:12]}"
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(p)
    return path


class Staged:
    """Intermediate results of one job, written once as Parquet on the shared
    file system.

    A lost executor then costs a re-read and not a recomputation, and every
    later step sees the same rows.  ``drop`` removes a result that this
    object wrote itself."""

    def __init__(self, spark: SparkSession, label: str):
        self.spark = spark
        self.root = new_work_dir(spark, label)
        self._paths: dict[int, str] = {}
        self._n = 0

    def new_path(self) -> str:
        """A path for a result that the caller writes."""
        self._n += 1
        return f"{self.root}/{self._n}"

    def put(self, df: DataFrame) -> DataFrame:
        path = self.new_path()
        df.write.parquet(path)
        out = self.spark.read.schema(df.schema).parquet(path)
        self._paths[id(out)] = path
        return out

    def drop(self, df: DataFrame) -> None:
        path = self._paths.pop(id(df), None)
        if path:
            p = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
            p.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished steps.  It does so once the
    driver's JVM has collected their plans, which may otherwise take half an hour."""
    spark.sparkContext._jvm.System.gc()


_SHIPPED: set = set()
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def ship_package(spark: SparkSession) -> None:
    """Make ``postlake`` importable in Python workers (pandas UDFs) by adding
    a zip of the package to the session once.

    The zip is built in memory on the driver, written to a fresh folder under
    the shared checkpoint root and distributed by Spark itself, so it also
    works when the package was put on the driver's path in-process.

    Rows go to Python workers in batches of 10,000, which is too much for
    long texts.  So batches are also bounded to 8 MB, unless the application
    was started with a bound of its own."""
    sc = spark.sparkContext
    key = sc.applicationId
    if not sc.getConf().contains(_BATCH_BYTES):
        spark.conf.set(_BATCH_BYTES, "8m")
    if key in _SHIPPED:
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    archive = new_work_dir(spark, "pyfiles") + "/postlake.zip"
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(archive)
    out = path.getFileSystem(sc._jsc.hadoopConfiguration()).create(path, True)
    try:
        out.write(bytearray(buf.getvalue()))
    finally:
        out.close()
    sc.addPyFile(archive)
    _SHIPPED.add(key)
