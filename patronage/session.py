"""Session helpers: the shared folder used for checkpoints, landing tables and saved models."""

from __future__ import annotations

import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir`` (or set with ``setCheckpointDir``).

    Jobs that write tables or cut lineage put their files under this folder, so on a cluster
    it must be a shared file system (HDFS, object store), never a machine-local path.
    """
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a shared folder before running jobs "
            "that write tables"
        )
    return path.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of the job ``name`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/patronage/{name}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` as a Parquet table in a fresh folder under ``spark.checkpoint.dir`` and
    return the table read back.

    Used at fan-out points (a table read by several later steps, or by a driver-side action
    such as quantile sampling) so that the upstream plan runs once. The written table cuts the
    lineage (a lost executor re-reads files instead of recomputing the upstream), and unlike an
    RDD checkpoint later readers still get column pruning and filter pushdown.
    """
    spark = df.sparkSession
    path = run_folder(spark, "tables")
    df.write.parquet(path)
    return spark.read.parquet(path)


FEWEST_ROWS, MOST_ROWS = 10_000, 200_000


def spread(df):
    """``df`` dealt evenly over all cores, for steps that pass over it many times.

    Small tables gain nothing from many tiny tasks, so partitions have at least about FEWEST_ROWS
    rows; large tables get several for each core, of at most MOST_ROWS rows.
    """
    rows, cores = df.count(), df.sparkSession.sparkContext.defaultParallelism
    parts = min(-(-rows // FEWEST_ROWS), cores * -(-rows // (cores * MOST_ROWS)))
    return df.repartition(max(1, parts))


def side_by_side(work, items, at_once: int = 4) -> list:
    """The results of ``work`` for each of ``items``, a few of them running at a time.

    For fits that run hundreds of short Spark jobs each: one uses the cores that another leaves idle.
    """
    target = inheritable_thread_target(SparkSession.active())(work)
    with ThreadPoolExecutor(at_once) as pool:
        return [done.result() for done in [pool.submit(target, item) for item in items]]


_SHARED: dict = {}
_BUILDING: dict = {}  # a lock for each result


def _hadoop_path(spark: SparkSession, path: str):
    """The file system and path object of ``path``, for local, HDFS and object-store paths alike."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists; storage errors are raised, not read as absence."""
    fs, p = _hadoop_path(spark, path)
    return fs.exists(p)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a folder, as tables of several part files are."""
    fs, p = _hadoop_path(spark, path)
    return fs.getFileStatus(p).isDirectory()


def input_signature(spark: SparkSession, paths) -> tuple:
    """(path, bytes, files, modification time) per input path, read through the Hadoop
    file system so it works for local, HDFS and object-store paths alike."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for p in paths:
        path = jvm.org.apache.hadoop.fs.Path(p)
        fs = path.getFileSystem(conf)
        summary = fs.getContentSummary(path)
        out.append((p, summary.getLength(), summary.getFileCount(), fs.getFileStatus(path).getModificationTime()))
    return tuple(out)


def remembered(spark: SparkSession, name: str, inputs, build):
    """``build()``, called once per session and input version, also by steps that run side by side.

    The result is reused while the input files (``inputs``: paths) keep their size and modification time.
    """
    key = (spark.sparkContext.applicationId, name, input_signature(spark, inputs))
    with _BUILDING.setdefault(key, threading.Lock()):
        if key not in _SHARED:
            _SHARED[key] = build()
    return _SHARED[key]


def shared(spark: SparkSession, name: str, inputs, build):
    """A table that many jobs start from, written under spark.checkpoint.dir once per session and
    input version. ``build()`` returns the DataFrame."""
    return remembered(spark, name, inputs, lambda: materialize(build()))
