"""Session settings and shared storage locations.

Every job in this package runs on an existing SparkSession. Times are UTC
throughout, and jobs that must freeze intermediate results or keep state
(dense ids, streaming progress, published runs) write under the folder the
cluster names in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

def ensure_utc(spark: SparkSession) -> None:
    """Interpret and render timestamps in UTC, as the source data does."""
    if spark.conf.get("spark.sql.session.timeZone") != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder that ``spark.checkpoint.dir`` names.

    Without that setting it is a folder under the warehouse, which is shared too.
    """
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        sc.setCheckpointDir(configured or f"{warehouse}/_checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the checkpoint root for one job run."""
    path = f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex[:12]}"
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).mkdirs(folder)
    return path


def small_tasks(rows: DataFrame, size: int = 100_000) -> int:
    """The number of tasks over which ``rows`` are dealt so that each gets about ``size`` at most.

    What a task must remember of its rows then stays the same however many there are.
    """
    return max(rows.sparkSession.sparkContext.defaultParallelism, -(-rows.count() // size))


def in_small_tasks(rows: DataFrame, *keys: str, size: int = 100_000) -> DataFrame:
    """``rows`` dealt by ``keys`` over ``small_tasks``."""
    return rows.repartition(small_tasks(rows, size), *keys)
