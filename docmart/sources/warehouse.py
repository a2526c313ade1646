"""A folder of Parquet tables published as a whole, run by run.

Parquet has no multi-table transaction, so every load attempt writes each
table under its own ``run_id=<id>`` partition folder, and a load becomes
visible only when one row naming its run is appended to the ``_published``
log. Readers resolve the latest published run once and read every table at
that run, so rows of an unfinished or failed attempt are never seen, and a
failed attempt leaves the previous published run in place. One writer at a
time is assumed.

A run that changes few keys needn't copy the rest: ``replace_rows`` writes only the
buckets of keys that it touches, and ``take_over`` records which earlier run holds each
of the others. Readers see no difference.

Layout under ``root``::

    tables/<table>/run_id=<id>/part-*.parquet
    tables/<table>/run_id=<id>/bucket=<n>/part-*.parquet
    _parts_tables/run_id=<id>/part-*.parquet   (table_name, buckets, bucket, stored_in)
    _published_tables/part-*.parquet           (run_id, kind, published_at, seq)
    reports/<report>/run_id=<id>/...
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.session import ensure_utc

PUBLISHED_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("seq", T.LongType()),
    ]
)


_PARTS_SCHEMA = "table_name string, buckets int, bucket int, stored_in string"


@dataclass(frozen=True)
class Parts:
    """Where a table's rows are: the run that wrote each bucket of keys.

    A table that one run wrote whole has 0 buckets, and that run under number 0.
    """

    buckets: int = 0
    stored_in: dict[int, str] = field(default_factory=dict)


def bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def new_run_id() -> str:
    """Sortable, unique run id: start time in microseconds plus a random tail."""
    return f"{time.time_ns() // 1000:017d}-{uuid.uuid4().hex[:8]}"


def write_counted(df: DataFrame, path: str, *measures: Column) -> dict[str, int]:
    """Write ``df`` as Parquet and return aggregates over its rows, taken on the way.

    The tasks that write the files also count, so a task that runs again after its
    executor is lost counts once.
    """
    seen = Observation()
    df.observe(seen, *measures).write.mode("overwrite").option("compression", "zstd").parquet(path)
    return seen.get


class Warehouse:
    """Tables under ``root`` that are published together, one run at a time."""

    def __init__(self, spark: SparkSession, root: str, kind: str = "tables"):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.kind = kind
        self._known_parts: dict[str, dict[str, Parts]] = {}  # runs don't change once published

    # locations -----------------------------------------------------------
    def table_path(self, table: str) -> str:
        return f"{self.root}/{self.kind}/{table}"

    def run_path(self, table: str, run_id: str) -> str:
        return f"{self.table_path(table)}/run_id={run_id}"

    def _log_path(self) -> str:
        return f"{self.root}/_published_{self.kind}"

    def _parts_path(self, run_id: str) -> str:
        return f"{self.root}/_parts_{self.kind}/run_id={run_id}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    # writing -------------------------------------------------------------
    def write_run(self, table: str, df: DataFrame, run_id: str) -> int:
        """Write one table of a run; rewriting the same run replaces it whole.

        Returns the number of rows, counted while they are written.
        """
        return write_counted(df, self.run_path(table, run_id), F.count(F.lit(1)).alias("rows"))["rows"]

    def replace_rows(
        self,
        table: str,
        schema: T.StructType,
        touched: DataFrame,
        key: str,
        keep: Callable[[DataFrame], DataFrame],
        added: DataFrame | None,
        base: Parts,
        run_id: str,
        buckets: int = 16,
    ) -> Parts:
        """Write the buckets that hold the keys in ``touched``; all others stay where they are.

        Of the stored rows in these buckets ``keep`` returns those that stay, and ``added``
        joins them. A table that was written whole is laid out in ``buckets`` the first time
        that it changes. Choose their number so that one is cheap to rewrite. Nothing is
        published yet.
        """
        count = base.buckets or buckets
        # one number for each bucket at most
        hit = {r[0] for r in touched.select(bucket_of(key, count)).distinct().collect()}
        if not hit:
            return base
        old = base.stored_in if not base.buckets else {b: run for b, run in base.stored_in.items() if b in hit}
        rows = keep(self.read_parts(table, schema, Parts(base.buckets, old)))
        if added is not None:
            rows = rows.unionByName(added)
        # rebalancing splits a bucket that one key makes large
        placed = rows.withColumn("bucket", bucket_of(key, count)).hint("rebalance", F.col("bucket"))
        placed.write.mode("overwrite").option("compression", "zstd").partitionBy("bucket").parquet(self.run_path(table, run_id))
        stays = {b: run for b, run in base.stored_in.items() if b not in old}
        return Parts(count, stays | {b: run_id for b in self._written_buckets(table, run_id)})

    def _written_buckets(self, table: str, run_id: str) -> list[int]:
        path = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.run_path(table, run_id))
        files = path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        names = [status.getPath().getName() for status in files.listStatus(path)]
        return [int(name.split("=")[1]) for name in names if name.startswith("bucket=")]

    def take_over(self, run_id: str, parts: dict[str, Parts]) -> None:
        """Record what ``run_id`` consists of, before it is published."""
        rows = [(table, p.buckets, b, run) for table, p in parts.items() for b, run in p.stored_in.items()]
        self.spark.createDataFrame(rows, _PARTS_SCHEMA).coalesce(1).write.parquet(self._parts_path(run_id))
        self._known_parts.pop(run_id, None)

    def publish(self, run_id: str) -> None:
        """Make ``run_id`` the visible state of every table at once."""
        seq = self._next_seq()
        row = self.spark.createDataFrame(
            [(run_id, self.kind, None, seq)], PUBLISHED_SCHEMA
        ).withColumn("published_at", F.current_timestamp())
        row.coalesce(1).write.mode("append").parquet(self._log_path())

    def restore_previous(self) -> str:
        """Make the run that was published before the visible one visible again.

        All tables go back together, and nothing is copied. Restoring again goes one run
        further back. Without an earlier run it fails and changes nothing.
        """
        runs = self.published_runs()
        earlier = runs[: runs.index(runs[-1])] if runs else []
        if not earlier:
            raise ValueError(f"no earlier load of {self.root} to restore")
        self.publish(earlier[-1])
        return earlier[-1]

    def _next_seq(self) -> int:
        log = self._log()
        if log is None:
            return 1
        top = log.agg(F.max("seq")).first()[0]
        return int(top or 0) + 1

    # reading -------------------------------------------------------------
    def _log(self) -> DataFrame | None:
        if not self._exists(self._log_path()):
            return None
        return self.spark.read.schema(PUBLISHED_SCHEMA).parquet(self._log_path())

    def published_run(self) -> str | None:
        """The run readers see, or None before the first publish."""
        log = self._log()
        if log is None:
            return None
        top = log.orderBy(F.col("seq").desc()).select("run_id").first()
        return None if top is None else top[0]

    def published_runs(self) -> list[str]:
        log = self._log()
        if log is None:
            return []
        return [r[0] for r in log.orderBy("seq").select("run_id").collect()]

    def parts(self, table: str, run_id: str | None) -> Parts:
        """Where the rows of ``table`` at ``run_id`` are stored."""
        if run_id is None:
            return Parts()
        if run_id not in self._known_parts:
            rows = []
            if self._exists(self._parts_path(run_id)):
                rows = self.spark.read.schema(_PARTS_SCHEMA).parquet(self._parts_path(run_id)).collect()
            found: dict[str, Parts] = {}
            for r in rows:
                found.setdefault(r.table_name, Parts(r.buckets)).stored_in[r.bucket] = r.stored_in
            self._known_parts[run_id] = found
        if self._known_parts[run_id]:
            return self._known_parts[run_id].get(table, Parts())
        return Parts(0, {0: run_id}) if self._exists(self.run_path(table, run_id)) else Parts()

    def read_parts(self, table: str, schema: T.StructType, parts: Parts) -> DataFrame:
        """The rows in ``parts``; empty (with its schema) if there are none."""
        paths = [self.run_path(table, run) + (f"/bucket={b}" if parts.buckets else "") for b, run in parts.stored_in.items()]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def read_run(self, table: str, schema: T.StructType, run_id: str | None) -> DataFrame:
        """Rows of ``table`` at ``run_id``; empty (with its schema) if absent."""
        return self.read_parts(table, schema, self.parts(table, run_id))

    def read_published(self, table: str, schema: T.StructType) -> DataFrame:
        return self.read_run(table, schema, self.published_run())
