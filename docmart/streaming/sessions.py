"""The user activity mart kept current as session documents arrive.

Structured Streaming reads session documents and ``foreachBatch`` folds each
micro-batch into two state tables: per-user session measures (count, summed
minutes, timed sessions, first start, last end) and per-(user, kind, value)
item counts for pages and actions. Both are plain sums, minima and maxima,
so merging a batch is a ``groupBy`` over the old state plus the batch delta,
and the mart is re-derived from the state with the same final step as the
batch mart: per-row rounding, exact means, byte-order ties and 'unknown'.

Each batch writes ``batch_id=<n>`` folders of state and mart and records
itself in a commit log last; a batch re-run after a stop rebuilds the same
folders from the last committed state, so no batch is counted twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.functions.durations import TOTAL_MINUTES, minutes_between
from docmart.operators.marts import ACTIVITY_COLUMNS, activity_from_counts
from docmart.schemas import SESSION_DOCS
from docmart.session import ensure_utc

BASE_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("_session", T.LongType()),
        T.StructField("_minutes", T.DecimalType(20, 2)),
        T.StructField("_counted", T.LongType()),
        T.StructField("_start", T.TimestampType()),
        T.StructField("_end", T.TimestampType()),
    ]
)
ITEM_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("_kind", T.StringType()),
        T.StructField("_value", T.StringType()),
        T.StructField("_n", T.LongType()),
    ]
)
COMMIT_SCHEMA = T.StructType([T.StructField("batch_id", T.LongType())])


def session_delta(sessions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Per-user measures and per-item counts of one batch of sessions."""
    minutes = minutes_between(F.col("start_time"), F.col("end_time"))
    base = sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("_session"),
        F.sum(minutes).cast(TOTAL_MINUTES).alias("_minutes"),
        F.count(minutes).alias("_counted"),
        F.min("start_time").alias("_start"),
        F.max("end_time").alias("_end"),
    )
    tagged = F.concat(
        F.transform(
            F.coalesce(F.col("pages_visited"), F.array().cast("array<string>")),
            lambda p: F.struct(F.lit("p").alias("k"), p.alias("v")),
        ),
        F.transform(
            F.coalesce(F.col("actions"), F.array().cast("array<string>")),
            lambda a: F.struct(F.lit("a").alias("k"), a.alias("v")),
        ),
    )
    items = (
        sessions.select("user_id", F.explode(tagged).alias("_it"))
        .groupBy("user_id", F.col("_it.k").alias("_kind"), F.col("_it.v").alias("_value"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return base, items


def merge_base(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("user_id").agg(
        F.sum("_session").cast("long").alias("_session"),
        F.sum("_minutes").cast(TOTAL_MINUTES).alias("_minutes"),
        F.sum("_counted").cast("long").alias("_counted"),
        F.min("_start").alias("_start"),
        F.max("_end").alias("_end"),
    )


def merge_items(old: DataFrame, delta: DataFrame) -> DataFrame:
    return old.unionByName(delta).groupBy("user_id", "_kind", "_value").agg(
        F.sum("_n").cast("long").alias("_n")
    )


def mart_from_state(base: DataFrame, items: DataFrame) -> DataFrame:
    sessions = base.select(
        "user_id",
        F.lit(None).cast("string").alias("_kind"),
        F.lit(None).cast("string").alias("_value"),
        F.lit(None).cast("long").alias("_n"),
        "_session",
        "_minutes",
        "_counted",
        "_start",
        "_end",
    )
    counts = items.select(
        "user_id",
        "_kind",
        "_value",
        "_n",
        F.lit(0).cast("long").alias("_session"),
        F.lit(None).cast(TOTAL_MINUTES).alias("_minutes"),
        F.lit(0).cast("long").alias("_counted"),
        F.lit(None).cast("timestamp").alias("_start"),
        F.lit(None).cast("timestamp").alias("_end"),
    )
    return activity_from_counts(sessions, counts).select(*ACTIVITY_COLUMNS)


class IncrementalActivity:
    """State, mart and commit log of one incrementally maintained mart."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.checkpoint = f"{self.root}/_progress"

    def _path(self, part: str, batch_id: int) -> str:
        return f"{self.root}/{part}/batch_id={batch_id:012d}"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def last_committed(self, before: int | None = None) -> int | None:
        log = f"{self.root}/_commits"
        if not self._exists(log):
            return None
        commits = self.spark.read.schema(COMMIT_SCHEMA).parquet(log)
        if before is not None:
            commits = commits.where(F.col("batch_id") < before)
        top = commits.agg(F.max("batch_id")).first()[0]
        return None if top is None else int(top)

    def _read(self, part: str, schema: T.StructType, batch_id: int | None) -> DataFrame:
        if batch_id is None:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(self._path(part, batch_id))

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        previous = self.last_committed(before=batch_id)
        base_delta, item_delta = session_delta(batch)
        base = merge_base(self._read("state_base", BASE_SCHEMA, previous), base_delta)
        items = merge_items(self._read("state_items", ITEM_SCHEMA, previous), item_delta)
        base.write.mode("overwrite").parquet(self._path("state_base", batch_id))
        items.write.mode("overwrite").parquet(self._path("state_items", batch_id))
        mart = mart_from_state(
            self._read("state_base", BASE_SCHEMA, batch_id),
            self._read("state_items", ITEM_SCHEMA, batch_id),
        )
        mart.write.mode("overwrite").parquet(self._path("mart", batch_id))
        self.spark.createDataFrame([(batch_id,)], COMMIT_SCHEMA).coalesce(1).write.mode(
            "append"
        ).parquet(f"{self.root}/_commits")

    def run(
        self, source: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
    ) -> None:
        reader = self.spark.readStream.schema(SESSION_DOCS).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        query = (
            reader.parquet(source)
            .writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))

    def current(self) -> DataFrame:
        """The stored mart after the last committed batch."""
        last = self.last_committed()
        if last is None:
            return self.spark.createDataFrame([], mart_schema(self.spark))
        return self.spark.read.parquet(self._path("mart", last))


def mart_schema(spark: SparkSession) -> T.StructType:
    empty_base = spark.createDataFrame([], BASE_SCHEMA)
    empty_items = spark.createDataFrame([], ITEM_SCHEMA)
    return mart_from_state(empty_base, empty_items).schema
