"""Continuous ingestion of the raw click-event stream.

``ingest_event_stream`` reads event records with Structured Streaming and
handles each micro-batch with ``foreachBatch``: malformed records go to a
quarantine folder, and the first copy of every event_id goes to the event
table. Every batch writes only its own ``batch_id=<n>`` folders in overwrite
mode, and the stream's checkpoint commits a batch only after those writes,
so a batch that is re-run after a stop replaces its partial output instead
of adding to it: nothing is lost and nothing is written twice. Repeats are
found with an anti join against the event ids of earlier batches, which are
read from the table itself (two columns, pruned at the scan).

``event_counts_5min_windows`` chains a second stream onto that table: a
stateful windowed count with no watermark, so late events keep updating
their own window however late they come.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docmart.operators.events import failure_reason, first_arrivals, parse_event_lines
from docmart.schemas import EVENT_LINES
from docmart.session import ensure_utc

KEPT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("details", T.StringType()),
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)
QUARANTINE_SCHEMA = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("body", T.StringType()),
        T.StructField("reason", T.StringType()),
    ]
)
WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("window_start", T.TimestampType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("last_received_at", T.TimestampType()),
    ]
)


def _with_batch(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])


class EventIngest:
    """Folders of one ingestion: kept events, quarantine and progress."""

    def __init__(self, spark: SparkSession, root: str):
        ensure_utc(spark)
        self.spark = spark
        self.root = root.rstrip("/")
        self.events_path = f"{self.root}/events"
        self.quarantine_path = f"{self.root}/quarantine"
        self.checkpoint = f"{self.root}/_progress"

    def _exists(self, path: str) -> bool:
        jvm = self.spark.sparkContext._jvm
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        p = jvm.org.apache.hadoop.fs.Path(path)
        return p.getFileSystem(conf).exists(p)

    def kept(self) -> DataFrame:
        """The event table: every kept event, from all finished batches."""
        schema = _with_batch(KEPT_SCHEMA)
        if not self._exists(self.events_path):
            return self.spark.createDataFrame([], KEPT_SCHEMA)
        return self.spark.read.schema(schema).parquet(self.events_path).select(*KEPT_SCHEMA.fieldNames())

    def quarantined(self) -> DataFrame:
        schema = _with_batch(QUARANTINE_SCHEMA)
        if not self._exists(self.quarantine_path):
            return self.spark.createDataFrame([], QUARANTINE_SCHEMA)
        return self.spark.read.schema(schema).parquet(self.quarantine_path).select(
            *QUARANTINE_SCHEMA.fieldNames()
        )

    def _earlier_ids(self, batch_id: int) -> DataFrame | None:
        if not self._exists(self.events_path):
            return None
        schema = T.StructType([T.StructField("event_id", T.StringType()), T.StructField("batch_id", T.LongType())])
        earlier = self.spark.read.schema(schema).parquet(self.events_path)
        return earlier.where(F.col("batch_id") < batch_id).select("event_id")

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Handle one micro-batch; safe to run again for the same batch id."""
        parsed = parse_event_lines(batch)
        judged = parsed.select("*", failure_reason(parsed).alias("reason")).cache()
        try:
            bad = judged.where(F.col("reason").isNotNull()).select("ingest_seq", "body", "reason")
            bad.write.mode("overwrite").parquet(f"{self.quarantine_path}/batch_id={batch_id}")
            good = judged.where(F.col("reason").isNull()).select(*KEPT_SCHEMA.fieldNames())
            firsts = first_arrivals(good)
            earlier = self._earlier_ids(batch_id)
            if earlier is not None:
                firsts = firsts.join(earlier, "event_id", "left_anti")
            firsts.select(*KEPT_SCHEMA.fieldNames()).write.mode("overwrite").parquet(
                f"{self.events_path}/batch_id={batch_id}"
            )
        finally:
            judged.unpersist()

    def run(
        self, source: str, file_glob: str = "*.parquet", max_files_per_trigger: int | None = None
    ) -> None:
        """Process every file under the folder ``source`` matching ``file_glob``.

        Progress is kept in the checkpoint folder, so a later call (or a call
        after a crash) continues after the last committed batch.
        """
        reader = self.spark.readStream.schema(EVENT_LINES).option("pathGlobFilter", file_glob)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        stream = reader.parquet(source)
        query = (
            stream.writeStream.foreachBatch(self.process_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        if query.exception() is not None:
            raise RuntimeError(str(query.exception()))


def count_windows(ingest: EventIngest, root: str) -> DataFrame:
    """Run the windowed count stream over the kept events and return its table.

    The aggregation state lives in the stream's checkpoint; each trigger
    emits the windows it changed (update mode), and ``foreachBatch`` replaces
    those rows in a versioned window table.
    """
    spark = ingest.spark
    root = root.rstrip("/")
    table = f"{root}/windows"
    events = spark.readStream.schema(_with_batch(KEPT_SCHEMA)).parquet(
        ingest.events_path
    )
    counts = events.groupBy(
        F.window("event_timestamp", "5 minutes").start.alias("window_start"), "event_type"
    ).agg(F.count(F.lit(1)).alias("events"), F.max("received_at").alias("last_received_at"))

    def merge(updated: DataFrame, batch_id: int) -> None:
        current = _read_windows(spark, table, before=batch_id)
        keys = ["window_start", "event_type"]
        kept = current.join(updated.select(*keys), [current[k].eqNullSafe(updated[k]) for k in keys], "left_anti")
        merged = kept.unionByName(updated.select(*WINDOW_SCHEMA.fieldNames()))
        merged.write.mode("overwrite").parquet(f"{table}/version={batch_id:012d}")

    query = (
        counts.writeStream.outputMode("update")
        .foreachBatch(merge)
        .option("checkpointLocation", f"{root}/_window_progress")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return _read_windows(spark, table)


def _read_windows(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The latest complete version of the window table (empty before any).

    A batch that runs again starts from the version ``before`` it, not from its own.
    """
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(conf)
    if not fs.exists(path):
        return spark.createDataFrame([], WINDOW_SCHEMA)
    versions = sorted(
        st.getPath().getName()
        for st in fs.listStatus(path)
        if st.getPath().getName().startswith("version=")
        and fs.exists(jvm.org.apache.hadoop.fs.Path(f"{table}/{st.getPath().getName()}/_SUCCESS"))
    )
    if before is not None:
        versions = [v for v in versions if int(v.removeprefix("version=")) < before]
    if not versions:
        return spark.createDataFrame([], WINDOW_SCHEMA)
    return spark.read.schema(WINDOW_SCHEMA).parquet(f"{table}/{versions[-1]}")
