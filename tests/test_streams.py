"""A stopped and restarted stream ends with the batch result."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.operators import events
from docmart.sources.collections import read_collection
from docmart.streaming.events import EventIngest
from docmart.streaming.sessions import IncrementalActivity


def _stage(df, folder, parts, key):
    # split a collection into arrival files in one landing folder, in key order
    ordered = df.withColumn("_b", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ordered.where(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)


def test_event_ingest_survives_restart(spark, scratch_dir, sf_small):
    lines = read_collection(spark, sf_small, "event_lines")
    src = f"{scratch_dir}/landing"
    _stage(lines, src, 4, "ingest_seq")
    ingest = EventIngest(spark, f"{scratch_dir}/ingest")
    ingest.run(src, file_glob="*.parquet", max_files_per_trigger=1)
    ingest.run(src, file_glob="*.parquet", max_files_per_trigger=1)  # nothing new: no repeats
    batch = events.first_arrivals(events.well_formed_events(lines))
    assert ingest.kept().exceptAll(batch).count() == 0
    assert batch.exceptAll(ingest.kept()).count() == 0
