"""Streaming jobs over the raw event records and session documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.session import work_dir
from docmart.sources.collections import arrivals
from docmart.streaming import events as event_stream
from docmart.streaming import sessions as session_stream


def ingest_event_stream(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream event records into an event table, once per event_id.

    Returns the event table after all available records are processed.
    """
    ingest = event_stream.EventIngest(spark, root or work_dir(spark, "event-stream"))
    ingest.run(*arrivals(spark, data_dir, "event_lines"))
    return ingest.kept()


def event_counts_5min_windows(spark: SparkSession, data_dir: str, root: str | None = None) -> DataFrame:
    """Stream kept events into five-minute event-time window counts."""
    base = root or work_dir(spark, "event-windows")
    ingest = event_stream.EventIngest(spark, base)
    ingest.run(*arrivals(spark, data_dir, "event_lines"))
    return event_stream.count_windows(ingest, base)


def incremental_user_activity_mart(
    spark: SparkSession, data_dir: str, root: str | None = None
) -> DataFrame:
    """Keep the user activity mart current as session batches arrive."""
    mart = session_stream.IncrementalActivity(spark, root or work_dir(spark, "activity-stream"))
    mart.run(*arrivals(spark, data_dir, "session_docs"))
    return mart.current()
