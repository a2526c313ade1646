"""Event records with awkward bodies, and streams over folders and after a stop."""

import datetime as dt

from docmart.operators.events import event_logs, failure_reason, parse_event_lines
from docmart.plans import streams
from docmart.sources.collections import read_collection
from docmart.streaming.events import EventIngest, _read_windows, count_windows


def _lines(spark, *bodies):
    now = dt.datetime(2026, 7, 1)
    return spark.createDataFrame(
        [(i, now, b) for i, b in enumerate(bodies)], "ingest_seq long, received_at timestamp, body string"
    )


def test_dates_out_of_range_are_bad_timestamps(spark):
    body = '{"event_id":"e","event_type":"view","timestamp":{"$date":{"$numberLong":"%d"}}}'
    parsed = parse_event_lines(_lines(spark, body % (2**63 - 1), body % -(2**63), body % 0))
    rows = parsed.select("event_timestamp", failure_reason(parsed).alias("reason")).collect()
    assert [r.reason for r in rows] == ["bad_timestamp", "bad_timestamp", None]
    assert rows[0].event_timestamp is None


def test_repeated_member_names_keep_the_last_value(spark):
    body = '{"event_id":"a","event_id":"b","event_type":"view","timestamp":"2026-07-01T00:00:00Z"}'
    assert [r.event_id for r in event_logs(_lines(spark, body)).collect()] == ["b"]


def test_streams_read_folders_of_part_files(spark, scratch_dir, sf_small):
    for name in ("event_lines", "session_docs"):
        read_collection(spark, sf_small, name).repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
    for job in (streams.ingest_event_stream, streams.incremental_user_activity_mart, streams.event_counts_5min_windows):
        whole, parts = job(spark, sf_small), job(spark, scratch_dir)
        assert whole.count() > 0 and whole.exceptAll(parts).isEmpty() and parts.exceptAll(whole).isEmpty()


def test_window_batch_can_run_again(spark, scratch_dir, sf_small):
    root = f"{scratch_dir}/windows-run"
    ingest = EventIngest(spark, root)
    ingest.run(sf_small, "event_lines.parquet")
    first = count_windows(ingest, root)
    rows = sorted(map(tuple, first.collect()), key=str)
    # forget the commit of the last batch, as after a stop between its write and its commit
    jvm = spark.sparkContext._jvm
    commits = jvm.org.apache.hadoop.fs.Path(f"{root}/_window_progress/commits")
    files = commits.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    last = max((s.getPath() for s in files.listStatus(commits) if s.getPath().getName().isdigit()), key=lambda p: int(p.getName()))
    files.delete(last, False)
    again = count_windows(ingest, root)
    assert sorted(map(tuple, again.collect()), key=str) == rows
    assert _read_windows(spark, f"{root}/windows", before=0).count() == 0
