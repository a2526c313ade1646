"""Every planted violation is caught by the right check."""

import datetime as dt


from docmart.operators import checks, events
from tests.fixtures import frame, sessions_rows, ts


def naive(text):
    return ts(text).replace(tzinfo=None)


def test_required_fields_and_null_elements(spark):
    rows = sessions_rows()
    rows.append(("s9", None, ts("2026-01-01T00:00:00Z"), None, None, ["/a", None, None], None))
    found = {
        (r.doc_key, r.field): r.occurrences
        for r in checks.required_field_violations("session_docs", frame(spark, "session_docs", rows)).collect()
    }
    assert found == {("s9", "user_id"): 1, ("s9", "end_time"): 1, ("s9", "pages_visited[]"): 2}


def test_rating_range_and_lengths(spark):
    cyr50, cyr51 = "ж" * 50, "ж" * 51
    rows = [
        ("r1", "u", "p", None, 0, "approved", None, None),
        ("r2", "u", "p", None, 6, "approved", None, None),
        ("r3", "u", "p", None, 3, cyr50 + "   ", None, None),
        ("r4", "u", "p", None, None, cyr51, None, None),
    ]
    docs = frame(spark, "review_docs", rows)
    assert sorted(tuple(r) for r in checks.rating_out_of_range(docs).collect()) == [("r1", 0), ("r2", 6)]
    long_ones = [tuple(r) for r in checks.length_violations("review_docs", docs).collect()]
    assert long_ones == [("review_docs", "r4", "moderation_status", 51, 1)]


def test_unique_keys_counts_versions(spark):
    rows = sessions_rows() + [sessions_rows()[0], sessions_rows()[0][:3] + (ts("2026-01-01T11:00:00Z"),) + sessions_rows()[0][4:]]
    got = [tuple(r) for r in checks.duplicate_keys("session_docs", frame(spark, "session_docs", rows)).collect()]
    assert got == [("session_docs", "s1", 3, 2)]


def test_event_parsing_and_reasons(spark):
    # made-up event records covering each date form and each failure
    bodies = [
        '{"event_id":"a","timestamp":"2026-07-03T03:38:11+03:00","event_type":"click"}',
        '{"event_id":"b","timestamp":{"$date":"2026-07-03T00:38:11.500Z"},"event_type":"view","details":"/\\u0416"}',
        '{"event_id":"c","timestamp":{"$date":{"$numberLong":"1782893492689"}},"event_type":"view"}',
        '{"event_id":"d","timestamp":"not a date","event_type":"view"}',
        '{"event_id":"e","timestamp":null,"event_type":"view"}',
        '{"event_id":7,"timestamp":"2026-07-03T00:00:00Z","event_type":"view"}',
        '{"event_id":"g","timestamp":"2026-07-03T00:00:00Z"}',
        '{"event_id":"h","timestamp":"2026-07-03T00:00',
        None,
        "[1,2]",
    ]
    lines = frame(spark, "event_lines", [(i, ts("2026-07-03T00:00:00Z"), b) for i, b in enumerate(bodies)])
    parsed = events.parse_event_lines(lines)
    got = {r.ingest_seq: r for r in parsed.select("ingest_seq", "event_timestamp", "details", events.failure_reason(parsed).alias("reason")).collect()}
    assert got[0].event_timestamp == naive("2026-07-03T00:38:11Z") and got[0].reason is None
    assert got[1].event_timestamp == naive("2026-07-03T00:38:11.500Z") and got[1].details == "/Ж"
    assert got[2].event_timestamp == dt.datetime.fromtimestamp(1782893492.689, dt.timezone.utc).replace(tzinfo=None)
    assert [got[i].reason for i in range(3, 10)] == [
        "bad_timestamp", "no_timestamp", "no_event_id", "no_event_type", "not_object", "not_object", "not_object",
    ]
    types = [tuple(r) for r in checks.value_type_violations(lines).orderBy("ingest_seq").collect()]
    assert types == [(3, "timestamp", '"not a date"'), (5, "event_id", "7")]
    assert events.event_logs(lines).count() == 7


def test_foreign_keys_report_orphans(spark):
    parents = spark.createDataFrame([("s1",)], "session_id string")
    children = spark.createDataFrame([(1, "s1", "/a"), (2, "s2", "/b"), (3, None, "/c")], "id long, session_id string, page_path string")
    found = checks.foreign_key_violations({"user_sessions": parents, "user_session_pages": children})
    assert sorted(tuple(r) for r in found.collect()) == [("user_session_pages", 2, "s2"), ("user_session_pages", 3, None)]
