"""Each clause of the user, ticket and event reports, on rows made to tell it apart."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from docmart.operators import events, reports
from docmart.plans.quality import late_events_report
from docmart.session import in_small_tasks
from tests.fixtures import frame, ts


def _at(day, time="00:00:00"):
    return ts(f"2026-01-{day:02d}T{time}Z")


def _rows(df):
    """All rows as tuples, timestamps as text."""
    times = {f.name for f in df.schema if f.dataType.typeName() == "timestamp"}
    return {tuple(r) for r in df.select(*(F.col(c).cast("string").alias(c) if c in times else c for c in df.columns)).collect()}


def _ticket(key, status, updated, messages=None, created=1, user="u1"):
    return (key, user, status, "refund", messages, _at(created), None if updated is None else _at(updated))


def test_status_transitions(spark):
    said = [("user", "hello", _at(1))]
    tickets = frame(spark, "ticket_docs", [
        _ticket("t1", "open", 1), _ticket("t1", "open", 1), _ticket("t1", "closed", 2), _ticket("t1", "open", 3), _ticket("t1", "closed", 4),
        _ticket("t2", "open", 1), _ticket("t2", "closed", 1, said),  # more messages come later
        _ticket("t3", "open", 1), _ticket("t3", "closed", 1), _ticket("t3", "open", 5),  # no order: skipped
        _ticket("t4", "open", 1), _ticket("t4", None, 2), _ticket("t4", "Open", 3), _ticket("t4", "closed", None),
    ])
    assert _rows(reports.ticket_status_transitions(tickets)) == {
        ("open", "closed", 3, 2), ("closed", "open", 1, 1), ("open", None, 1, 1), (None, "Open", 1, 1),
    }


def test_profiles_join_all_collections(spark):
    sessions = frame(spark, "session_docs", [
        ("s1", "u1", _at(1), _at(1), None, None, None), ("s1", "u1", _at(1), _at(1), None, None, None),
        ("s2", "U1", _at(1), None, None, None, None), ("s3", None, _at(1), _at(9), None, None, None),
    ])
    tickets = frame(spark, "ticket_docs", [_ticket("t1", "open", 2), _ticket("t1", "closed", 3)])
    review = lambda key, user, rating, day: (key, user, "p1", None, rating, "approved", None, _at(day))
    reviews = frame(spark, "review_docs", [
        review("r1", "u1", 5, 4), review("r1", "u1", 5, 4), review("r2", "u1", 4, 1), review("r3", "u1", 4, 1),
        review("r4", "u1", 9, 1), review("r5", "u2", None, 6),
    ])
    lists = frame(spark, "recommendation_docs", [("u1", ["p1", None, "p1"], _at(1)), ("u1", ["p2"], None), ("u3", None, None)])
    assert _rows(reports.user_profile_summary(sessions, tickets, reviews, lists)) == {
        ("u1", 2, 1, 1, 4, Decimal("4.33"), 2, "2026-01-04 00:00:00"),
        ("U1", 1, 1, 0, 0, None, 0, None),
        ("u2", 0, 0, 0, 1, None, 0, "2026-01-06 00:00:00"),
        ("u3", 0, 0, 0, 0, None, 0, None),
    }


def test_hit_rate_counts_later_visits_only(spark):
    lists = frame(spark, "recommendation_docs", [
        ("u1", ["old"], _at(1)), ("u1", ["a", "b", "b", None, "c", "d"], _at(2)), ("u2", [None], _at(2)), ("u3", ["a"], None),
    ])
    visit = lambda user, start, *pages: ("s", user, start, None, None, list(pages), None)
    sessions = frame(spark, "session_docs", [
        visit("u1", _at(3), "/products/a", "/products/a", "/products/b?x=1", "/Products/c"),
        visit("u1", _at(4), "/products/a", "/products/old", None),
        visit("u1", _at(2), "/products/d"),  # not after the list
        visit("u2", _at(3), "/products/c"),
    ])
    assert _rows(reports.recommendation_hit_rate(lists, sessions)) == {("u1", 4, 1, 0.25), ("u2", 0, 0, None)}


def test_replies_and_threads_of_current_versions(spark):
    # chat messages made up for this test
    thread = [
        ("user", "Привет", _at(1, "10:00:00")), ("Support", "no", _at(1, "10:00:01")), ("support", None, None),
        ("support", "ok", _at(1, "10:07:00")), ("support", "again", _at(1, "10:05:00.300")), (None, "?", None),
    ]
    tickets = frame(spark, "ticket_docs", [
        _ticket("t1", "open", 2, thread[:1]), _ticket("t1", "closed", 3, thread), _ticket("t2", "open", 1),
        _ticket("t3", "open", 1, [("support", "early", _at(1))], created=2),
    ])
    assert _rows(reports.ticket_first_response(tickets)) == {
        ("t1", "refund", "closed", "2026-01-01 10:05:00.3", Decimal("605.01")),
        ("t2", "refund", "open", None, None),
        ("t3", "refund", "open", "2026-01-01 00:00:00", Decimal("-1440.00")),
    }
    assert _rows(reports.ticket_conversation_stats(tickets)) == {
        ("t1", 6, 1, 3, 2, Decimal("7.00"), 16),
        ("t2", 0, 0, 0, 0, None, 0),
        ("t3", 1, 0, 1, 0, Decimal("0.00"), 5),
    }


def _event(key, time, kind="view", details=None):
    page = "" if details is None else f',"details":"{details}"'
    return f'{{"event_id":"{key}","timestamp":"2026-01-{time}Z","event_type":"{kind}"{page}}}'


def test_events_by_day_and_late_ones(spark, scratch_dir):
    arrived = _at(2, "12:00:00")
    lines = frame(spark, "event_lines", [
        (2, arrived, _event("a", "01T23:59:59", details="/x")),
        (1, arrived, _event("a", "02T11:30:00", details="/y")),  # arrived first
        (3, arrived, _event("b", "02T11:00:00", details="/y")),  # an hour, not over it
        (4, arrived, _event("c", "02T12:00:00.500")),  # half a second early counts as none
        (5, arrived, _event("d", "02T12:00:02", "View")),
        (6, arrived, _event("e", "02T10:59:59")),
        (7, arrived, "no event"),
    ])
    kept = events.first_arrivals(events.well_formed_events(lines))
    day = dt.date(2026, 1, 2)
    assert _rows(reports.event_type_daily_counts(kept)) == {(day, "view", 4, 1), (day, "View", 1, 0)}
    lines.write.parquet(f"{scratch_dir}/event_lines.parquet")
    late = late_events_report(spark, scratch_dir).select("ingest_seq", "event_id", "lag_seconds", "kind")
    assert _rows(late) == {(2, "a", 43201, "late"), (5, "d", -2, "early"), (6, "e", 3601, "late")}


def test_tasks_stay_small_as_rows_grow(spark):
    tasks = [in_small_tasks(spark.range(n), "id", size=100).rdd.getNumPartitions() for n in (1_000, 4_000)]
    assert tasks == [10, 40]


def test_sessions_without_id_or_user_count_as_visits_only(spark):
    docs = spark.createDataFrame(
        [("s1", "u1", ["/a", "/a", None]), ("s1", "u2", ["/a"]), (None, None, ["/a", "/b"]), ("s2", "u1", None)],
        "session_id string, user_id string, pages_visited array<string>",
    )
    got = {tuple(r) for r in reports.page_popularity(docs).collect()}
    assert got == {("/a", 4, 1, 2), ("/b", 1, 0, 0)}


def test_profiles_count_values_without_copying_rows(spark):
    """Distinct counts of several columns would copy every row for each of them."""
    parts = [frame(spark, name, []) for name in ("session_docs", "ticket_docs", "review_docs", "recommendation_docs")]
    plan = reports.user_profile_summary(*parts)._jdf.queryExecution().sparkPlan().toString()
    assert "Expand" not in plan
