"""Small hand-made collections with the cases the real data rarely has."""

from __future__ import annotations

import datetime as dt

from docmart.schemas import COLLECTION_SCHEMAS

UTC = dt.timezone.utc


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text.replace("Z", "+00:00")).astimezone(UTC)


def sessions_rows():
    return [
        ("s1", "u1", ts("2026-01-01T10:00:00Z"), ts("2026-01-01T10:30:00Z"), "web",
         ["/home", "/cart", "/home"], ["search", "login"]),
        ("s2", "u1", ts("2026-01-01T10:05:00Z"), ts("2026-01-01T10:06:00.300Z"), None,
         ["/home"], ["search", "login", "add_to_cart"]),
        ("s3", "u2", ts("2026-01-02T09:00:00Z"), ts("2026-01-02T09:00:20Z"), None, [], []),
        ("s4", "u2", ts("2026-01-02T09:10:00Z"), ts("2026-01-02T09:10:20Z"), None, None, None),
        ("s5", "u3", ts("2026-01-03T12:00:00Z"), ts("2026-01-03T11:58:30Z"), None, None,
         ["login", "search", "search"]),
    ]


def tickets_rows():
    def msg(s, m, t):
        return (s, m, ts(t))

    return [
        ("t1", "u1", "open", "payment",
         [msg("user", "Оплата не прошла", "2026-01-01T08:05:00Z"), msg("support", "Проверяем", "2026-01-01T08:10:00Z")],
         ts("2026-01-01T08:00:00Z"), ts("2026-01-01T08:10:00Z")),
        ("t2", "u2", "open", "payment", [], ts("2026-01-02T08:00:00Z"), ts("2026-01-02T08:05:15Z")),
        ("t3", "u9", "closed", "payment", None, ts("2026-01-03T08:00:00Z"), ts("2026-01-04T09:00:00Z")),
        ("t4", "u1", "escalated", "refund", None, ts("2026-01-05T08:00:00Z"), ts("2026-01-05T08:00:00Z")),
        ("t5", "u3", "in_progress", "refund", None, ts("2026-01-06T08:00:00Z"), ts("2026-01-06T12:00:00+03:00")),
        ("t6", "u3", "resolved", "account", None, ts("2026-01-07T08:00:00Z"), ts("2026-01-07T08:00:40Z")),
    ]


def frame(spark, name, rows):
    return spark.createDataFrame(rows, COLLECTION_SCHEMAS[name])


def write_clean_folder(spark, folder: str) -> None:
    """A data folder of five small collections that pass every check."""
    frame(spark, "session_docs", sessions_rows()).write.mode("overwrite").parquet(f"{folder}/session_docs.parquet")
    frame(spark, "ticket_docs", tickets_rows()).write.mode("overwrite").parquet(f"{folder}/ticket_docs.parquet")
    frame(spark, "recommendation_docs", [
        ("u2", ["p9", "p1"], ts("2026-01-01T00:00:00Z")),
        ("u1", ["p5"], ts("2026-01-01T00:00:00Z")),
    ]).write.mode("overwrite").parquet(f"{folder}/recommendation_docs.parquet")
    frame(spark, "review_docs", [
        ("r1", "u1", "p1", None, 1, "approved", [], ts("2026-01-01T00:00:00Z")),
        ("r2", "u2", "p1", "Хорошо", 5, "pending", ["spam_suspected"], ts("2026-01-02T00:00:00Z")),
    ]).write.mode("overwrite").parquet(f"{folder}/review_docs.parquet")
    frame(spark, "event_lines", [
        (1, ts("2026-01-01T00:00:01Z"), '{"event_id":"e1","timestamp":"2026-01-01T00:00:00Z","event_type":"click"}'),
        (2, ts("2026-01-01T00:00:02Z"), '{"event_id":"e2","timestamp":{"$date":{"$numberLong":"1767225600000"}},"event_type":"view","details":"/home"}'),
    ]).write.mode("overwrite").parquet(f"{folder}/event_lines.parquet")
