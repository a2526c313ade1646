"""Reports over small hand-made rows whose answers can be counted by eye."""

import datetime as dt

from docmart.operators.checks import value_type_violations
from docmart.operators.reports import also_viewed_products, ticket_backlog_daily
from tests.fixtures import frame, ts


def test_backlog_counts_current_versions_by_day(spark):
    at = lambda day: ts(f"2026-01-0{day}T23:30:00Z")
    tickets = frame(spark, "ticket_docs", [
        ("t1", "u1", "open", "refund", None, at(1), at(1)),
        ("t1", "u1", "closed", "refund", None, at(1), at(3)),  # the later version counts
        ("t2", "u1", "resolved", "refund", None, at(2), at(1)),  # updated before it was made
        ("t3", "u1", "Resolved", "refund", None, at(2), at(4)),  # not the exact status
        ("t4", "u1", "closed", None, None, at(2), None),
        ("t5", "u1", "closed", "refund", None, None, at(2)),
    ])
    day = lambda n: dt.date(2026, 1, n)
    assert {tuple(r) for r in ticket_backlog_daily(tickets).collect()} == {
        (day(1), "refund", 1, 0, 1),
        (day(2), "refund", 2, 1, 2),
        (day(3), "refund", 0, 1, 1),
        (day(2), None, 1, 1, 0),
    }


def test_also_viewed_ranks_by_overlap(spark):
    page = lambda n: f"/products/prod_{n:05d}"
    baskets = [[1, 2]] * 3 + [[1, 2, 3]] + [[1, 3]] * 3 + [[4, 1]] * 2 + [[3]]
    rows = [(f"s{i}", [page(n) for n in basket] + [page(1) + "?from=mail", None]) for i, basket in enumerate(baskets)]
    rows += [rows[0], ("s99", None)]  # a repeated row changes nothing
    found = also_viewed_products(spark.createDataFrame(rows, "session_id string, pages_visited array<string>"))
    assert sorted(map(tuple, found.collect())) == [
        ("prod_00001", 1, "prod_00002", 4, 4 / 9),
        ("prod_00001", 2, "prod_00003", 4, 4 / 10),
        ("prod_00002", 1, "prod_00001", 4, 4 / 9),
        ("prod_00003", 1, "prod_00001", 4, 4 / 10),
    ]


def test_bad_values_are_reported_as_written(spark):
    # faulty event records, made up for this test
    bodies = [
        '{"event_id": 1.50, "timestamp" : {"b": 1, "a": 1e3} , "event_type":"x,}"}',
        '{"event_id": "a", "details": [ 1,2 ], "details": 12.0, "timestamp":"not a date"}',
    ]
    lines = frame(spark, "event_lines", [(i, ts("2026-01-01T00:00:00Z"), b) for i, b in enumerate(bodies)])
    assert {tuple(r) for r in value_type_violations(lines).collect()} == {
        (0, "event_id", "1.50"),
        (0, "timestamp", '{"b": 1, "a": 1e3}'),
        (1, "details", "12.0"),
        (1, "timestamp", '"not a date"'),
    }
