"""Dense ids: gap-free, in key order, arrays contiguous, layout independent."""

import itertools
import os

from pyspark.sql import functions as F

from docmart.operators import flatten
from docmart.sources.collections import read_collection
from tests.fixtures import frame, ts


def test_recommendation_ids_follow_key_then_position(spark):
    docs = frame(spark, "recommendation_docs", [("u2", ["p9", "p1"], ts("2026-01-01T00:00:00Z")), ("u1", ["p5"], None)])
    got = [tuple(r) for r in flatten.user_recommendation_products(docs).orderBy("id").collect()]
    assert got == [(1, "u1", "p5"), (2, "u2", "p9"), (3, "u2", "p1")]


def test_null_and_empty_arrays_give_no_rows_but_null_elements_do(spark):
    docs = frame(spark, "review_docs", [
        ("r1", "u", "p", None, 3, "pending", None, None),
        ("r2", "u", "p", None, 3, "pending", [], None),
        ("r3", "u", "p", None, 3, "pending", [None, "spam_suspected"], None),
    ])
    got = [tuple(r) for r in flatten.moderation_queue_flags(docs).orderBy("id").collect()]
    assert got == [(1, "r3", None), (2, "r3", "spam_suspected")]


def test_pages_law_and_density_on_odd_rows(spark):
    docs = read_collection(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"), "session_docs")
    pages = flatten.user_session_pages(docs)
    stats = pages.agg(F.min("id"), F.max("id"), F.count("*"), F.count_distinct("id")).first()
    expected = docs.agg(F.sum(F.coalesce(F.size("pages_visited"), F.lit(0)))).first()[0]
    assert stats[0] == 1 and stats[1] == stats[2] == stats[3] == expected
    # regrouping by key in id order rebuilds the concatenated arrays
    rebuilt = pages.groupBy("session_id").agg(F.sort_array(F.collect_list(F.struct("id", "page_path"))).alias("l"))
    per_key = {r.session_id: [x.page_path for x in r.l] for r in rebuilt.collect()}
    arrays = {}
    for r in docs.select("session_id", "pages_visited").collect():
        arrays.setdefault(r.session_id, []).append(r.pages_visited or [])
    for key, got in per_key.items():
        parts = arrays[key]
        assert any(
            [x for a in order for x in a] == got for order in itertools.permutations(parts)
        ), key


def test_ids_do_not_depend_on_partitioning(spark):
    docs = read_collection(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), "ticket_docs")
    first = {tuple(r) for r in flatten.support_ticket_messages(docs).collect()}
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        second = {tuple(r) for r in flatten.support_ticket_messages(docs.repartition(5)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert first == second


def test_sessions_without_an_end_date_have_no_duration(spark):
    ends = [ts("9999-12-31T00:00:00Z"), ts("2026-01-01T00:01:00Z")]
    rows = [(f"s{i}", "u1", ts("2026-01-01T00:00:00Z"), end, None, None, None) for i, end in enumerate(ends)]
    found = flatten.user_sessions(frame(spark, "session_docs", rows)).collect()
    assert [str(r.session_duration_minutes) for r in found] == ["None", "1.00"]
