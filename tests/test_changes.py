"""Changed sessions, altered copies and restored loads. All rows are made up for the tests."""

import random
from datetime import timedelta

import pytest
from pyspark.sql import functions as F
from docmart.operators.compare import differing_keys, surplus_rows
from docmart.plans import loads
from docmart.plans.reports import ACTIVE_USERS_ANY_PERIOD_SQL, TICKET_HISTORY_SQL, active_users_any_period, ticket_history
from docmart.schemas import TABLE_ORDER
from docmart.sources.collections import collection_path
from docmart.sources.warehouse import Warehouse
from tests.compare import assert_same_rows
from tests.fixtures import frame, ts, write_clean_folder


def random_sessions(drawn, n):
    start = ts("2026-01-01T00:00:00Z")
    return [
        (f"s{i}", drawn.choice([None, "u1", "u2", *(f"v{k}" for k in range(12))]), start + timedelta(minutes=drawn.randrange(9999)),
         start + timedelta(minutes=drawn.randrange(9999)), None, drawn.choices(["/a", "/b", None], k=2), drawn.choices(["x", "y"], k=drawn.randrange(3)))
        for i in range(n)
    ]


def test_differing_keys(spark):
    original = [("same", 1), ("same", 1), ("null", None), ("gone", 1), ("fewer", 1), ("fewer", 1), ("swapped", 1), ("swapped", 2), (None, 1), ("É", 3)]
    copy = [("same", 1), ("same", 1), ("null", 0), ("fewer", 1), ("swapped", 2), ("swapped", 1), (None, 2), ("É", 3), ("new", None)]
    frames = [spark.createDataFrame(rows, "key string, value int") for rows in (original, copy)]
    found = {r.key_value: tuple(r)[1:] for r in differing_keys(*frames, "key").collect()}
    assert found == {"null": (1, 1, "changed"), "gone": (1, 0, "missing"), "fewer": (2, 1, "changed"), None: (1, 1, "changed"), "new": (0, 1, "extra")}
    surplus = {(r.key, r.value): r.surplus for r in surplus_rows(*frames).collect()}
    assert surplus == {("null", None): -1, ("null", 0): 1, ("gone", 1): -1, ("fewer", 1): -1, (None, 1): -1, (None, 2): 1, ("new", None): 1}


def test_one_changed_value_among_many(spark):
    original = spark.range(300_000).select(F.format_string("k%d", "id").alias("key"), (F.col("id") % 7).alias("value"))
    copy = original.withColumn("value", F.when(F.col("key") == "k123456", 99).otherwise(F.col("value")))
    assert [tuple(r) for r in differing_keys(original, copy, "key").collect()] == [("k123456", 1, 1, "changed")]


def test_previous_load_comes_back(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/a")
    root = f"{scratch_dir}/warehouse"
    with pytest.raises(ValueError):
        loads.restore_previous_load(spark, root)
    loads.full_reload(spark, f"{scratch_dir}/a", root)
    good = {t: sorted(map(str, rows.collect())) for t, rows in loads.read_published_tables(spark, root, list(TABLE_ORDER)).items()}
    with pytest.raises(ValueError):
        loads.restore_previous_load(spark, root)
    emptied = {name: rows.limit(0) for name, rows in loads.read_all(spark, f"{scratch_dir}/a").items()}
    loads.load_valid_documents(Warehouse(spark, root), emptied, "emptied")
    assert all(rows.isEmpty() for rows in loads.read_published_tables(spark, root, list(TABLE_ORDER)).values())
    loads.restore_previous_load(spark, root)
    assert good == {t: sorted(map(str, rows.collect())) for t, rows in loads.read_published_tables(spark, root, list(TABLE_ORDER)).items()}
    with pytest.raises(ValueError):
        loads.restore_previous_load(spark, root)


def test_periods_and_histories_equal_their_sql(spark, sf_small, scratch_dir):
    assert assert_same_rows(active_users_any_period(spark, sf_small), ACTIVE_USERS_ANY_PERIOD_SQL, sf_small) > 1000
    assert assert_same_rows(ticket_history(spark, sf_small), TICKET_HISTORY_SQL, sf_small) > 100
    frame(spark, "session_docs", []).write.parquet(collection_path(scratch_dir, "session_docs"))
    assert active_users_any_period(spark, scratch_dir).isEmpty()
