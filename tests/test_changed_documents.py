"""Loads of changed documents give the tables of a full load, and write only what they must."""

import pytest
from pyspark.sql import functions as F

from docmart.plans import loads
from docmart.plans.changed_documents import load_changed_documents
from docmart.schemas import FOREIGN_KEYS, TABLE_ORDER, TABLE_SCHEMAS
from docmart.sources.warehouse import Warehouse, new_run_id
from tests.fixtures import write_clean_folder


def _contents(wh):
    """Rows of the ten tables without child ids, sorted."""
    tables = loads.read_attempt(wh, wh.published_run())
    return {name: sorted(map(repr, (r[1:] if name in FOREIGN_KEYS else r for r in map(tuple, t.collect())))) for name, t in tables.items()}


def _quarantined(rows):
    return sorted((r.collection, str(r.doc_key), sorted(r.rules), r.document) for r in rows.collect())


def _by_table(result):
    return {r.table_name: tuple(r)[1:] for r in result.collect()}


def test_equals_a_full_load_after_changes(spark, scratch_dir, sf_small):
    later = loads.read_all(spark, sf_small)
    sessions = later["session_docs"]
    changed = F.col("session_id").endswith("7")
    earlier = later | {
        "session_docs": sessions.where(~F.col("session_id").endswith("3")).withColumn("actions", F.when(~changed, F.col("actions"))),
        "event_lines": later["event_lines"].where("ingest_seq % 5 != 0"),
        "review_docs": later["review_docs"].unionByName(later["review_docs"].limit(3).withColumn("rating", F.lit(9))),
    }
    wh, whole = Warehouse(spark, f"{scratch_dir}/wh"), Warehouse(spark, f"{scratch_dir}/whole")
    load_changed_documents(wh, earlier, buckets=4)
    before = _contents(wh)
    result = _by_table(load_changed_documents(wh, later, buckets=4))
    loads.load_valid_documents(whole, later, new_run_id())
    after = _contents(wh)
    assert after == _contents(whole)
    for name, (rows_before, added, removed, rows_after) in result.items():
        assert (rows_before, rows_after) == (len(before[name]), len(after[name]))
        assert rows_after == rows_before + added - removed
    assert result["user_session_actions"][1] > 0 and result["support_tickets"][1:3] == (0, 0)
    names = [f"quarantine_{name}" for name in later]
    schema = spark.read.parquet(f"{whole.root}/quarantine").drop("run_id").schema
    kept = [r for name in names for r in _quarantined(wh.read_published(name, schema))]
    assert sorted(kept) == _quarantined(spark.read.parquet(f"{whole.root}/quarantine"))
    for child in FOREIGN_KEYS:
        ids = wh.read_published(child, TABLE_SCHEMAS[child]).agg(F.count("id"), F.count_distinct("id")).first()
        assert ids[0] == ids[1]
    again = _by_table(load_changed_documents(wh, later, buckets=4))
    assert all(row[1:3] == (0, 0) for row in again.values())


def test_follows_a_reload_without_checksums_and_empty_collections(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    given = loads.read_all(spark, f"{scratch_dir}/given")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    loads.load_valid_documents(wh, given, new_run_id())
    same = _by_table(load_changed_documents(wh, given))
    assert same["user_session_actions"] == (8, 0, 0, 8)
    emptied = _by_table(load_changed_documents(wh, {name: docs.limit(0) for name, docs in given.items()}))
    assert all((added, after) == (0, 0) and before == removed for before, added, removed, after in emptied.values())


@pytest.fixture()
def stored_shop(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    wh = Warehouse(spark, f"{scratch_dir}/wh")
    load_changed_documents(wh, loads.read_all(spark, f"{scratch_dir}/given"))
    return wh


def test_erasing_a_user_writes_only_their_buckets(spark, stored_shop):
    before = stored_shop.published_run()
    erased = _by_table(loads.run_erase_user(spark, stored_shop.root, "u3"))
    assert erased["user_sessions"] == (5, 1, 4) and erased["user_session_actions"] == (8, 3, 5)
    wh = Warehouse(spark, stored_shop.root)
    old, new = ({t: wh.parts(t, run).stored_in for t in TABLE_ORDER} for run in (before, wh.published_run()))
    rewritten = {t: {b for b in old[t] if new[t].get(b) != old[t][b]} for t in TABLE_ORDER}
    assert {t: len(b) for t, b in rewritten.items() if b} == {
        "user_sessions": 1, "user_session_actions": 1, "support_tickets": 2,
    }
    # the load before can still be restored
    assert loads.restore_previous_load(spark, wh.root)["user_sessions"].count() == 5
