"""Reloads publish all tables or none; marts, erasure and upserts behave."""

from docmart.operators import flatten
from docmart.operators.flatten import document_tables
from docmart.plans import loads
from docmart.sources.warehouse import Warehouse
from tests.fixtures import  write_clean_folder


def _result(df):
    return {r.table_name: (r.rows_built, r.rows_visible, r.published) for r in df.collect()}


def test_clean_reload_publishes_then_dirty_reload_keeps_it(spark, scratch_dir, sf_small):
    data = f"{scratch_dir}/clean"
    write_clean_folder(spark, data)
    wh_root = f"{scratch_dir}/wh"
    first = _result(loads.full_reload(spark, data, wh_root))
    assert all(pub for _, _, pub in first.values())
    assert first["user_session_actions"] == (8, 8, True)
    assert first["support_ticket_messages"] == (2, 2, True)
    dirty = _result(loads.full_reload(spark, sf_small, wh_root))
    assert not any(pub for _, _, pub in dirty.values())
    assert dirty["user_sessions"][1] == 5  # readers still see the clean run


def test_resume_after_stopped_attempt(spark, scratch_dir):
    data = f"{scratch_dir}/clean"
    write_clean_folder(spark, data)
    wh_root = f"{scratch_dir}/wh"
    wh = Warehouse(spark, wh_root)
    tables = loads.build_tables(loads.read_all(spark, data))
    wh.write_run("user_sessions", tables["user_sessions"], "00000000000000001-stopped")
    assert loads.unfinished_attempts(spark, wh_root) == ["00000000000000001-stopped"]
    once = _result(loads.resume_full_reload(spark, data, wh_root))
    again = _result(loads.resume_full_reload(spark, data, wh_root))
    assert once == again and once["user_sessions"] == (5, 5, True)
    stopped = spark.read.parquet(f"{wh_root}/reports/stopped_attempts").collect()
    assert [r.stopped_run for r in stopped] == ["00000000000000001-stopped"] * 2


def test_layouts_are_read_from_the_catalog(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    rows = {r.table_name: r for r in loads.cluster_tables_by_key(spark, f"{scratch_dir}/given", f"{scratch_dir}/to", buckets=3).collect()}
    assert rows["support_tickets"].layout == "bucketed 3 by ticket_id; sorted by ticket_id; partitioned by status"
    assert (rows["event_logs"].layout, rows["event_logs"].rows) == ("partitioned by event_date", 2)


def test_refresh_and_erase(spark, scratch_dir):
    data = f"{scratch_dir}/clean"
    write_clean_folder(spark, data)
    wh_root = f"{scratch_dir}/wh"
    loads.full_reload(spark, data, wh_root).collect()
    mart = {r.user_id: r for r in loads.refresh_user_activity(spark, wh_root).collect()}
    assert mart["u1"].total_actions == 5 and mart["u2"].most_common_action == "unknown"
    erased = {r.table_name: tuple(r)[1:] for r in loads.run_erase_user(spark, wh_root, "u1").collect()}
    assert erased["user_sessions"] == (5, 2, 3)
    assert erased["user_session_actions"] == (8, 5, 3)
    assert erased["support_ticket_messages"] == (2, 2, 0)
    second = {r.table_name: r.rows_removed for r in loads.run_erase_user(spark, wh_root, "u1").collect()}
    assert set(second.values()) == {0}


def test_upsert_is_order_free(spark, scratch_dir, sf_small):
    a = loads.upsert_ticket_versions(spark, sf_small, batches=1, root=f"{scratch_dir}/a")
    b = loads.upsert_ticket_versions(spark, sf_small, batches=4, root=f"{scratch_dir}/b")
    cols = ["ticket_id", "updated_at", "status", "resolution_time_minutes"]
    assert a.select(cols).exceptAll(b.select(cols)).count() == 0
    assert a.count() == a.select("ticket_id").distinct().count()
