"""Setting up a demo shop, and tables that SQL finds by name."""

from docmart.plans.setup import create_named_tables, set_up_demo_shop
from docmart.schemas import COLLECTION_SCHEMAS
from docmart.sources.collections import collection_path
from tests.fixtures import frame, write_clean_folder


def test_demo_shop_passes_all_checks_and_is_published(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    rows = {r.table_name: r for r in set_up_demo_shop(spark, f"{scratch_dir}/given", f"{scratch_dir}/demo").collect()}
    assert len(rows) == 12 and all(r.published for r in rows.values())
    for parent, documents in {"user_sessions": 5, "event_logs": 2, "support_tickets": 6,
                              "user_recommendations": 2, "moderation_queue": 2}.items():
        assert rows[parent].documents == rows[parent].rows_visible == documents
    assert 2 * 5 <= rows["user_session_pages"].rows_visible <= 6 * 5


def test_named_tables_are_typed_filled_and_replaced(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    first = create_named_tables(spark, f"{scratch_dir}/given", f"{scratch_dir}/a", "shop_test").collect()
    assert all(r.null_values == 0 for r in first if r.required)
    assert spark.sql("SELECT count(*) FROM shop_test.user_sessions").first()[0] == 5
    again = create_named_tables(spark, f"{scratch_dir}/given", f"{scratch_dir}/b", "shop_test").collect()
    assert sorted(first) == sorted(again)
    for name in COLLECTION_SCHEMAS:
        frame(spark, name, []).write.parquet(collection_path(f"{scratch_dir}/none", name))
    empty = create_named_tables(spark, f"{scratch_dir}/none", f"{scratch_dir}/c", "shop_test").collect()
    assert sorted(r[:5] for r in empty) == sorted(r[:5] for r in first)
    assert {r.rows_stored for r in empty} == {0}
