"""Reading the document store's JSON exports. All documents are made up for the tests."""

import json

from docmart.plans import loads
from docmart.plans.imports import import_exports, rejected_path
from docmart.schemas import COLLECTION_SCHEMAS
from docmart.sources.collections import collection_path, export_path, read_collection
from tests.fixtures import  ts, write_clean_folder

LINES = [
    '{"_id": {"$oid": "5f1"}, "ticket_id": "t1", "user_id": "ü1", "status": "open", "extra": [1, {"a": 2}],'
    ' "messages": [null, {"sender": "user", "message": "{\\"$date\\": 1}\\n\\"quoted\\"",'
    ' "timestamp": {"$date": {"$numberLong": "1767225600001"}}}, {"message": null}],'
    ' "created_at": {"$date": "2026-01-01T03:00:00.001+03:00"}, "updated_at": "2026-01-01T00:00:00Z"}',
    '{"ticket_id": "t2", "messages": [], "created_at": {"$date": "soon"}, "updated_at": {"$date": 1767225600001}}',
    "{}",
    '  {"ticket_id": 7, "messages": "none"}  ',
]
BROKEN = ['{"ticket_id": "t3", "user', "[]", "null", "", '{"ticket_id": "t4"} {"ticket_id": "t5"}', "[{}]", '"text"']


def write_lines(spark, path, lines):
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)


def test_all_forms_are_decoded_and_broken_lines_kept(spark, scratch_dir):
    write_lines(spark, export_path(scratch_dir, "ticket_docs"), LINES + BROKEN)
    counts = import_exports(spark, scratch_dir, f"{scratch_dir}/typed", ["ticket_docs"]).collect()
    assert [tuple(r) for r in counts] == [("ticket_docs", len(LINES + BROKEN), len(LINES), len(BROKEN))]
    stored = spark.read.parquet(collection_path(f"{scratch_dir}/typed", "ticket_docs"))
    assert stored.schema == COLLECTION_SCHEMAS["ticket_docs"]
    rows = {r.ticket_id: r for r in stored.collect()}
    moment = ts("2026-01-01T00:00:00.001Z").replace(tzinfo=None)
    first = rows["t1"]
    assert (first.user_id, first.status, first.issue_type, first.created_at) == ("ü1", "open", None, moment)
    assert first.messages == [None, ("user", '{"$date": 1}\n"quoted"', moment), (None, None, None)]
    assert (rows["t2"].messages, rows["t2"].created_at, rows["t2"].updated_at) == ([], None, moment)
    assert rows["7"].messages is None and set(rows) == {"t1", "t2", "7", None}
    rejected = spark.read.parquet(rejected_path(f"{scratch_dir}/typed"))
    assert sorted(r.line for r in rejected.where("collection = 'ticket_docs'").collect()) == sorted(BROKEN)


def test_whole_numbers(spark, scratch_dir):
    ratings = ["5", "5.0", "4.5", '{"$numberInt": "5"}', '{"$numberLong": "5"}', '{"$numberDouble": "5.0"}', '"five"', "99999999999"]
    write_lines(spark, export_path(scratch_dir, "review_docs"), [f'{{"review_id": "{i}", "rating": {r}}}' for i, r in enumerate(ratings)])
    found = {int(r.review_id): r.rating for r in read_collection(spark, scratch_dir, "review_docs").collect()}
    assert [found[i] for i in range(len(ratings))] == [5, 5, None, 5, 5, 5, None, None]


def test_reload_reads_exports_in_place_of_tables(spark, scratch_dir):
    tables, exports = f"{scratch_dir}/tables", f"{scratch_dir}/exports"
    write_clean_folder(spark, tables)
    for name in COLLECTION_SCHEMAS:
        docs = read_collection(spark, tables, name)
        lines = [json.dumps(json.loads(r[0])) for r in docs.selectExpr("to_json(struct(*))").collect()]
        write_lines(spark, export_path(exports, name), [*lines, "[]"])
    expected = loads.full_reload(spark, tables, f"{scratch_dir}/a").collect()
    assert sorted(loads.full_reload(spark, exports, f"{scratch_dir}/b").collect()) == sorted(expected)
    assert all(r.published for r in expected)
    for name, rows in loads.read_published_tables(spark, f"{scratch_dir}/a", list(loads.TABLE_ORDER)).items():
        assert rows.exceptAll(loads.read_published_tables(spark, f"{scratch_dir}/b", [name])[name]).isEmpty()
    lines = spark.read.parquet(f"{scratch_dir}/b/reports/unreadable_lines").collect()
    assert sorted((r.collection, r.line) for r in lines) == sorted((name, "[]") for name in COLLECTION_SCHEMAS)
