"""The checks of a load, which share their passes, against the single checks."""

from pyspark.sql import functions as F

from docmart.operators import checks
from docmart.operators.events import parse_event_lines
from docmart.plans import loads
from docmart.plans.quality import read_all
from docmart.sources.warehouse import write_counted


def test_one_pass_finds_what_the_single_checks_find(spark, sf_small):
    for name, docs in read_all(spark, sf_small).items():
        found = {tuple(r) for r in checks.sum_problems(checks.document_problems(name, docs)).collect()}
        missing = checks.required_field_violations(name, docs).collect()
        too_long = checks.length_violations(name, docs).collect()
        assert found == {("required_fields", r.doc_key, r.field, None, r.occurrences) for r in missing} | {
            ("length_limits", r.doc_key, r.field, r.max_length, r.occurrences) for r in too_long
        }


def test_events_are_parsed_once(spark, sf_small):
    lines = read_all(spark, sf_small)["event_lines"]
    stored = loads.store_parsed_events(lines)
    assert parse_event_lines(stored) is stored
    assert sorted(map(repr, stored.collect())) == sorted(map(repr, parse_event_lines(lines).collect()))


def test_rows_are_counted_while_they_are_written(spark, scratch_dir):
    rows = F.count(F.lit(1)).alias("rows")
    assert write_counted(spark.range(1000).repartition(7), f"{scratch_dir}/some", rows) == {"rows": 1000}
    assert write_counted(spark.range(0), f"{scratch_dir}/none", rows) == {"rows": 0}
    assert write_counted(spark.range(9).where("id > 9"), f"{scratch_dir}/filtered", rows) == {"rows": 0}
    assert write_counted(spark.createDataFrame([], "a int"), f"{scratch_dir}/empty", rows) == {"rows": 0}
