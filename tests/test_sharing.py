"""The pseudonymised copy of the ten tables."""

import os

from pyspark.sql import functions as F

from docmart.functions.pseudonyms import pseudonym
from docmart.plans import loads
from docmart.plans.sharing import pseudonymised_tables
from docmart.schemas import TABLE_ORDER
from docmart.sources.collections import read_collection
from tests.fixtures import write_clean_folder

SECRET = b"made up for this test"


def test_products_are_numbered_by_pseudonym(spark, sf_small, scratch_dir):
    pseudonymised_tables(spark, sf_small, SECRET, scratch_dir)
    copy = loads.read_published_tables(spark, scratch_dir, ["user_recommendation_products"])["user_recommendation_products"]
    rows = copy.orderBy("id").collect()
    assert [r.id for r in rows] == list(range(1, len(rows) + 1))
    assert [r.user_id for r in rows] == sorted(r.user_id for r in rows)
    hidden, listed = pseudonym(SECRET), {}
    docs = read_collection(spark, sf_small, "recommendation_docs").orderBy("last_updated")
    for r in docs.select(hidden("user_id").alias("user_id"), "recommended_products").collect():
        listed.setdefault(r.user_id, []).extend(r.recommended_products or [])
    assert [r.product_id for r in rows] == [p for user in sorted(listed) for p in listed[user]]


def test_secret_stays_secret(spark, scratch_dir):
    write_clean_folder(spark, f"{scratch_dir}/given")
    copy = spark.read.parquet(f"{scratch_dir}/given/session_docs.parquet").select(pseudonym(SECRET)("user_id").alias("u"))
    plan = copy._jdf.queryExecution().toString()
    report = pseudonymised_tables(spark, f"{scratch_dir}/given", SECRET, f"{scratch_dir}/copy")
    for shown in (plan, report._jdf.queryExecution().toString(), str(report.collect())):
        assert SECRET.decode() not in shown and SECRET.hex() not in shown
    for folder, _, files in os.walk(f"{scratch_dir}/copy"):
        for file in files:
            with open(os.path.join(folder, file), "rb") as content:
                assert SECRET not in content.read()


def test_pseudonyms(spark):
    users = spark.createDataFrame([("a",), ("A",), ("a ",), ("é",), ("é",), ("",), (None,), ("a",)], "user_id string")
    first, again, other = (
        [r[0] for r in users.select(pseudonym(s)(F.col("user_id"))).collect()] for s in (SECRET, SECRET, b"another one")
    )
    assert first == again and first[0] == first[7] and first[6] is None
    assert len(set(first) - {None}) == 6 and not set(first[:6]) & set(other[:6])
