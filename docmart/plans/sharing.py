"""A copy of the ten tables for analysts who mustn't learn who the users are."""

from __future__ import annotations

import secrets
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.pseudonyms import pseudonym
from docmart.operators.dense_ids import with_dense_id
from docmart.plans import loads
from docmart.plans.quality import read_all
from docmart.session import work_dir
from docmart.sources.warehouse import Warehouse, new_run_id

FREE_TEXTS = ("message_text", "review_text")  # people write about themselves in them


def pseudonymise(tables: dict[str, DataFrame], secret: bytes) -> dict[str, DataFrame]:
    """The tables with pseudonyms for user ids and without free texts.

    The rows of ``user_recommendation_products`` are numbered anew by pseudonym, since their
    old numbers follow the order of the user ids. All other values stay.
    """
    hidden = pseudonym(secret)
    copies = {}
    for name, rows in tables.items():
        rows = rows.drop(*FREE_TEXTS)
        if "user_id" in rows.columns:
            rows = rows.withColumn("user_id", hidden("user_id"))
        if name == "user_recommendation_products":
            order = [F.col("user_id").asc_nulls_first(), F.col("id")]
            rows = with_dense_id(rows, order, "new_id").select(F.col("new_id").alias("id"), "user_id", "product_id")
        copies[name] = rows
    return copies


def pseudonymised_tables(
    spark: SparkSession, data_dir: str, secret: bytes | None = None, target: str | None = None
) -> DataFrame:
    """Write the ten tables to the warehouse ``target`` with pseudonyms in place of user ids.

    Copies under the same ``secret`` can be joined on ``user_id``. It should have 16 random
    bytes at least and is stored nowhere. Without it a new one is drawn and forgotten, so
    that nobody can tell later whose pseudonym is whose.

    Returns per table the rows copied, the distinct pseudonyms among them, and how many rows
    still have a user_id of the original tables (0 if all is well).
    """
    warehouse = Warehouse(spark, target or work_dir(spark, "shared-tables"))
    collections = read_all(spark, data_dir)
    run_id = new_run_id()
    copies = pseudonymise(loads.build_tables(collections), secret or secrets.token_bytes(32))
    loads.write_attempt(warehouse, copies, run_id)
    warehouse.publish(run_id)
    named = [docs.select("user_id") for docs in collections.values() if "user_id" in docs.columns]
    known = reduce(DataFrame.union, named).where("user_id is not null").distinct().withColumn("known", F.lit(True))
    reports = []
    for name in copies:
        rows = spark.read.parquet(warehouse.run_path(name, run_id))
        user_id = F.col("user_id") if "user_id" in rows.columns else F.lit(None).cast("string").alias("user_id")
        reports.append(rows.select(F.lit(name).alias("table_name"), user_id))
    per_user = reduce(DataFrame.union, reports).groupBy("table_name", "user_id").agg(F.count("*").alias("n"))
    report = per_user.join(known, "user_id", "left").groupBy("table_name").agg(
        F.sum("n").alias("rows_copied"),
        F.count("user_id").alias("users"),
        F.sum(F.when(F.col("known"), F.col("n")).otherwise(0)).alias("exposed_rows"),
    )
    tables = spark.createDataFrame([(name,) for name in copies], "table_name string")
    return tables.join(report, "table_name", "left").fillna(0)
