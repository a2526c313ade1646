"""Bring the stored user activity mart up to date after a reload of sessions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.digests import checksums
from docmart.operators.marts import user_activity_from_documents
from docmart.sources.warehouse import Warehouse, new_run_id

_MART, _STATE = "user_activity_mart", "user_checksums"
_STATE_COLUMNS = "user_id string, n_rows long, sum_a decimal(30,0), sum_b decimal(30,0)"


def refresh_changed_users(spark: SparkSession, sessions: DataFrame, root: str) -> DataFrame:
    """Make the mart under ``root`` that of ``sessions``, and return the rows that differ.

    The mart is stored with a checksum of each user's sessions. Users whose checksum is still
    the same keep their row; only the others are computed again. So earlier sessions needn't
    be kept. Mart and checksums are published together or not at all.

    Returns user_id, change ('added', 'removed' or 'changed') and the new values, null if
    removed. Null is one user.
    """
    wh = Warehouse(spark, root, kind="mart")
    run_id = new_run_id()
    wh.write_run(_STATE, sessions.groupBy("user_id").agg(*checksums(sessions.schema)).select(
        "user_id", "n_rows", *(F.col(c).cast("decimal(30,0)").alias(c) for c in ("sum_a", "sum_b"))
    ), run_id)
    state = spark.read.schema(_STATE_COLUMNS).parquet(wh.run_path(_STATE, run_id))
    known = wh.read_published(_STATE, state.schema)
    # a user is touched unless both states have the same row
    touched = state.withColumn("n", F.lit(1)).unionByName(known.withColumn("n", F.lit(-1)))
    touched = touched.groupBy(state.columns).agg(F.sum("n").alias("n")).where("n != 0").select("user_id").distinct()
    wh.write_run("touched_users", touched, run_id)
    touched = spark.read.schema("user_id string").parquet(wh.run_path("touched_users", run_id)).withColumnRenamed("user_id", "of")

    def of_touched(rows: DataFrame, how: str) -> DataFrame:
        return rows.join(touched, rows.user_id.eqNullSafe(touched.of), how)

    fresh = user_activity_from_documents(of_touched(sessions, "left_semi"))
    stored = wh.read_published(_MART, fresh.schema)
    wh.write_run(_MART, of_touched(stored, "left_anti").unionByName(fresh), run_id)
    wh.publish(run_id)
    return _changes(of_touched(stored, "left_semi"), of_touched(wh.read_published(_MART, fresh.schema), "left_semi"))


def read_activity_mart(spark: SparkSession, root: str) -> DataFrame:
    """The mart as last published under ``root``."""
    wh = Warehouse(spark, root, kind="mart")
    return spark.read.parquet(wh.run_path(_MART, wh.published_run()))


def _changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``after`` that ``before`` lacks, and users that only ``before`` has."""
    row = lambda side: F.max(F.when(F.col("side") == side, F.struct(*before.columns)))
    both = before.withColumn("side", F.lit(0)).unionByName(after.withColumn("side", F.lit(1)))
    pairs = both.groupBy("user_id").agg(row(0).alias("old"), row(1).alias("new")).where("not old <=> new")
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return pairs.select("user_id", change.alias("change"), *(f"new.{c}" for c in before.columns[1:]))
