"""Segmented scans agree with a per-group window when one group is huge."""

from pyspark.sql import Window
from pyspark.sql import functions as F

from docmart.operators import sequences


def _data(spark):
    # one hot group holds most rows, so it spans several range partitions
    return spark.range(3000).select(
        F.when(F.col("id") % 10 < 7, F.lit("hot")).otherwise(F.concat(F.lit("g"), (F.col("id") % 37).cast("string"))).alias("g"),
        F.col("id").alias("t"),
        F.pmod(F.xxhash64("id"), F.lit(1000)).alias("v"),
    )


def test_previous_matches_lag(spark):
    df = _data(spark)
    got = {(r.g, r.t): r.prev_v for r in sequences.with_previous(df, "g", ["t"], ["v"]).collect()}
    w = Window.partitionBy("g").orderBy("t")
    want = {(r.g, r.t): r.p for r in df.select("g", "t", F.lag("v").over(w).alias("p")).collect()}
    assert got == want


def test_running_max_matches_window(spark):
    df = _data(spark)
    got = {(r.g, r.t): r.m for r in sequences.with_running_max_before(df, "g", ["t"], "v", "m").collect()}
    w = Window.partitionBy("g").orderBy("t").rowsBetween(Window.unboundedPreceding, -1)
    want = {(r.g, r.t): r.m for r in df.select("g", "t", F.max("v").over(w).alias("m")).collect()}
    assert got == want
