"""Golden cases for the marts and the duration arithmetic."""

from decimal import Decimal

from pyspark.sql import functions as F

from docmart.functions.durations import exact_mean, minutes_between
from tests.fixtures import  ts


def test_duration_rounding_half_away_from_zero(spark):
    base = ts("2026-01-01T00:00:00Z")
    cases = [(20_000_000, "0.33"), (60_300_000, "1.01"), (30_000_000, "0.50"), (-300_000, "-0.01"), (-90_000_000, "-1.50")]
    df = spark.createDataFrame([(base, u) for u, _ in cases], "a timestamp, u long").select(
        minutes_between(F.col("a"), F.timestamp_add("MICROSECOND", F.col("u"), F.col("a"))).alias("m")
    )
    assert [str(r.m) for r in df.collect()] == [e for _, e in cases]


def test_exact_mean_does_not_round_twice(spark):
    # 5,000 values of 0.01 and 5,001 zeros: the exact mean rounds to 0.00
    df = spark.range(10_001).select(F.when(F.col("id") < 5000, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("0.00"))).cast("decimal(10,2)").alias("x"))
    got = df.agg(exact_mean(F.sum("x"), F.count("x")).alias("m")).first().m
    assert got == Decimal("0.00")
