"""Compare tables by content, whatever the order of their rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from docmart.functions.digests import checksums

_BUCKETS = 1 << 16


def surplus_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Each distinct row that ``after`` has more often than ``before``, or less often.

    ``surplus`` says how many times more; it is negative where copies are missing. Rows
    compare by all columns, null being equal to null.
    """
    both = before.withColumn("surplus", F.lit(-1)).unionByName(after.withColumn("surplus", F.lit(1)))
    return both.groupBy(before.columns).agg(F.sum("surplus").alias("surplus")).where("surplus != 0")


def _differing(original: DataFrame, copy: DataFrame, by: str, schema: StructType) -> DataFrame:
    """The values of ``by`` whose rows differ in the columns of ``schema``, and how many each side has.

    Rows are summed up where they are read, so a value on very many rows costs no more.
    """
    sums = checksums(schema)
    sides = [rows.groupBy(by).agg(*sums).withColumn("side", F.lit(i)) for i, rows in enumerate((original, copy))]
    of = lambda side: F.coalesce(F.sum(F.when(F.col("side") == side, F.col("n_rows"))), F.lit(0))
    changed = (F.min("sum_a") != F.max("sum_a")) | (F.min("sum_b") != F.max("sum_b"))
    both = sides[0].unionByName(sides[1]).groupBy(by).agg(
        of(0).alias("original_rows"), of(1).alias("copy_rows"), changed.alias("changed")
    )
    return both.where((F.col("original_rows") != F.col("copy_rows")) | F.col("changed"))


def differing_keys(original: DataFrame, copy: DataFrame, key: str) -> DataFrame:
    """The keys for which two tables don't hold the same rows, repeats counted.

    Returns key_value, original_rows, copy_rows and difference: 'missing' if the copy has
    no such row, 'extra' if the original has none, else 'changed'. Null is a key.

    Rows are first summed up by hash bucket of the key. Only rows of buckets that differ are
    then compared by key, so tables that are mostly equal are read but hardly shuffled.
    """
    bucket = F.pmod(F.xxhash64(key), F.lit(_BUCKETS)).cast("int")
    sides = [rows.select(original.columns).withColumn("_bucket", bucket) for rows in (original, copy)]
    # one number for each bucket at most
    suspects = F.broadcast(_differing(*sides, "_bucket", original.schema).select("_bucket"))
    left = [rows.join(suspects, "_bucket", "left_semi") for rows in sides]
    difference = F.when(F.col("copy_rows") == 0, "missing").when(F.col("original_rows") == 0, "extra").otherwise("changed")
    return _differing(*left, key, original.schema).select(
        F.col(key).alias("key_value"), "original_rows", "copy_rows", difference.alias("difference")
    )
