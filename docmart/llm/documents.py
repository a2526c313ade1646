"""Reading the document table and cutting Arrow batches to a bounded size."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table stored as Parquet under ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def unused(name: str, columns: list[str]) -> str:
    """``name``, with underscores added until no column has it."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def slices(batches: Iterator[pa.RecordBatch], column: str, limit: int = 2 << 20) -> Iterator[pa.RecordBatch]:
    """Cut batches so that ``column`` (strings) holds about ``limit`` bytes in each.

    A single longer text still comes whole, alone in its slice.
    """
    for batch in batches:
        if not batch.num_rows:
            continue
        lengths = pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0)
        total, first = 0, 0
        for i, n in enumerate(lengths.to_pylist()):
            if total and total + n > limit:
                yield batch.slice(first, i - first)
                total, first = 0, i
            total += n
        yield batch.slice(first)


SIEVE_MASK = (1 << 20) - 1


def sieve(keys: DataFrame, column: str) -> np.ndarray:
    """A table of fixed size that says by the low bits of a key whether it may be in ``column``.

    Nothing that is there is missed; what else passes must be dropped by a join. It saves
    shuffling rows without a partner, however many keys there are: 2**20 rows reach the
    driver at most.
    """
    table = np.zeros(SIEVE_MASK + 1, dtype=bool)
    bits = F.col(column).bitwiseAND(F.lit(SIEVE_MASK)).cast("int")
    table[[r[0] for r in keys.select(bits).distinct().collect()]] = True
    return table
