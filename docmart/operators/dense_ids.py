"""Dense, gap-free row numbers over a distributed sort.

A global ``row_number()`` window runs in a single task and
``monotonically_increasing_id`` leaves gaps. Instead the rows are range
partitioned on the sort key, sorted inside each partition and frozen in
compressed files (range bounds come from sampling, so the layout must not
be recomputed between the two passes below). One small aggregate then counts
the rows of each partition; the running sum of those counts, one row per
partition, is broadcast and added to each row's index within its partition.
The broadcast side is bounded by the partition count, not by the data.

Array elements are numbered without being stored first: sorted rows are stored with the
number of elements before them in their partition, and get the rest from such a sum too.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from docmart.session import work_dir

_LOW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def partition_count(df: DataFrame) -> int:
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(1, configured)


def _offsets(rows: DataFrame, size: Column) -> DataFrame:
    """One row per partition: the sum of ``size`` over all partitions before it."""
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sizes = rows.groupBy("_part").agg(size.alias("_size"))
    return sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))


def with_dense_id(
    df: DataFrame,
    order_by: list[Column],
    id_col: str = "id",
    num_partitions: int | None = None,
) -> DataFrame:
    """Prepend ``id_col`` numbering the rows 1..N in ``order_by`` order.

    ``order_by`` must be a total order over distinct rows (ties between
    identical rows are harmless). The sort spreads even a single hot key
    over several range partitions.
    """
    parts = num_partitions or partition_count(df)
    ranged = df.repartitionByRange(parts, *order_by).sortWithinPartitions(*order_by)
    columns = ranged.columns
    tagged = ranged.select(
        *columns,
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )
    path = f"{work_dir(df.sparkSession, 'numbered_rows')}/rows"
    tagged.write.option("compression", "zstd").parquet(path)
    frozen = df.sparkSession.read.schema(tagged.schema).parquet(path)
    offsets = _offsets(frozen, F.count(F.lit(1)))
    local_index = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), _LOW_BITS)
    return frozen.join(F.broadcast(offsets), "_part").select(
        (F.col("_offset") + local_index + F.lit(1)).cast("long").alias(id_col),
        *columns,
    )


def _length(array: str) -> Column:
    return F.greatest(F.size(array), F.lit(0)).cast("long")


def store_in_order(rows: DataFrame, arrays: list[str], name: str, counted: Column | None = None) -> DataFrame:
    """Store rows that are sorted across and within partitions, ready for ``numbered_elements``.

    Only rows for which ``counted`` holds have elements that count; the caller drops the others.
    """
    before = [f"_before_{array}" for array in arrays]
    length = lambda array: F.when(F.lit(True) if counted is None else counted, _length(array)).otherwise(F.lit(0).cast("long"))
    sized = rows.select("*", *(length(array).alias(column) for array, column in zip(arrays, before)))

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each length becomes the sum of those before it."""
        totals = dict.fromkeys(before, 0)
        for batch in batches:
            for column in before if batch.num_rows else ():
                lengths = batch.column(column)
                upto = pc.add(pc.cumulative_sum(lengths), totals[column])
                totals[column] = upto[-1].as_py()
                at = batch.schema.get_field_index(column)
                batch = batch.set_column(at, batch.schema.field(at), pc.subtract(upto, lengths))
            yield batch

    summed = sized.mapInArrow(sums, sized.schema) if arrays else sized
    placed = summed.withColumn("_part", F.spark_partition_id())
    path = f"{work_dir(rows.sparkSession, name)}/rows"
    placed.write.option("compression", "zstd").parquet(path)
    return rows.sparkSession.read.schema(placed.schema).parquet(path)


def numbered_elements(stored: DataFrame, array: str, keep: str) -> DataFrame:
    """One row per element of ``array``: id (1..N in the stored order), ``keep`` and ``_el``."""
    offsets = _offsets(stored, F.sum(_length(array)))
    elements = stored.select("_part", keep, F.col(f"_before_{array}").alias("_before"), F.posexplode(array).alias("_pos", "_el"))
    number = F.col("_offset") + F.col("_before") + F.col("_pos") + F.lit(1)
    return elements.join(F.broadcast(offsets), "_part").select(number.cast("long").alias("id"), keep, "_el")
