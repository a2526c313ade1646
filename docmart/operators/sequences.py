"""Ordered scans within groups that stay balanced when one group is huge.

``Window.partitionBy(group)`` puts every row of a group in one task, which
fails when a single user holds a large share of all rows. These operators
sort globally instead: rows are range partitioned on (group, order keys),
so a hot group spans several partitions, and the layout is frozen with a
reliable checkpoint. Windows then run per (partition, group) segment, and a
summary with one row per partition carries state across partition
boundaries. That summary is bounded by the partition count and is broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from docmart.session import checkpoint_root

_LOW_BITS = 33


def ordered_layout(df: DataFrame, group: str, order: list[str]) -> DataFrame:
    """Freeze ``df`` sorted by (group, *order) with _part and _idx columns."""
    checkpoint_root(df.sparkSession)
    parts = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    keys = [F.col(group), *[F.col(c) for c in order]]
    ranged = df.repartitionByRange(parts, *keys).sortWithinPartitions(*keys)
    tagged = ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        (
            F.monotonically_increasing_id()
            - F.shiftleft(F.spark_partition_id().cast("long"), _LOW_BITS)
        ).alias("_idx"),
    )
    return tagged.checkpoint(eager=True)


def with_previous(
    df: DataFrame, group: str, order: list[str], carry: list[str]
) -> DataFrame:
    """Add ``prev_<c>`` for each ``carry`` column: its value on the row just
    before in (group, *order) order within the same group, NULL for a group's
    first row."""
    frozen = ordered_layout(df, group, order)
    segment = Window.partitionBy("_part", group).orderBy("_idx")
    local = frozen.select(
        "*", *[F.lag(c).over(segment).alias(f"_lag_{c}") for c in carry],
        (F.row_number().over(segment) == 1).alias("_first"),
    )
    # last row of every partition, shifted to the partition after it
    last = frozen.groupBy("_part").agg(
        F.max(F.struct("_idx", F.col(group).alias("g"), *[F.col(c).alias(c) for c in carry])).alias("_l")
    )
    boundary = last.select(
        (F.col("_part") + 1).alias("_part"),
        F.col("_l.g").alias("_bgroup"),
        *[F.col(f"_l.{c}").alias(f"_b_{c}") for c in carry],
    )
    joined = local.join(F.broadcast(boundary), "_part", "left")
    from_boundary = F.col("_first") & (F.col("_bgroup") == F.col(group))
    out = joined.select(
        *df.columns,
        *[
            F.when(F.col("_first"), F.when(from_boundary, F.col(f"_b_{c}")))
            .otherwise(F.col(f"_lag_{c}"))
            .alias(f"prev_{c}")
            for c in carry
        ],
    )
    return out


def with_running_max_before(
    df: DataFrame, group: str, order: list[str], value: str, out_col: str
) -> DataFrame:
    """Add ``out_col``: the max of ``value`` over the group's earlier rows in
    (group, *order) order; NULL on a group's first row."""
    frozen = ordered_layout(df, group, order)
    segment = Window.partitionBy("_part", group).orderBy("_idx")
    local = frozen.select(
        "*",
        F.max(value).over(segment.rowsBetween(Window.unboundedPreceding, -1)).alias("_local_max"),
    )
    # per partition: its last group and that group's max value in the partition
    ends = frozen.groupBy("_part").agg(F.max(F.struct("_idx", F.col(group).alias("g"))).alias("_l"))
    last_max = (
        frozen.join(F.broadcast(ends.select("_part", F.col("_l.g").alias("_lg"))), "_part")
        .where(F.col(group) == F.col("_lg"))
        .groupBy("_part", "_lg")
        .agg(F.max(value).alias("_pmax"))
    )
    # carry into partition p for group g: max over earlier partitions ending in g
    firsts = frozen.groupBy("_part").agg(F.min(F.struct("_idx", F.col(group).alias("g"))).alias("_f"))
    carries = (
        firsts.select("_part", F.col("_f.g").alias("_fg"))
        .join(
            F.broadcast(last_max.select(F.col("_part").alias("_q"), "_lg", "_pmax")),
            (F.col("_lg") == F.col("_fg")) & (F.col("_q") < F.col("_part")),
        )
        .groupBy("_part", "_fg")
        .agg(F.max("_pmax").alias("_carry"))
    )
    joined = local.join(F.broadcast(carries), "_part", "left")
    carry = F.when(F.col("_fg") == F.col(group), F.col("_carry"))
    result = F.greatest(F.col("_local_max"), carry)
    return joined.select(*df.columns, result.alias(out_col))

