"""Picking the current version of a document among exported versions.

The winner per key is the greatest of an ordering struct, computed with
``max`` as an ordinary aggregate: partial aggregation on the map side keeps
a single candidate per key and task, so a key with many versions never
gathers all of them in one place. NULL times sort below any time. The last
ordering field is a content hash, which makes remaining ties deterministic;
identical rows are the same version, so which copy wins does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _latest(docs: DataFrame, key: str, order: list[F.Column]) -> DataFrame:
    columns = docs.columns
    rank = F.struct(
        *[c.alias(f"_o{i}") for i, c in enumerate(order)],
        F.xxhash64(*[F.col(c) for c in columns]).alias("_fp"),
        F.struct(*columns).alias("_doc"),
    )
    best = docs.groupBy(key).agg(F.max(rank).alias("_best"))
    return best.select(*[F.col("_best._doc").getField(c).alias(c) for c in columns])


def current_tickets(ticket_docs: DataFrame) -> DataFrame:
    """One row per ticket_id: the version with the latest updated_at.

    Ties go to the version with more messages (a NULL thread counts 0),
    then to the greater status, issue type, user and creation time.
    """
    order = [
        F.col("updated_at").isNotNull(),
        F.col("updated_at"),
        F.coalesce(F.size("messages"), F.lit(0)),
        F.col("status"),
        F.col("issue_type"),
        F.col("user_id"),
        F.col("created_at"),
    ]
    return _latest(ticket_docs, "ticket_id", order)


def current_recommendations(recommendation_docs: DataFrame) -> DataFrame:
    """One row per user_id: the list with the latest last_updated."""
    order = [F.col("last_updated").isNotNull(), F.col("last_updated")]
    return _latest(recommendation_docs, "user_id", order)
