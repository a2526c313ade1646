"""Flattening of nested documents into parent and child tables.

Parent tables are projections of the documents with stored derived columns.
Child tables have one row per array element (``explode``, never the
``_outer`` form: a null, missing or empty array gives no rows) and a dense id
that ranks rows by (parent key, source row, array position). Source rows
that share a key are ordered by their scalar columns, then by a hash of their
content, so equal inputs always give equal ids whatever order the rows arrive
in, and each source row's array stays contiguous.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.functions.durations import minutes_between
from docmart.operators.dense_ids import numbered_elements, store_in_order
from docmart.schemas import (
    DOCUMENT_SPECS,
    RECOMMENDATIONS,
    REVIEWS,
    SESSIONS,
    TICKETS,
    ChildSpec,
    CollectionSpec,
)
from docmart.session import small_tasks


def parent_table(docs: DataFrame, spec: CollectionSpec) -> DataFrame:
    """One row per document: the renamed scalar fields plus derived columns."""
    cols = [F.col(src).alias(out) for out, src in spec.parent_columns]
    if spec is SESSIONS:
        cols.append(
            minutes_between(F.col("start_time"), F.col("end_time")).alias(
                "session_duration_minutes"
            )
        )
    elif spec is TICKETS:
        cols.append(
            minutes_between(F.col("created_at"), F.col("updated_at")).alias(
                "resolution_time_minutes"
            )
        )
    return docs.select(*cols)


def _row_fingerprint(docs: DataFrame) -> F.Column:
    return F.xxhash64(*[F.col(c) for c in docs.columns])


def _tie_columns(docs: DataFrame, key: str) -> list[str]:
    """Scalar columns that order source rows sharing a key (arrays excluded)."""
    arrays = {f.name for f in docs.schema.fields if f.dataType.typeName() == "array"}
    return [c for c in docs.columns if c != key and c not in arrays]


def ordered_documents(docs: DataFrame, spec: CollectionSpec, children: tuple[ChildSpec, ...]) -> DataFrame:
    """Store the arrays of ``children`` in the order in which their elements are numbered.

    Rows are ranked by key, then by the source row's scalar columns (so a
    re-exported document sorts by its later times), then by a content hash. They are sorted
    once for all children. Documents that are stored in order already come back as they are.
    """
    if "_part" in docs.columns:
        return docs
    arrays = [child.array for child in children]
    ties = _tie_columns(docs, spec.key)
    rows = docs.where(F.greatest(*(F.size(a) for a in arrays), F.lit(0)) > 0).select(
        spec.key,
        *ties,
        _row_fingerprint(docs).alias("_fp"),
        F.monotonically_increasing_id().alias("_row"),
        *arrays,
    )
    order = [F.col(c).asc_nulls_first() for c in (spec.key, *ties)] + [F.col("_fp"), F.col("_row")]
    ranged = rows.repartitionByRange(small_tasks(docs), *order).sortWithinPartitions(*order)
    return store_in_order(ranged.select(spec.key, *arrays), arrays, "ordered_documents")


def child_table(docs: DataFrame, spec: CollectionSpec, child: ChildSpec) -> DataFrame:
    """One row per array element of ``child.array``, numbered in the order of ``ordered_documents``."""
    elements = numbered_elements(ordered_documents(docs, spec, (child,)), child.array, spec.key)
    fields = [
        (F.col("_el") if src is None else F.col("_el").getField(src)).alias(out)
        for out, src in child.columns
    ]
    return elements.select("id", spec.key, *fields)


def _child(spec: CollectionSpec, table: str) -> ChildSpec:
    return next(c for c in spec.children if c.table == table)


def user_sessions(docs: DataFrame) -> DataFrame:
    return parent_table(docs, SESSIONS)


def user_session_pages(docs: DataFrame) -> DataFrame:
    return child_table(docs, SESSIONS, _child(SESSIONS, "user_session_pages"))


def user_session_actions(docs: DataFrame) -> DataFrame:
    return child_table(docs, SESSIONS, _child(SESSIONS, "user_session_actions"))


def support_tickets(docs: DataFrame) -> DataFrame:
    return parent_table(docs, TICKETS)


def support_ticket_messages(docs: DataFrame) -> DataFrame:
    return child_table(docs, TICKETS, _child(TICKETS, "support_ticket_messages"))


def user_recommendations(docs: DataFrame) -> DataFrame:
    return parent_table(docs, RECOMMENDATIONS)


def user_recommendation_products(docs: DataFrame) -> DataFrame:
    return child_table(
        docs, RECOMMENDATIONS, _child(RECOMMENDATIONS, "user_recommendation_products")
    )


def moderation_queue(docs: DataFrame) -> DataFrame:
    return parent_table(docs, REVIEWS)


def moderation_queue_flags(docs: DataFrame) -> DataFrame:
    return child_table(docs, REVIEWS, _child(REVIEWS, "moderation_queue_flags"))


def document_tables(collection: str, docs: DataFrame) -> dict[str, DataFrame]:
    """All tables built from one document collection, keyed by table name."""
    spec = DOCUMENT_SPECS[collection]
    out = {spec.parent_table: parent_table(docs, spec)}
    ordered = ordered_documents(docs, spec, spec.children)
    for child in spec.children:
        out[child.table] = child_table(ordered, spec, child)
    return out
