"""Jobs that build each of the ten relational tables from a data folder.

Each function takes the SparkSession and the folder holding the raw
collections and returns the table as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.operators import events, flatten
from docmart.sources.collections import read_collection


def flatten_user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_sessions: one row per session document, with its duration."""
    return flatten.user_sessions(read_collection(spark, data_dir, "session_docs"))


def flatten_session_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_session_pages: one numbered row per visited page."""
    return flatten.user_session_pages(read_collection(spark, data_dir, "session_docs"))


def flatten_session_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_session_actions: one numbered row per session action."""
    return flatten.user_session_actions(read_collection(spark, data_dir, "session_docs"))


def flatten_event_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """event_logs: one row per raw event record whose body is a JSON object."""
    return events.event_logs(read_collection(spark, data_dir, "event_lines"))


def flatten_support_tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """support_tickets: one row per ticket document, with resolution time."""
    return flatten.support_tickets(read_collection(spark, data_dir, "ticket_docs"))


def flatten_ticket_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """support_ticket_messages: one numbered row per thread message."""
    return flatten.support_ticket_messages(read_collection(spark, data_dir, "ticket_docs"))


def flatten_user_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_recommendations: one header row per recommendation list."""
    return flatten.user_recommendations(read_collection(spark, data_dir, "recommendation_docs"))


def flatten_recommendation_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """user_recommendation_products: one numbered row per listed product."""
    return flatten.user_recommendation_products(
        read_collection(spark, data_dir, "recommendation_docs")
    )


def flatten_moderation_queue(spark: SparkSession, data_dir: str) -> DataFrame:
    """moderation_queue: one row per review document."""
    return flatten.moderation_queue(read_collection(spark, data_dir, "review_docs"))


def flatten_moderation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """moderation_queue_flags: one numbered row per review flag."""
    return flatten.moderation_queue_flags(read_collection(spark, data_dir, "review_docs"))


BUILDERS = {
    "user_sessions": flatten_user_sessions,
    "user_session_pages": flatten_session_pages,
    "user_session_actions": flatten_session_actions,
    "event_logs": flatten_event_logs,
    "support_tickets": flatten_support_tickets,
    "support_ticket_messages": flatten_ticket_messages,
    "user_recommendations": flatten_user_recommendations,
    "user_recommendation_products": flatten_recommendation_products,
    "moderation_queue": flatten_moderation_queue,
    "moderation_queue_flags": flatten_moderation_flags,
}


def build_all_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """All ten tables, each read once per collection."""
    return {name: build(spark, data_dir) for name, build in BUILDERS.items()}


# Reference SQL (DuckDB dialect) over the raw collections, used by the tests.
# Child ids rank rows by key, then the source row's scalar columns, then the
# array position, as the Spark builder does; each source row's array stays
# contiguous.
_MINUTES_SQL = (
    "CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE CAST(CAST("
    "sign(epoch_us({b}) - epoch_us({a})) * ((abs(epoch_us({b}) - epoch_us({a})) + 300000) // 600000)"
    " AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) END"
)

FLATTEN_USER_SESSIONS_SQL = f"""
SELECT session_id, user_id, start_time, end_time, device,
       {_MINUTES_SQL.format(a='start_time', b='end_time')} AS session_duration_minutes
FROM session_docs
"""

FLATTEN_SUPPORT_TICKETS_SQL = f"""
SELECT ticket_id, user_id, status, issue_type, created_at, updated_at,
       {_MINUTES_SQL.format(a='created_at', b='updated_at')} AS resolution_time_minutes
FROM ticket_docs
"""

FLATTEN_USER_RECOMMENDATIONS_SQL = "SELECT user_id, last_updated FROM recommendation_docs"

FLATTEN_MODERATION_QUEUE_SQL = """
SELECT review_id, user_id, product_id, review_text, rating, moderation_status, submitted_at
FROM review_docs
"""

_CHILD_SQL = """
SELECT row_number() OVER (ORDER BY {key}, {ties}, src, pos)::BIGINT AS id, {key}, {fields}
FROM (SELECT *, generate_subscripts({array}, 1) AS pos, unnest({array}) AS el
      FROM (SELECT *, row_number() OVER () AS src FROM {table}))
"""


def _child_sql(table: str, key: str, ties: str, array: str, fields: str) -> str:
    nulls_first = ", ".join(f"{c} NULLS FIRST" for c in ties.split(", "))
    return _CHILD_SQL.format(key=key, ties=nulls_first, array=array, fields=fields, table=table)


FLATTEN_SESSION_PAGES_SQL = _child_sql(
    "session_docs", "session_id", "user_id, start_time, end_time, device",
    "pages_visited", "el AS page_path",
)
FLATTEN_SESSION_ACTIONS_SQL = _child_sql(
    "session_docs", "session_id", "user_id, start_time, end_time, device",
    "actions", "el AS action_name",
)
FLATTEN_TICKET_MESSAGES_SQL = _child_sql(
    "ticket_docs", "ticket_id", "user_id, status, issue_type, created_at, updated_at",
    "messages", "el.sender AS sender, el.message AS message_text, el.timestamp AS message_timestamp",
)
FLATTEN_RECOMMENDATION_PRODUCTS_SQL = _child_sql(
    "recommendation_docs", "user_id", "last_updated", "recommended_products", "el AS product_id",
)
FLATTEN_MODERATION_FLAGS_SQL = _child_sql(
    "review_docs", "review_id",
    "user_id, product_id, review_text, rating, moderation_status, submitted_at",
    "flags", "el AS flag_name",
)
