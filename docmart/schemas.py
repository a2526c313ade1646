"""Declared schemas of the five source collections and the ten target tables.

Sources are never schema-inferred: a declared nested schema keeps missing
fields as NULL and gives every reader the same types. Each collection is
described once, as data, so the flattening, checking and loading code is
generic over collections.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

TS = T.TimestampType()
STR = T.StringType()

MESSAGE = T.StructType(
    [
        T.StructField("sender", STR),
        T.StructField("message", STR),
        T.StructField("timestamp", TS),
    ]
)

SESSION_DOCS = T.StructType(
    [
        T.StructField("session_id", STR),
        T.StructField("user_id", STR),
        T.StructField("start_time", TS),
        T.StructField("end_time", TS),
        T.StructField("device", STR),
        T.StructField("pages_visited", T.ArrayType(STR)),
        T.StructField("actions", T.ArrayType(STR)),
    ]
)

EVENT_LINES = T.StructType(
    [
        T.StructField("ingest_seq", T.LongType()),
        T.StructField("received_at", TS),
        T.StructField("body", STR),
    ]
)

TICKET_DOCS = T.StructType(
    [
        T.StructField("ticket_id", STR),
        T.StructField("user_id", STR),
        T.StructField("status", STR),
        T.StructField("issue_type", STR),
        T.StructField("messages", T.ArrayType(MESSAGE)),
        T.StructField("created_at", TS),
        T.StructField("updated_at", TS),
    ]
)

RECOMMENDATION_DOCS = T.StructType(
    [
        T.StructField("user_id", STR),
        T.StructField("recommended_products", T.ArrayType(STR)),
        T.StructField("last_updated", TS),
    ]
)

REVIEW_DOCS = T.StructType(
    [
        T.StructField("review_id", STR),
        T.StructField("user_id", STR),
        T.StructField("product_id", STR),
        T.StructField("review_text", STR),
        T.StructField("rating", T.IntegerType()),
        T.StructField("moderation_status", STR),
        T.StructField("flags", T.ArrayType(STR)),
        T.StructField("submitted_at", TS),
    ]
)

COLLECTION_SCHEMAS = {
    "session_docs": SESSION_DOCS,
    "event_lines": EVENT_LINES,
    "ticket_docs": TICKET_DOCS,
    "recommendation_docs": RECOMMENDATION_DOCS,
    "review_docs": REVIEW_DOCS,
}

# Parsed event body: every field is read as raw JSON text first, so that the
# type of each value can be checked before it is converted.
EVENT_LOGS = T.StructType(
    [
        T.StructField("event_id", STR),
        T.StructField("event_timestamp", TS),
        T.StructField("event_type", STR),
        T.StructField("details", STR),
    ]
)


@dataclass(frozen=True)
class ChildSpec:
    """An array field that becomes a child table, one row per element."""

    table: str
    array: str
    # (output column, element field or None for a scalar element)
    columns: tuple[tuple[str, str | None], ...]


@dataclass(frozen=True)
class CollectionSpec:
    """How one collection becomes a parent table and its child tables."""

    name: str
    key: str
    parent_table: str
    # (output column, source column)
    parent_columns: tuple[tuple[str, str], ...]
    children: tuple[ChildSpec, ...] = ()
    required: tuple[str, ...] = ()
    # (source path, limit); '[]' marks array elements
    length_limits: tuple[tuple[str, int], ...] = field(default=())


SESSIONS = CollectionSpec(
    name="session_docs",
    key="session_id",
    parent_table="user_sessions",
    parent_columns=(
        ("session_id", "session_id"),
        ("user_id", "user_id"),
        ("start_time", "start_time"),
        ("end_time", "end_time"),
        ("device", "device"),
    ),
    children=(
        ChildSpec("user_session_pages", "pages_visited", (("page_path", None),)),
        ChildSpec("user_session_actions", "actions", (("action_name", None),)),
    ),
    required=("user_id", "start_time", "end_time"),
    length_limits=(
        ("session_id", 50),
        ("user_id", 50),
        ("device", 50),
        ("actions[]", 100),
    ),
)

TICKETS = CollectionSpec(
    name="ticket_docs",
    key="ticket_id",
    parent_table="support_tickets",
    parent_columns=(
        ("ticket_id", "ticket_id"),
        ("user_id", "user_id"),
        ("status", "status"),
        ("issue_type", "issue_type"),
        ("created_at", "created_at"),
        ("updated_at", "updated_at"),
    ),
    children=(
        ChildSpec(
            "support_ticket_messages",
            "messages",
            (
                ("sender", "sender"),
                ("message_text", "message"),
                ("message_timestamp", "timestamp"),
            ),
        ),
    ),
    required=("user_id", "status", "issue_type", "created_at", "updated_at"),
    length_limits=(
        ("ticket_id", 50),
        ("user_id", 50),
        ("status", 50),
        ("issue_type", 100),
        ("messages[].sender", 50),
    ),
)

RECOMMENDATIONS = CollectionSpec(
    name="recommendation_docs",
    key="user_id",
    parent_table="user_recommendations",
    parent_columns=(("user_id", "user_id"), ("last_updated", "last_updated")),
    children=(
        ChildSpec(
            "user_recommendation_products",
            "recommended_products",
            (("product_id", None),),
        ),
    ),
    required=("last_updated",),
    length_limits=(("user_id", 50), ("recommended_products[]", 50)),
)

REVIEWS = CollectionSpec(
    name="review_docs",
    key="review_id",
    parent_table="moderation_queue",
    parent_columns=(
        ("review_id", "review_id"),
        ("user_id", "user_id"),
        ("product_id", "product_id"),
        ("review_text", "review_text"),
        ("rating", "rating"),
        ("moderation_status", "moderation_status"),
        ("submitted_at", "submitted_at"),
    ),
    children=(ChildSpec("moderation_queue_flags", "flags", (("flag_name", None),)),),
    required=("user_id", "product_id", "rating", "moderation_status", "submitted_at"),
    length_limits=(
        ("review_id", 50),
        ("user_id", 50),
        ("product_id", 50),
        ("moderation_status", 50),
        ("flags[]", 100),
    ),
)

DOCUMENT_SPECS = {s.name: s for s in (SESSIONS, TICKETS, RECOMMENDATIONS, REVIEWS)}

# The ten target tables in load order: every parent precedes its children.
TABLE_ORDER = (
    "user_sessions",
    "user_session_pages",
    "user_session_actions",
    "event_logs",
    "support_tickets",
    "support_ticket_messages",
    "user_recommendations",
    "user_recommendation_products",
    "moderation_queue",
    "moderation_queue_flags",
)

# child table -> (parent table, key column)
FOREIGN_KEYS = {
    "user_session_pages": ("user_sessions", "session_id"),
    "user_session_actions": ("user_sessions", "session_id"),
    "support_ticket_messages": ("support_tickets", "ticket_id"),
    "user_recommendation_products": ("user_recommendations", "user_id"),
    "moderation_queue_flags": ("moderation_queue", "review_id"),
}

# target table -> (collection it is built from, array it flattens or None)
TABLE_SOURCES = {
    "user_sessions": ("session_docs", None),
    "user_session_pages": ("session_docs", "pages_visited"),
    "user_session_actions": ("session_docs", "actions"),
    "event_logs": ("event_lines", None),
    "support_tickets": ("ticket_docs", None),
    "support_ticket_messages": ("ticket_docs", "messages"),
    "user_recommendations": ("recommendation_docs", None),
    "user_recommendation_products": ("recommendation_docs", "recommended_products"),
    "moderation_queue": ("review_docs", None),
    "moderation_queue_flags": ("review_docs", "flags"),
}

DEC = T.DecimalType(10, 2)

TABLE_SCHEMAS = {
    "user_sessions": T.StructType(
        [
            T.StructField("session_id", STR),
            T.StructField("user_id", STR),
            T.StructField("start_time", TS),
            T.StructField("end_time", TS),
            T.StructField("device", STR),
            T.StructField("session_duration_minutes", DEC),
        ]
    ),
    "user_session_pages": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("session_id", STR),
            T.StructField("page_path", STR),
        ]
    ),
    "user_session_actions": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("session_id", STR),
            T.StructField("action_name", STR),
        ]
    ),
    "event_logs": EVENT_LOGS,
    "support_tickets": T.StructType(
        [
            T.StructField("ticket_id", STR),
            T.StructField("user_id", STR),
            T.StructField("status", STR),
            T.StructField("issue_type", STR),
            T.StructField("created_at", TS),
            T.StructField("updated_at", TS),
            T.StructField("resolution_time_minutes", DEC),
        ]
    ),
    "support_ticket_messages": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("ticket_id", STR),
            T.StructField("sender", STR),
            T.StructField("message_text", STR),
            T.StructField("message_timestamp", TS),
        ]
    ),
    "user_recommendations": T.StructType(
        [T.StructField("user_id", STR), T.StructField("last_updated", TS)]
    ),
    "user_recommendation_products": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("user_id", STR),
            T.StructField("product_id", STR),
        ]
    ),
    "moderation_queue": T.StructType(
        [
            T.StructField("review_id", STR),
            T.StructField("user_id", STR),
            T.StructField("product_id", STR),
            T.StructField("review_text", STR),
            T.StructField("rating", T.IntegerType()),
            T.StructField("moderation_status", STR),
            T.StructField("submitted_at", TS),
        ]
    ),
    "moderation_queue_flags": T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("review_id", STR),
            T.StructField("flag_name", STR),
        ]
    ),
}
