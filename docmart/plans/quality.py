"""Integrity check jobs over a data folder of raw collections.

Each job returns its findings; an empty result means the data passed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from docmart.functions.durations import seconds_between
from docmart.operators import checks, events
from docmart.plans.tables import build_all_tables
from docmart.schemas import COLLECTION_SCHEMAS
from docmart.sources.collections import read_collection

COLLECTIONS = tuple(COLLECTION_SCHEMAS)


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def read_all(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {name: read_collection(spark, data_dir, name) for name in COLLECTIONS}


def check_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing or null required fields and null array elements, per document."""
    docs = read_all(spark, data_dir)
    return _union([checks.required_field_violations(n, d) for n, d in docs.items()])


def check_unique_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Document keys held more than once, with their number of versions."""
    docs = read_all(spark, data_dir)
    return _union([checks.duplicate_keys(n, d) for n, d in docs.items()])


def check_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child rows of the ten tables whose parent key has no parent row."""
    return checks.foreign_key_violations(build_all_tables(spark, data_dir))


def check_rating_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews whose rating lies outside 1 to 5."""
    return checks.rating_out_of_range(read_collection(spark, data_dir, "review_docs"))


def check_length_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """String values over their column's character limit."""
    docs = read_all(spark, data_dir)
    return _union([checks.length_violations(n, d) for n, d in docs.items()])


def check_value_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw event fields whose value cannot convert to the column type."""
    return checks.value_type_violations(read_collection(spark, data_dir, "event_lines"))


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Source and target row counts of the ten tables, with a match flag."""
    docs = read_all(spark, data_dir)
    return checks.reconcile(
        checks.source_counts(docs), checks.table_counts(build_all_tables(spark, data_dir))
    )


def quarantine_malformed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every raw event record that cannot become an event row, with why."""
    parsed = events.parse_event_lines(read_collection(spark, data_dir, "event_lines"))
    reason = events.failure_reason(parsed)
    return parsed.select("ingest_seq", "received_at", "body", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def late_events_report(
    spark: SparkSession, data_dir: str, threshold_seconds: int = 3600
) -> DataFrame:
    """Records that arrived over ``threshold_seconds`` late, or before their time."""
    kept = events.well_formed_events(read_collection(spark, data_dir, "event_lines"))
    lag = seconds_between(F.col("event_timestamp"), F.col("received_at"))
    kind = F.when(lag > threshold_seconds, F.lit("late")).when(lag < 0, F.lit("early"))
    return kept.select(
        "ingest_seq",
        "event_id",
        "event_timestamp",
        "received_at",
        lag.alias("lag_seconds"),
        kind.alias("kind"),
    ).where(F.col("kind").isNotNull())


# Reference SQL (DuckDB dialect) over the raw collections, used by the tests.
CHECK_RATING_RANGE_SQL = """
SELECT review_id, rating FROM review_docs
WHERE rating IS NOT NULL AND (rating < 1 OR rating > 5)
"""

_LEN = "length(rtrim({v}, ' '))"

CHECK_LENGTH_LIMITS_SQL = f"""
WITH v AS (
  SELECT 'session_docs' AS collection, session_id AS doc_key, f.field, f.val, f.lim FROM session_docs,
    LATERAL (SELECT * FROM (VALUES ('session_id', session_id, 50), ('user_id', user_id, 50),
                                   ('device', device, 50)) t(field, val, lim)) f
  UNION ALL
  SELECT 'session_docs', session_id, 'actions[]', a, 100 FROM (SELECT session_id, unnest(actions) AS a FROM session_docs)
  UNION ALL
  SELECT 'ticket_docs', ticket_id, f.field, f.val, f.lim FROM ticket_docs,
    LATERAL (SELECT * FROM (VALUES ('ticket_id', ticket_id, 50), ('user_id', user_id, 50),
                                   ('status', status, 50), ('issue_type', issue_type, 100)) t(field, val, lim)) f
  UNION ALL
  SELECT 'ticket_docs', ticket_id, 'messages[].sender', m.sender, 50
    FROM (SELECT ticket_id, unnest(messages) AS m FROM ticket_docs)
  UNION ALL
  SELECT 'recommendation_docs', user_id, 'user_id', user_id, 50 FROM recommendation_docs
  UNION ALL
  SELECT 'recommendation_docs', user_id, 'recommended_products[]', p, 50
    FROM (SELECT user_id, unnest(recommended_products) AS p FROM recommendation_docs)
  UNION ALL
  SELECT 'review_docs', review_id, f.field, f.val, f.lim FROM review_docs,
    LATERAL (SELECT * FROM (VALUES ('review_id', review_id, 50), ('user_id', user_id, 50),
                                   ('product_id', product_id, 50),
                                   ('moderation_status', moderation_status, 50)) t(field, val, lim)) f
  UNION ALL
  SELECT 'review_docs', review_id, 'flags[]', fl, 100 FROM (SELECT review_id, unnest(flags) AS fl FROM review_docs)
  UNION ALL
  SELECT 'event_lines', CAST(ingest_seq AS VARCHAR), f.field, f.val, 50 FROM
    (SELECT ingest_seq, CASE WHEN json_type(body -> '$.event_id') = 'VARCHAR' THEN body ->> '$.event_id' END AS event_id,
            CASE WHEN json_type(body -> '$.event_type') = 'VARCHAR' THEN body ->> '$.event_type' END AS event_type
     FROM (SELECT ingest_seq, CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN body END AS body FROM event_lines)),
    LATERAL (SELECT * FROM (VALUES ('event_id', event_id), ('event_type', event_type)) t(field, val)) f
)
SELECT collection, doc_key, field, max({_LEN.format(v='val')})::INTEGER AS max_length, count(*)::BIGINT AS occurrences
FROM v WHERE val IS NOT NULL AND {_LEN.format(v='val')} > lim
GROUP BY collection, doc_key, field
"""

CHECK_UNIQUE_KEYS_SQL = """
SELECT 'session_docs' AS collection, session_id AS key_value, count(*)::BIGINT AS copies,
       count(DISTINCT (session_id, user_id, start_time, end_time, device, pages_visited, actions))::BIGINT AS versions
FROM session_docs GROUP BY session_id HAVING count(*) > 1
UNION ALL
SELECT 'ticket_docs', ticket_id, count(*),
       count(DISTINCT (ticket_id, user_id, status, issue_type, messages, created_at, updated_at))
FROM ticket_docs GROUP BY ticket_id HAVING count(*) > 1
UNION ALL
SELECT 'recommendation_docs', user_id, count(*),
       count(DISTINCT (user_id, recommended_products, last_updated))
FROM recommendation_docs GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'review_docs', review_id, count(*),
       count(DISTINCT (review_id, user_id, product_id, review_text, rating, moderation_status, flags, submitted_at))
FROM review_docs GROUP BY review_id HAVING count(*) > 1
UNION ALL
SELECT 'event_lines', body ->> '$.event_id', count(*), count(DISTINCT body)
FROM event_lines
WHERE json_valid(body) AND json_type(body) = 'OBJECT' AND json_type(body -> '$.event_id') = 'VARCHAR'
GROUP BY body ->> '$.event_id' HAVING count(*) > 1
"""
