"""Mart jobs over a data folder of raw collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.operators import marts, versions
from docmart.sources.collections import read_collection


def user_activity_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user: sessions, minutes, pages, actions and activity span."""
    return marts.user_activity_from_documents(read_collection(spark, data_dir, "session_docs"))


def support_efficiency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per (status, issue_type) over every exported ticket version."""
    return marts.support_efficiency_from_documents(read_collection(spark, data_dir, "ticket_docs"))


def current_support_efficiency_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """The support efficiency mart over the current version of each ticket."""
    tickets = read_collection(spark, data_dir, "ticket_docs")
    return marts.support_efficiency_from_documents(versions.current_tickets(tickets))


# Reference SQL (DuckDB dialect) over the raw collections, used by the tests.
# Durations are computed in integer hundredths of a minute, which keeps the
# rounding exact where DuckDB's decimal division would return a double.
USER_ACTIVITY_MART_SQL = """
WITH s AS (
  SELECT *, CASE WHEN start_time IS NULL OR end_time IS NULL THEN NULL ELSE
    sign(epoch_us(end_time) - epoch_us(start_time))
      * ((abs(epoch_us(end_time) - epoch_us(start_time)) + 300000) // 600000) END AS h
  FROM session_docs),
base AS (
  SELECT user_id, count(*) AS sessions_count, sum(h) AS sh, count(h) AS nh,
         sum(coalesce(len(pages_visited), 0)) AS total_page_visits,
         sum(coalesce(len(actions), 0)) AS total_actions,
         min(start_time) AS first_activity_at, max(end_time) AS last_activity_at
  FROM s GROUP BY user_id),
pages AS (
  SELECT user_id, count(DISTINCT p) AS unique_pages
  FROM (SELECT user_id, unnest(pages_visited) AS p FROM s) WHERE p IS NOT NULL GROUP BY user_id),
acts AS (
  SELECT user_id, a, count(*) AS c
  FROM (SELECT user_id, unnest(actions) AS a FROM s) WHERE a IS NOT NULL GROUP BY user_id, a),
top AS (
  SELECT user_id, a FROM (
    SELECT user_id, a, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, a ASC) AS rn FROM acts)
  WHERE rn = 1)
SELECT b.user_id,
       b.sessions_count::BIGINT AS sessions_count,
       CAST(CAST(b.sh AS DECIMAL(18,0)) * 0.01 AS DECIMAL(20,2)) AS total_session_minutes,
       CAST(CAST(sign(b.sh) * ((2 * abs(b.sh) + b.nh) // (2 * b.nh)) AS DECIMAL(18,0)) * 0.01
            AS DECIMAL(10,2)) AS avg_session_minutes,
       b.total_page_visits::BIGINT AS total_page_visits,
       coalesce(p.unique_pages, 0)::BIGINT AS unique_pages_visited,
       b.total_actions::BIGINT AS total_actions,
       coalesce(t.a, 'unknown') AS most_common_action,
       b.first_activity_at, b.last_activity_at
FROM base b
LEFT JOIN pages p ON b.user_id IS NOT DISTINCT FROM p.user_id
LEFT JOIN top t ON b.user_id IS NOT DISTINCT FROM t.user_id
"""

SUPPORT_EFFICIENCY_OVER_TICKETS_SQL = """
SELECT status, issue_type, count(*)::BIGINT AS tickets_count,
       CAST(CAST(sign(sum(h)) * ((2 * abs(sum(h)) + count(h)) // (2 * count(h))) AS DECIMAL(18,0))
            * 0.01 AS DECIMAL(10,2)) AS avg_resolution_time_minutes,
       CAST(CAST(min(h) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS min_resolution_time_minutes,
       CAST(CAST(max(h) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS max_resolution_time_minutes,
       count(*) FILTER (WHERE status IN ('open', 'in_progress'))::BIGINT AS open_tickets_count,
       count(*) FILTER (WHERE status IN ('resolved', 'closed'))::BIGINT AS resolved_or_closed_tickets_count,
       min(created_at) AS first_ticket_created_at, max(created_at) AS last_ticket_created_at
FROM (SELECT *, CASE WHEN created_at IS NULL OR updated_at IS NULL THEN NULL ELSE
        sign(epoch_us(updated_at) - epoch_us(created_at))
          * ((abs(epoch_us(updated_at) - epoch_us(created_at)) + 300000) // 600000) END AS h
      FROM {tickets})
GROUP BY status, issue_type
"""

SUPPORT_EFFICIENCY_MART_SQL = SUPPORT_EFFICIENCY_OVER_TICKETS_SQL.format(tickets="ticket_docs")

# Current version per ticket: latest updated_at (NULL oldest), then most messages,
# then the greater status, issue type, user and creation time.
CURRENT_TICKETS_SQL = """
(SELECT * EXCLUDE (rn) FROM (
   SELECT *, row_number() OVER (PARTITION BY ticket_id
     ORDER BY updated_at DESC NULLS LAST, coalesce(len(messages), 0) DESC, status DESC NULLS LAST,
              issue_type DESC NULLS LAST, user_id DESC NULLS LAST, created_at DESC NULLS LAST) AS rn
   FROM ticket_docs) WHERE rn = 1)
"""

CURRENT_SUPPORT_EFFICIENCY_MART_SQL = SUPPORT_EFFICIENCY_OVER_TICKETS_SQL.format(
    tickets=CURRENT_TICKETS_SQL
)
