"""Analytical report jobs over a data folder of raw collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from docmart.operators import events, reports
from docmart.operators.paths import frequent_paths
from docmart.sources.collections import read_collection, read_shared_table


def _sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "session_docs")


def _tickets(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "ticket_docs")


def _reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "review_docs")


def _recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_collection(spark, data_dir, "recommendation_docs")


def daily_session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions, distinct users and session minutes per day and device."""
    return reports.daily_session_summary(_sessions(spark, data_dir))


def page_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits, sessions and users per page path."""
    return reports.page_popularity(_sessions(spark, data_dir))


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day, sessions reaching each step from product view to purchase."""
    return reports.purchase_funnel(_sessions(spark, data_dir))


def active_users_any_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact number of different users active in every period of days."""
    return reports.active_users_any_period(_sessions(spark, data_dir))


def ticket_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of each ticket with the time span in which it held."""
    return reports.ticket_history(_tickets(spark, data_dir))


def ticket_first_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time from ticket creation to the first support reply."""
    return reports.ticket_first_response(_tickets(spark, data_dir))


def ticket_conversation_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Message counts by sender, thread span and text volume per ticket."""
    return reports.ticket_conversation_stats(_tickets(spark, data_dir))


def product_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review counts, mean rating and moderation outcome per product."""
    return reports.product_review_summary(_reviews(spark, data_dir))


def flag_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per (flag, moderation status)."""
    return reports.flag_outcomes(_reviews(spark, data_dir))


def moderation_daily_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews per submission day by moderation status."""
    return reports.moderation_daily_status(_reviews(spark, data_dir))


def event_type_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events per day and type, re-deliveries and malformed records removed."""
    lines = read_collection(spark, data_dir, "event_lines")
    return reports.event_type_daily_counts(events.first_arrivals(events.well_formed_events(lines)))


def rolling_7day_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and trailing-seven-day distinct active users, every day."""
    return reports.rolling_7day_active_users(_sessions(spark, data_dir))


def time_between_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each session's previous session of the same user and the gap."""
    return reports.time_between_sessions(_sessions(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-session week cohorts and their activity in later weeks."""
    return reports.weekly_retention_cohorts(_sessions(spark, data_dir))


def top_products_viewed_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most visited product pages per day."""
    return reports.top_products_viewed_daily(_sessions(spark, data_dir))


def recommendation_hit_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommended products each user visited after the list was made."""
    return reports.recommendation_hit_rate(
        _recommendations(spark, data_dir), _sessions(spark, data_dir)
    )


def recommendation_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many users each product is recommended to, and its best place."""
    return reports.recommendation_coverage(_recommendations(spark, data_dir))


def duplicate_review_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct reviews whose texts match up to case and white space."""
    return reports.duplicate_review_groups(_reviews(spark, data_dir))


def merge_overlapping_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Visits: a user's sessions that overlap or follow within 30 minutes."""
    return reports.merge_overlapping_sessions(_sessions(spark, data_dir))


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Moves from one page to the next within sessions."""
    return reports.page_transitions(_sessions(spark, data_dir))


def ticket_status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Status changes between successive exported ticket versions."""
    return reports.ticket_status_transitions(_tickets(spark, data_dir))


def user_profile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per user across sessions, tickets, reviews and lists."""
    return reports.user_profile_summary(
        _sessions(spark, data_dir),
        _tickets(spark, data_dir),
        _reviews(spark, data_dir),
        _recommendations(spark, data_dir),
    )


# Reference SQL (DuckDB dialect) over the raw collections, used by the tests.
# Minutes are integer hundredths; means are rounded half away from zero.
_H = (
    "CASE WHEN {a} IS NULL OR {b} IS NULL THEN NULL ELSE sign(epoch_us({b}) - epoch_us({a}))"
    " * ((abs(epoch_us({b}) - epoch_us({a})) + 300000) // 600000) END"
)
_DEC = "CAST(CAST({x} AS DECIMAL(18,0)) * 0.01 AS DECIMAL({p},2))"
_MEAN = "sign({s}) * ((2 * abs({s}) + {n}) // (2 * {n}))"
_DAY = "CAST(timezone('UTC', {t}) AS DATE)"

DAILY_SESSION_SUMMARY_SQL = f"""
SELECT {_DAY.format(t='start_time')} AS session_date, device, count(*)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS distinct_users,
       {_DEC.format(x='sum(h)', p=20)} AS total_minutes,
       {_DEC.format(x=_MEAN.format(s='sum(h)', n='count(h)'), p=10)} AS avg_minutes
FROM (SELECT *, {_H.format(a='start_time', b='end_time')} AS h FROM session_docs WHERE start_time IS NOT NULL)
GROUP BY 1, 2
"""

PAGE_POPULARITY_SQL = """
SELECT p AS page_path, count(*)::BIGINT AS visits, count(DISTINCT session_id)::BIGINT AS sessions,
       count(DISTINCT user_id)::BIGINT AS users
FROM (SELECT session_id, user_id, unnest(pages_visited) AS p FROM session_docs)
WHERE p IS NOT NULL GROUP BY p
"""

PURCHASE_FUNNEL_SQL = f"""
SELECT {_DAY.format(t='start_time')} AS session_date, count(*)::BIGINT AS sessions,
  count(*) FILTER (WHERE list_contains(actions, 'view_product'))::BIGINT AS viewed,
  count(*) FILTER (WHERE list_contains(actions, 'view_product') AND list_contains(actions, 'add_to_cart'))::BIGINT AS carted,
  count(*) FILTER (WHERE list_contains(actions, 'view_product') AND list_contains(actions, 'add_to_cart')
                   AND list_contains(actions, 'checkout_started'))::BIGINT AS checkout,
  count(*) FILTER (WHERE list_contains(actions, 'view_product') AND list_contains(actions, 'add_to_cart')
                   AND list_contains(actions, 'checkout_started') AND list_contains(actions, 'purchase'))::BIGINT AS purchased
FROM session_docs WHERE start_time IS NOT NULL GROUP BY 1
"""

PRODUCT_REVIEW_SUMMARY_SQL = f"""
SELECT product_id, count(DISTINCT review_id)::BIGINT AS reviews,
  count(DISTINCT review_id) FILTER (WHERE rating BETWEEN 1 AND 5)::BIGINT AS rated,
  {_DEC.format(x=_MEAN.format(s='100 * sum(rating) FILTER (WHERE rating BETWEEN 1 AND 5)', n='count(rating) FILTER (WHERE rating BETWEEN 1 AND 5)'), p=10)}
    AS mean_rating,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'approved')::BIGINT AS approved,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'rejected')::BIGINT AS rejected,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'pending')::BIGINT AS pending
FROM (SELECT DISTINCT * FROM review_docs) WHERE product_id IS NOT NULL GROUP BY product_id
"""

FLAG_OUTCOMES_SQL = """
SELECT f AS flag_name, moderation_status, count(DISTINCT review_id)::BIGINT AS reviews
FROM (SELECT review_id, moderation_status, unnest(flags) AS f FROM (SELECT DISTINCT * FROM review_docs))
WHERE f IS NOT NULL GROUP BY f, moderation_status
"""

MODERATION_DAILY_STATUS_SQL = f"""
SELECT {_DAY.format(t='submitted_at')} AS submitted_date, count(DISTINCT review_id)::BIGINT AS submitted,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'pending')::BIGINT AS pending,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'approved')::BIGINT AS approved,
  count(DISTINCT review_id) FILTER (WHERE moderation_status = 'rejected')::BIGINT AS rejected,
  count(DISTINCT review_id) FILTER (WHERE moderation_status IS NULL
        OR moderation_status NOT IN ('pending', 'approved', 'rejected'))::BIGINT AS other
FROM (SELECT DISTINCT * FROM review_docs) WHERE submitted_at IS NOT NULL GROUP BY 1
"""

ROLLING_7DAY_ACTIVE_USERS_SQL = f"""
WITH d AS (SELECT DISTINCT user_id, {_DAY.format(t='start_time')} AS day FROM session_docs
           WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
spine AS (SELECT CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day FROM d)
SELECT s.day AS activity_date,
  (SELECT count(*) FROM d WHERE d.day = s.day)::BIGINT AS daily_users,
  (SELECT count(DISTINCT user_id) FROM d WHERE d.day BETWEEN s.day - 6 AND s.day)::BIGINT AS active_users
FROM spine s
"""

TIME_BETWEEN_SESSIONS_SQL = """
SELECT user_id, session_id, start_time,
  lag(session_id) OVER w AS previous_session_id,
  CAST(trunc((epoch_us(start_time) - epoch_us(lag(start_time) OVER w)) / 1000000.0) AS BIGINT) AS gap_seconds
FROM (SELECT DISTINCT user_id, session_id, start_time FROM session_docs
      WHERE user_id IS NOT NULL AND session_id IS NOT NULL AND start_time IS NOT NULL)
WINDOW w AS (PARTITION BY user_id ORDER BY start_time, session_id)
"""

WEEKLY_RETENTION_COHORTS_SQL = f"""
WITH w AS (SELECT DISTINCT user_id, date_trunc('week', {_DAY.format(t='start_time')})::DATE AS wk
           FROM session_docs WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
c AS (SELECT user_id, min(wk) AS cohort_week FROM w GROUP BY user_id),
n AS (SELECT cohort_week, count(*) AS cohort_users FROM c GROUP BY cohort_week)
SELECT c.cohort_week, CAST((w.wk - c.cohort_week) / 7 AS INTEGER) AS week_offset,
       count(*)::BIGINT AS active_users, any_value(n.cohort_users)::BIGINT AS cohort_users
FROM w JOIN c USING (user_id) JOIN n USING (cohort_week)
GROUP BY 1, 2
"""

TOP_PRODUCTS_VIEWED_DAILY_SQL = f"""
SELECT visit_date, rank::INTEGER AS rank, product_id, visits FROM (
  SELECT visit_date, product_id, visits,
         row_number() OVER (PARTITION BY visit_date ORDER BY visits DESC, product_id) AS rank
  FROM (SELECT visit_date, substr(p, 11) AS product_id, count(*)::BIGINT AS visits
        FROM (SELECT {_DAY.format(t='start_time')} AS visit_date, unnest(pages_visited) AS p
              FROM session_docs WHERE start_time IS NOT NULL)
        WHERE regexp_full_match(p, '/products/prod_[0-9]{{5}}') GROUP BY 1, 2))
WHERE rank <= 10
"""

_CURRENT_LISTS = """
(SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY user_id
   ORDER BY last_updated DESC NULLS LAST) AS rn FROM recommendation_docs) WHERE rn = 1)
"""

RECOMMENDATION_COVERAGE_SQL = f"""
SELECT p AS product_id, count(DISTINCT user_id)::BIGINT AS users,
       count(DISTINCT user_id) FILTER (WHERE pos = 1)::BIGINT AS first_place_users,
       min(pos)::INTEGER AS best_position
FROM (SELECT user_id, unnest(recommended_products) AS p,
             generate_subscripts(recommended_products, 1) AS pos FROM {_CURRENT_LISTS})
WHERE p IS NOT NULL GROUP BY p
"""

DUPLICATE_REVIEW_GROUPS_SQL = """
SELECT norm_text, count(DISTINCT review_id)::BIGINT AS reviews, count(DISTINCT user_id)::BIGINT AS users,
       min(submitted_at) AS first_submitted_at
FROM (SELECT lower(trim(regexp_replace(review_text, '\\s+', ' ', 'g'))) AS norm_text, review_id, user_id,
             submitted_at FROM review_docs)
WHERE norm_text IS NOT NULL AND norm_text <> ''
GROUP BY norm_text HAVING count(DISTINCT review_id) >= 2
"""

PAGE_TRANSITIONS_SQL = """
SELECT f AS from_page, t AS to_page, count(*)::BIGINT AS transitions, count(DISTINCT session_id)::BIGINT AS sessions
FROM (SELECT session_id, pages_visited[i] AS f, pages_visited[i + 1] AS t
      FROM (SELECT session_id, pages_visited, unnest(range(1, len(pages_visited))) AS i
            FROM session_docs WHERE len(pages_visited) >= 2))
WHERE f IS NOT NULL AND t IS NOT NULL GROUP BY 1, 2
"""

MERGE_OVERLAPPING_SESSIONS_SQL = """
WITH s AS (SELECT user_id, session_id, start_time AS s, greatest(start_time, end_time) AS e
           FROM session_docs WHERE user_id IS NOT NULL AND start_time IS NOT NULL AND end_time IS NOT NULL),
r AS (SELECT *, max(e) OVER (PARTITION BY user_id ORDER BY s, e, session_id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS reach FROM s),
m AS (SELECT *, sum(CASE WHEN reach IS NULL OR epoch_us(s) - epoch_us(reach) > 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY s, e, session_id ROWS UNBOUNDED PRECEDING) AS v FROM r)
SELECT user_id, min(s) AS visit_start, max(e) AS visit_end, count(DISTINCT session_id)::BIGINT AS sessions
FROM m GROUP BY user_id, v
"""


def approx_distinct_pages_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct pages per user (HyperLogLog, within 10%)."""
    from docmart.operators import approx

    return approx.approx_distinct_pages_per_user(_sessions(spark, data_dir))


def approx_daily_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions and estimated distinct users per day (within 5%)."""
    from docmart.operators import approx

    return approx.approx_daily_active_users(_sessions(spark, data_dir))


def approx_resolution_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile resolution time per issue type."""
    from docmart.operators import approx

    return approx.approx_resolution_percentiles(_tickets(spark, data_dir))


def approx_top_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pages with at least one percent of all page visits."""
    from docmart.operators import approx

    return approx.approx_top_pages(_sessions(spark, data_dir))


def page_transition_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stationary importance of each page in the page-transition graph."""
    from docmart.operators import graph

    return graph.page_rank(reports.page_transitions(_sessions(spark, data_dir)))


def ticket_backlog_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets opened, finished and waiting at the end of each day, per issue type."""
    return reports.ticket_backlog_daily(_tickets(spark, data_dir))


def also_viewed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five products for each product that regular shoppers view in the same sessions."""
    return reports.also_viewed_products(read_shared_table(spark, data_dir, "shopper_session_docs"))

ACTIVE_USERS_ANY_PERIOD_SQL = """
WITH active AS (SELECT DISTINCT user_id, CAST(start_time AS DATE) AS day FROM session_docs
                WHERE user_id IS NOT NULL AND start_time IS NOT NULL),
days AS (SELECT DISTINCT day FROM active)
SELECT f.day AS first_day, l.day AS last_day, count(DISTINCT user_id)::BIGINT AS active_users
FROM days f JOIN days l ON f.day <= l.day JOIN active a ON a.day BETWEEN f.day AND l.day
GROUP BY ALL
"""

TICKET_HISTORY_SQL = """
WITH ranked AS (
  SELECT *, coalesce(len(messages), 0)::BIGINT AS n, row_number() OVER (PARTITION BY ticket_id, updated_at
    ORDER BY coalesce(len(messages), 0) DESC, status DESC NULLS LAST, issue_type DESC NULLS LAST, user_id DESC NULLS LAST) AS rn
  FROM ticket_docs)
SELECT ticket_id, row_number() OVER w::INTEGER AS version, user_id, status, issue_type, n AS messages,
       updated_at AS valid_from, lead(updated_at) OVER w AS valid_to
FROM ranked WHERE rn = 1 WINDOW w AS (PARTITION BY ticket_id ORDER BY updated_at NULLS FIRST)
"""


def action_paths_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sequences of actions that many sessions share, and how often a purchase follows each."""
    return frequent_paths(_sessions(spark, data_dir), "purchase")
