"""Queries agree with their reference SQL run by DuckDB on the same files."""

import pytest

from docmart.plans import marts, quality, reports, tables
from tests.compare import assert_same_rows

CASES = [
    (marts.user_activity_mart, marts.USER_ACTIVITY_MART_SQL),
    (marts.support_efficiency_mart, marts.SUPPORT_EFFICIENCY_MART_SQL),
    (marts.current_support_efficiency_mart, marts.CURRENT_SUPPORT_EFFICIENCY_MART_SQL),
    (tables.flatten_user_sessions, tables.FLATTEN_USER_SESSIONS_SQL),
    (tables.flatten_session_pages, tables.FLATTEN_SESSION_PAGES_SQL),
    (tables.flatten_session_actions, tables.FLATTEN_SESSION_ACTIONS_SQL),
    (tables.flatten_support_tickets, tables.FLATTEN_SUPPORT_TICKETS_SQL),
    (tables.flatten_ticket_messages, tables.FLATTEN_TICKET_MESSAGES_SQL),
    (tables.flatten_user_recommendations, tables.FLATTEN_USER_RECOMMENDATIONS_SQL),
    (tables.flatten_recommendation_products, tables.FLATTEN_RECOMMENDATION_PRODUCTS_SQL),
    (tables.flatten_moderation_queue, tables.FLATTEN_MODERATION_QUEUE_SQL),
    (tables.flatten_moderation_flags, tables.FLATTEN_MODERATION_FLAGS_SQL),
    (quality.check_rating_range, quality.CHECK_RATING_RANGE_SQL),
    (quality.check_length_limits, quality.CHECK_LENGTH_LIMITS_SQL),
    (quality.check_unique_keys, quality.CHECK_UNIQUE_KEYS_SQL),
    (reports.daily_session_summary, reports.DAILY_SESSION_SUMMARY_SQL),
    (reports.page_popularity, reports.PAGE_POPULARITY_SQL),
    (reports.purchase_funnel, reports.PURCHASE_FUNNEL_SQL),
    (reports.product_review_summary, reports.PRODUCT_REVIEW_SUMMARY_SQL),
    (reports.flag_outcomes, reports.FLAG_OUTCOMES_SQL),
    (reports.moderation_daily_status, reports.MODERATION_DAILY_STATUS_SQL),
    (reports.rolling_7day_active_users, reports.ROLLING_7DAY_ACTIVE_USERS_SQL),
    (reports.time_between_sessions, reports.TIME_BETWEEN_SESSIONS_SQL),
    (reports.weekly_retention_cohorts, reports.WEEKLY_RETENTION_COHORTS_SQL),
    (reports.top_products_viewed_daily, reports.TOP_PRODUCTS_VIEWED_DAILY_SQL),
    (reports.recommendation_coverage, reports.RECOMMENDATION_COVERAGE_SQL),
    (reports.duplicate_review_groups, reports.DUPLICATE_REVIEW_GROUPS_SQL),
    (reports.page_transitions, reports.PAGE_TRANSITIONS_SQL),
    (reports.merge_overlapping_sessions, reports.MERGE_OVERLAPPING_SESSIONS_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, job, sql, folder):
    import os

    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    assert_same_rows(job(spark, data), sql, data) >= 0
