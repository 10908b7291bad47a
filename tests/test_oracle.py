"""Every job with reference SQL equals DuckDB running that SQL on the same files.

Checked on the smallest extract and on the odd extract (NULL ids and names,
repeated rows, repeated keys).
"""

from __future__ import annotations

import pytest

from tests.oracle import assert_same
from usagepulse.plans import audience, latency, sessions, snapshot, traffic, usage

CASES = [
    (audience.server_users_count, audience.SERVER_USERS_COUNT_SQL),
    (audience.users_count, audience.USERS_COUNT_SQL),
    (audience.project_users_count, audience.PROJECT_USERS_COUNT_SQL),
    (audience.period_hits, audience.PERIOD_HITS_SQL),
    (audience.period_users_history, audience.PERIOD_USERS_HISTORY_SQL),
    (audience.view_users_history, audience.VIEW_USERS_HISTORY_SQL),
    (audience.server_users_backfill, audience.SERVER_USERS_BACKFILL_SQL),
    (traffic.server_hits_total, traffic.SERVER_HITS_TOTAL_SQL),
    (traffic.server_sessions_total, traffic.SERVER_SESSIONS_TOTAL_SQL),
    (traffic.server_distinct_sessions, traffic.SERVER_DISTINCT_SESSIONS_SQL),
    (traffic.hits_total, traffic.HITS_TOTAL_SQL),
    (traffic.workbook_hits_total, traffic.WORKBOOK_HITS_TOTAL_SQL),
    (traffic.hits_by_day, traffic.HITS_BY_DAY_SQL),
    (traffic.labeled_events, traffic.LABELED_EVENTS_SQL),
    (latency.content_catalog, latency.CONTENT_CATALOG_SQL),
    (latency.enriched_requests, latency.ENRICHED_REQUESTS_SQL),
    (latency.enriched_requests_unfanned, latency.ENRICHED_REQUESTS_UNFANNED_SQL),
    (latency.response_time_seconds, latency.RESPONSE_TIME_SECONDS_SQL),
    (latency.response_time_seconds_unfanned, latency.RESPONSE_TIME_SECONDS_UNFANNED_SQL),
    (latency.response_time_by_day, latency.RESPONSE_TIME_BY_DAY_SQL),
    (latency.response_time_since, latency.RESPONSE_TIME_SINCE_SQL),
    (latency.view_load_durations, latency.VIEW_LOAD_DURATIONS_SQL),
    (latency.view_load_tail, latency.VIEW_LOAD_TAIL_SQL),
    (latency.rows_since, latency.ROWS_SINCE_SQL),
    (latency.response_time_quantiles, latency.RESPONSE_TIME_QUANTILES_SQL),
    (snapshot.series_keys, snapshot.SERIES_KEYS_SQL),
    (sessions.session_bounds, sessions.SESSION_BOUNDS_SQL),
    (sessions.session_spans, sessions.SESSION_SPANS_SQL),
    (sessions.request_clock, sessions.REQUEST_CLOCK_SQL),
    (sessions.session_users, sessions.SESSION_USERS_SQL),
    (sessions.idle_session_durations, sessions.IDLE_SESSION_DURATIONS_SQL),
    (sessions.session_duration_seconds, sessions.SESSION_DURATION_SECONDS_SQL),
    (sessions.session_duration_by_day, sessions.SESSION_DURATION_BY_DAY_SQL),
    (sessions.session_duration_since, sessions.SESSION_DURATION_SINCE_SQL),
    (audience.weekly_user_retention, audience.WEEKLY_USER_RETENTION_SQL),
    (traffic.view_traffic_against_usual, traffic.VIEW_TRAFFIC_AGAINST_USUAL_SQL),
    (latency.load_time_by_concurrency, latency.LOAD_TIME_BY_CONCURRENCY_SQL),
    (usage.monthly_chargeback, usage.MONTHLY_CHARGEBACK_SQL),
    (usage.workbook_usage_report, usage.WORKBOOK_USAGE_REPORT_SQL),
    (usage.account_activity_report, usage.ACCOUNT_ACTIVITY_REPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[job.__name__ for job, _ in CASES])
@pytest.mark.parametrize("extract", ["sf001", "odd"])
def test_job_matches_reference_sql(spark, request, extract, job, sql):
    root = request.getfixturevalue(extract)
    assert_same(job(spark, root), root, sql)
