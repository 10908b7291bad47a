"""Session jobs: bounds, users, idle sessions, visits and their histograms."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.operators import sessions as S
from usagepulse.operators.concurrency import open_by_hour
from usagepulse.operators.histogram import (SESSION_DURATION_BOUNDS, histogram_rows,
                                            histogram_wide)
from usagepulse.operators.segments import session_segments as split_segments
from usagepulse.operators.segments import visit_duration_by_user as user_visits
from usagepulse.operators.segments import visit_extents
from usagepulse.plans.common import (as_micros, histogram_sql, micros_literal, requests,
                                     table)

SESSION_BOUNDS_SQL = """
SELECT vizql_session, min(created_at) AS first_created_at, max(created_at) AS last_created_at,
       max(completed_at) AS last_completed_at, count(DISTINCT id) AS request_count,
       count(DISTINCT user_id) AS user_count
FROM http_requests WHERE vizql_session IS NOT NULL GROUP BY vizql_session
"""

SESSION_SPANS_SQL = """
SELECT vizql_session,
       (epoch_us(max(created_at)) - epoch_us(min(created_at))) / 1e6 AS span_seconds
FROM http_requests WHERE vizql_session IS NOT NULL GROUP BY vizql_session
"""

REQUEST_CLOCK_SQL = "SELECT max(completed_at) AS clock FROM http_requests"

SESSION_USERS_SQL = """
SELECT DISTINCT r.vizql_session, u.id AS user_id, u.name, u.login_at, u.friendly_name,
       u.licensing_role_id, u.licensing_role_name, u.domain_id, u.system_user_id,
       u.domain_name, u.domain_short_name, u.site_id
FROM http_requests r JOIN server_users u ON r.user_id = u.id
WHERE r.vizql_session IS NOT NULL
"""

IDLE_SESSION_DURATIONS_SQL = """
WITH s AS (SELECT vizql_session, min(created_at) AS start_at, max(completed_at) AS end_at
           FROM http_requests WHERE vizql_session IS NOT NULL GROUP BY vizql_session),
     c AS (SELECT max(completed_at) AS clock FROM http_requests)
SELECT vizql_session, start_at, end_at,
       (epoch_us(end_at) - epoch_us(start_at)) / 1e6 AS duration_seconds, clock
FROM s, c WHERE end_at IS NOT NULL AND epoch_us(clock) - epoch_us(end_at) >= 3600000000
"""


_IDLE_OBS = """
    SELECT epoch_us(end_at) - epoch_us(start_at) AS d_us, CAST(end_at AS DATE) AS day, end_at
    FROM (SELECT vizql_session, min(created_at) AS start_at, max(completed_at) AS end_at
          FROM http_requests WHERE vizql_session IS NOT NULL GROUP BY vizql_session),
         (SELECT max(completed_at) AS clock FROM http_requests)
    WHERE end_at IS NOT NULL AND epoch_us(clock) - epoch_us(end_at) >= 3600000000
"""

SESSION_DURATION_SECONDS_SQL = histogram_sql(_IDLE_OBS, SESSION_DURATION_BOUNDS)
SESSION_DURATION_BY_DAY_SQL = histogram_sql(_IDLE_OBS, SESSION_DURATION_BOUNDS, "obs.day")
# With its default, unbounded window the windowed histogram is the whole one.
SESSION_DURATION_SINCE_SQL = SESSION_DURATION_SECONDS_SQL


def session_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Per session: first and last request start, last completion, requests, users."""
    return S.session_bounds(requests(spark, root))


def session_spans(spark: SparkSession, root: str) -> DataFrame:
    """Per session: last request start minus first request start, in seconds."""
    return S.session_spans(requests(spark, root))


def request_clock(spark: SparkSession, root: str) -> DataFrame:
    """The request log's own clock: its newest completion."""
    return S.request_clock(requests(spark, root))


def session_users(spark: SparkSession, root: str) -> DataFrame:
    """Distinct session and known-user pairs with the user's attributes."""
    return S.session_users(requests(spark, root), table(spark, root, "server_users"))


def idle_session_durations(spark: SparkSession, root: str, idle_seconds: int = 3600
                           ) -> DataFrame:
    """Sessions idle for at least ``idle_seconds`` by the log's clock, with durations."""
    return S.idle_session_durations(requests(spark, root), idle_seconds)


def session_duration_seconds(spark: SparkSession, root: str, idle_seconds: int = 3600
                             ) -> DataFrame:
    """Histogram of idle-session durations; always one row per bound."""
    idle = S.idle_sessions(requests(spark, root), idle_seconds)
    wide = histogram_wide(idle, [], F.col("duration_us"), SESSION_DURATION_BOUNDS)
    return histogram_rows(wide, [], SESSION_DURATION_BOUNDS)


def session_duration_by_day(spark: SparkSession, root: str, idle_seconds: int = 3600
                            ) -> DataFrame:
    """Idle-session duration histograms per UTC day of the session's end."""
    idle = S.idle_sessions(requests(spark, root), idle_seconds).withColumn(
        "day", F.to_date("end_at"))
    wide = histogram_wide(idle, ["day"], F.col("duration_us"), SESSION_DURATION_BOUNDS)
    return histogram_rows(wide, ["day"], SESSION_DURATION_BOUNDS)


def session_duration_since(spark: SparkSession, root: str, since=None, until=None,
                           idle_seconds: int = 3600) -> DataFrame:
    """Session-duration histogram of sessions whose idle hour ended in ``(since, until]``.

    Idleness is judged over the whole table; the window only selects which
    idle sessions are observed.  Open bounds default to minus and plus
    infinity.
    """
    idle = S.idle_sessions(requests(spark, root), idle_seconds)
    closed_at = F.col("end_at") + F.make_dt_interval(secs=F.lit(idle_seconds))
    if since is not None:
        idle = idle.where(closed_at > micros_literal(as_micros(since)))
    if until is not None:
        idle = idle.where(closed_at <= micros_literal(as_micros(until)))
    wide = histogram_wide(idle, [], F.col("duration_us"), SESSION_DURATION_BOUNDS)
    return histogram_rows(wide, [], SESSION_DURATION_BOUNDS)


def session_segments(spark: SparkSession, root: str, idle_seconds: int = 3600) -> DataFrame:
    """Visits: sessions split at idle gaps, with a flag for visits the clock has closed."""
    return split_segments(requests(spark, root), idle_seconds)


def visit_duration_by_user(spark: SparkSession, root: str, idle_seconds: int = 3600) -> DataFrame:
    """How long each user spends on the server per day: their finished visits."""
    return user_visits(requests(spark, root), idle_seconds)


def concurrent_visits_by_hour(spark: SparkSession, root: str, idle_seconds: int = 3600
                              ) -> DataFrame:
    """Visits open in every UTC hour, and the most open at one moment of it."""
    return open_by_hour(visit_extents(requests(spark, root), idle_seconds))
