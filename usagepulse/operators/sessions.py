"""Interactive sessions of the request log.

A session is every request sharing a non-NULL ``vizql_session`` (compared
exactly).  Requests without a session are a quarter of the log; they are
filtered out before any grouping or join on the session id so they never form
one hot partition.  Per-session aggregates use partial aggregation, so a
session with a very large number of requests is reduced map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds

SESSION = "vizql_session"
USER_COLUMNS = ("name", "login_at", "friendly_name", "licensing_role_id", "licensing_role_name",
                "domain_id", "system_user_id", "domain_name", "domain_short_name", "site_id")


def with_session(requests: DataFrame) -> DataFrame:
    return requests.where(F.col(SESSION).isNotNull())


def request_clock(requests: DataFrame) -> DataFrame:
    """The log's own clock: newest non-NULL completion of any request."""
    return requests.agg(F.max("completed_at").alias("clock"))


def clock_value(requests: DataFrame) -> Column:
    """The clock as a scalar subquery, usable in any expression."""
    return request_clock(requests).scalar()


def session_bounds(requests: DataFrame) -> DataFrame:
    """First and last request start, last completion, requests and users.

    Requests and users are counted in two levels each, so no row is repeated
    before a shuffle and a large session is spread over many tasks.
    """
    reqs = with_session(requests)
    per_request = reqs.groupBy(SESSION, "id").agg(
        F.min("created_at").alias("_first"), F.max("created_at").alias("_last"),
        F.max("completed_at").alias("_completed"))
    extent = per_request.groupBy(SESSION).agg(
        F.min("_first").alias("first_created_at"), F.max("_last").alias("last_created_at"),
        F.max("_completed").alias("last_completed_at"), F.count("id").alias("request_count"))
    users = (reqs.where(F.col("user_id").isNotNull()).select(SESSION, "user_id").distinct()
             .groupBy(SESSION).agg(F.count("*").alias("user_count")))
    return extent.join(users, SESSION, "left").withColumn(
        "user_count", F.coalesce("user_count", F.lit(0)))


def session_spans(requests: DataFrame) -> DataFrame:
    """Last request start minus first request start, in seconds."""
    spans = with_session(requests).groupBy(SESSION).agg(
        F.min("created_at").alias("_lo"), F.max("created_at").alias("_hi"))
    return spans.select(SESSION, to_seconds(micros_between(F.col("_lo"), F.col("_hi")))
                        .alias("span_seconds"))


def session_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Distinct (session, known user) pairs with the user's attributes."""
    pairs = (with_session(requests).where(F.col("user_id").isNotNull())
             .select(SESSION, "user_id").distinct())
    known = users.select(F.col("id").alias("user_id"), *USER_COLUMNS)
    return pairs.join(known, "user_id").select(SESSION, "user_id", *USER_COLUMNS)


def session_user_counts(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Number of distinct known users per session (sessions with at least one)."""
    pairs = (with_session(requests).where(F.col("user_id").isNotNull())
             .select(SESSION, "user_id").distinct())
    known = users.select(F.col("id").alias("user_id"))
    return pairs.join(known, "user_id").groupBy(SESSION).agg(F.count("*").alias("session_users"))


def session_extent(requests: DataFrame) -> DataFrame:
    """Per session: least ``created_at`` (start) and greatest completion (end)."""
    return with_session(requests).groupBy(SESSION).agg(
        F.min("created_at").alias("start_at"), F.max("completed_at").alias("end_at"))


def idle_sessions(requests: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    """Sessions whose last completion is at least ``idle_seconds`` before the clock.

    The clock is the newest completion over all requests, with or without a
    session; it is computed once as a scalar subquery.  A session with no
    completion has no end and is never idle.
    """
    clock = clock_value(requests)
    extent = session_extent(requests).where(F.col("end_at").isNotNull())
    idle = extent.where(micros_between(F.col("end_at"), clock) >= F.lit(idle_seconds * 1_000_000))
    return idle.select(SESSION, "start_at", "end_at",
                       micros_between(F.col("start_at"), F.col("end_at")).alias("duration_us"),
                       clock.alias("clock"))


def idle_session_durations(requests: DataFrame, idle_seconds: int = 3600) -> DataFrame:
    idle = idle_sessions(requests, idle_seconds)
    return idle.select(SESSION, "start_at", "end_at",
                       to_seconds(F.col("duration_us")).alias("duration_seconds"), "clock")
