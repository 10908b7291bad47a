"""Audience jobs: distinct users per calendar period.

The gauges read "so far this month / week / day / hour" at an evaluation
time ``as_of`` (default: the newest event in the log).  The history jobs give
the same counts for every calendar bucket, and the backfill rebuilds the
gauge as it read at the end of every hour.  Approximate variants use
mergeable HLL sketches when an exact distinct count is too costly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS, period_cutoffs
from usagepulse.operators import audience
from usagepulse.operators.labels import LABELS, hist_dims
from usagepulse.operators.retention import weekly_retention
from usagepulse.plans.common import (as_micros, events, micros_literal, resolve_as_of, table,
                                     time_range)

# The labelled event view that the reference SQL below is written against:
# names of the event's project, workbook and view, '' when missing.
EVENT_LABELS_SQL = """
    SELECT e.id, e.created_at, e.hist_actor_user_id AS actor,
           coalesce(p.name, '') AS project, coalesce(w.name, '') AS workbook,
           coalesce(v.name, '') AS view
    FROM historical_events e
    LEFT JOIN hist_projects p ON e.hist_project_id = p.id
    LEFT JOIN hist_workbooks w ON e.hist_workbook_id = w.id
    LEFT JOIN hist_views v ON e.hist_view_id = v.id
"""

# Period cutoffs at the default evaluation time (the newest event).
CUTOFFS_SQL = """
    SELECT period, CASE period WHEN 'month' THEN date_trunc('month', as_of)
                               WHEN 'week' THEN date_trunc('week', as_of)
                               WHEN 'day' THEN date_trunc('day', as_of)
                               ELSE date_trunc('hour', as_of) END AS cutoff
    FROM (SELECT max(created_at) AS as_of FROM historical_events),
         (VALUES ('month'), ('week'), ('day'), ('hour')) AS t(period)
"""

SERVER_USERS_COUNT_SQL = f"""
WITH c AS ({CUTOFFS_SQL})
SELECT c.period, count(DISTINCT e.hist_actor_user_id) AS value
FROM c LEFT JOIN historical_events e ON e.created_at >= c.cutoff
GROUP BY c.period
"""

USERS_COUNT_SQL = f"""
WITH c AS ({CUTOFFS_SQL}), ev AS ({EVENT_LABELS_SQL})
SELECT c.period, ev.project, ev.workbook, ev.view, count(DISTINCT ev.actor) AS value
FROM ev JOIN c ON ev.created_at >= c.cutoff
GROUP BY c.period, ev.project, ev.workbook, ev.view
"""

PROJECT_USERS_COUNT_SQL = f"""
WITH c AS ({CUTOFFS_SQL}), ev AS ({EVENT_LABELS_SQL})
SELECT c.period, ev.project, count(DISTINCT ev.actor) AS value
FROM ev JOIN c ON ev.created_at >= c.cutoff
GROUP BY c.period, ev.project
"""

PERIOD_HITS_SQL = f"""
WITH c AS ({CUTOFFS_SQL}), ev AS ({EVENT_LABELS_SQL})
SELECT c.period, ev.project, ev.workbook, ev.view, count(DISTINCT ev.id) AS value
FROM ev JOIN c ON ev.created_at >= c.cutoff
GROUP BY c.period, ev.project, ev.workbook, ev.view
"""

_BUCKETS_SQL = """
    SELECT 'month' AS period, date_trunc('month', created_at) AS period_start, * FROM src
    UNION ALL SELECT 'week', date_trunc('week', created_at), * FROM src
    UNION ALL SELECT 'day', date_trunc('day', created_at), * FROM src
    UNION ALL SELECT 'hour', date_trunc('hour', created_at), * FROM src
"""

PERIOD_USERS_HISTORY_SQL = f"""
WITH src AS (SELECT created_at, hist_actor_user_id AS actor FROM historical_events
             WHERE created_at IS NOT NULL),
     b AS ({_BUCKETS_SQL})
SELECT period, period_start, count(DISTINCT actor) AS value
FROM b GROUP BY period, period_start
"""

VIEW_USERS_HISTORY_SQL = f"""
WITH src AS ({EVENT_LABELS_SQL} WHERE e.created_at IS NOT NULL),
     b AS ({_BUCKETS_SQL})
SELECT period, period_start, project, workbook, view, count(DISTINCT actor) AS value
FROM b GROUP BY period, period_start, project, workbook, view
"""

# Backfill over the whole history: every hour from the first to the last event.
SERVER_USERS_BACKFILL_SQL = """
WITH r AS (SELECT date_trunc('hour', min(created_at)) AS f, date_trunc('hour', max(created_at)) AS t
           FROM historical_events),
     h AS (SELECT unnest(generate_series(f, t, INTERVAL 1 HOUR)) AS hour_start FROM r),
     p AS (SELECT hour_start, period,
                  CASE period WHEN 'month' THEN date_trunc('month', hour_start)
                              WHEN 'week' THEN date_trunc('week', hour_start)
                              WHEN 'day' THEN date_trunc('day', hour_start)
                              ELSE hour_start END AS cutoff,
                  hour_start + INTERVAL 1 HOUR - INTERVAL 1 MICROSECOND AS as_of
           FROM h, (VALUES ('month'), ('week'), ('day'), ('hour')) AS v(period))
SELECT p.hour_start, p.period, count(DISTINCT e.hist_actor_user_id) AS value
FROM p LEFT JOIN historical_events e ON e.created_at >= p.cutoff AND e.created_at <= p.as_of
GROUP BY p.hour_start, p.period
"""

WEEKLY_USER_RETENTION_SQL = """
WITH a AS (SELECT DISTINCT hist_actor_user_id AS u, CAST(date_trunc('week', created_at) AS DATE) AS w
           FROM historical_events),
     f AS (SELECT u, min(w) AS c FROM a WHERE u IS NOT NULL GROUP BY u),
     s AS (SELECT c, count(*) AS n FROM f GROUP BY c),
     g AS (SELECT c, n, CAST(unnest(range(0, (SELECT max(w) FROM a) - c + 1, 7)) // 7 AS INT) AS k
           FROM s),
     t AS (SELECT c, (w - c) // 7 AS k, count(*) AS active FROM f JOIN a USING (u) GROUP BY ALL)
SELECT g.c AS cohort_week, g.k AS week_number, g.n AS cohort_users,
       coalesce(active, 0) AS active_users, coalesce(active, 0) / g.n AS retained_share
FROM g LEFT JOIN t ON g.c = t.c AND g.k = t.k
"""


def _event_dims(spark: SparkSession, root: str, levels: int = 3) -> dict:
    names = ("hist_projects", "hist_workbooks", "hist_views")[:levels]
    return hist_dims(*[table(spark, root, n) for n in names])


def server_users_count(spark: SparkSession, root: str, as_of=None, zone: str = "UTC") -> DataFrame:
    """Gauge: distinct users so far this month, week, day and hour, server-wide."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.users_so_far(events(spark, root), cutoffs)


def users_count(spark: SparkSession, root: str, as_of=None, zone: str = "UTC") -> DataFrame:
    """Gauge: distinct users so far this period per project, workbook and view name."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.users_so_far(events(spark, root), cutoffs, _event_dims(spark, root))


def project_users_count(spark: SparkSession, root: str, as_of=None, zone: str = "UTC"
                        ) -> DataFrame:
    """Gauge: distinct users so far this period per project name."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.users_so_far(events(spark, root), cutoffs, _event_dims(spark, root, 1))


def period_hits(spark: SparkSession, root: str, as_of=None, zone: str = "UTC") -> DataFrame:
    """Events so far this period per project, workbook and view name."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.hits_so_far(events(spark, root), cutoffs, _event_dims(spark, root))


def period_users_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users for every calendar month, week, day and hour, server-wide."""
    return audience.users_per_bucket(events(spark, root))


def view_users_history(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users for every calendar bucket and content label triple."""
    return audience.users_per_bucket(events(spark, root), _event_dims(spark, root)).select(
        "period", "period_start", *LABELS, "value")


def server_users_backfill(spark: SparkSession, root: str, start=None, end=None) -> DataFrame:
    """The server users gauge as read at the end of every hour from ``start`` to ``end``.

    Both are UTC hour starts; by default the whole history of the log.
    """
    ev = events(spark, root)
    if start is None or end is None:
        lo, hi = time_range(ev, "created_at")
        start = lo if start is None else start
        end = hi if end is None else end
    first = F.date_trunc("hour", micros_literal(as_micros(start)))
    last = F.date_trunc("hour", micros_literal(as_micros(end)))
    return audience.users_at_hour_ends(ev, first, last)


def weekly_user_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen in a week, how many are active in each later week."""
    return weekly_retention(events(spark, root))


def approx_server_users_count(spark: SparkSession, root: str, as_of=None, zone: str = "UTC"
                              ) -> DataFrame:
    """Estimated server users gauge (HLL sketches, about 0.8% standard error)."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.approx_users_so_far(events(spark, root), cutoffs)


def approx_users_count(spark: SparkSession, root: str, as_of=None, zone: str = "UTC"
                       ) -> DataFrame:
    """Estimated users gauge per label triple; the same rows as ``users_count``."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of), zone)
    return audience.approx_users_so_far(events(spark, root), cutoffs, _event_dims(spark, root))


def approx_period_users_history(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct users for every calendar bucket, server-wide."""
    return audience.approx_users_per_bucket(events(spark, root))


__all__ = ["PERIODS"]
