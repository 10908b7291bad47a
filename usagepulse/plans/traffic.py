"""Traffic jobs: hit counters and the labelled event log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.operators import traffic
from usagepulse.operators.labels import LABELS, hist_dims, labeled_events as label_events
from usagepulse.operators.trend import against_usual
from usagepulse.plans.audience import EVENT_LABELS_SQL
from usagepulse.plans.common import events, requests, table, time_range

SERVER_HITS_TOTAL_SQL = "SELECT count(DISTINCT id) AS value FROM historical_events"

SERVER_SESSIONS_TOTAL_SQL = """
SELECT count(DISTINCT id) AS value FROM http_requests WHERE vizql_session IS NOT NULL
"""

SERVER_DISTINCT_SESSIONS_SQL = "SELECT count(DISTINCT vizql_session) AS value FROM http_requests"

HITS_TOTAL_SQL = f"""
SELECT project, workbook, view, count(DISTINCT id) AS value
FROM ({EVENT_LABELS_SQL}) GROUP BY project, workbook, view
"""

WORKBOOK_HITS_TOTAL_SQL = f"""
SELECT project, workbook, count(DISTINCT id) AS value
FROM ({EVENT_LABELS_SQL}) GROUP BY project, workbook
"""

HITS_BY_DAY_SQL = f"""
SELECT CAST(created_at AS DATE) AS day, project, workbook, view, count(DISTINCT id) AS value
FROM ({EVENT_LABELS_SQL}) GROUP BY ALL
"""

LABELED_EVENTS_SQL = f"""
SELECT DISTINCT id, created_at, actor AS hist_actor_user_id, project, workbook, view
FROM ({EVENT_LABELS_SQL})
"""

VIEW_TRAFFIC_AGAINST_USUAL_SQL = f"""
WITH h AS ({HITS_BY_DAY_SQL}),
     b AS (SELECT min(day) + 28 AS first, max(day) AS last FROM h),
     s AS (SELECT DISTINCT project, workbook, view FROM h),
     d AS (SELECT CAST(unnest(generate_series(first, last, INTERVAL 1 DAY)) AS DATE) AS day FROM b),
     k AS (SELECT CAST(unnest(range(0, 5)) AS INT) AS k),
     p AS (SELECT d.day, s.*, k.k, coalesce(h.value, 0) AS value
           FROM d CROSS JOIN s CROSS JOIN k LEFT JOIN h ON h.day = d.day - 7 * k.k
           AND h.project = s.project AND h.workbook = s.workbook AND h.view = s.view),
     u AS (SELECT day, project, workbook, view, CAST(sum(value) FILTER (k = 0) AS BIGINT) AS hits,
                  CAST(median(value) FILTER (k > 0) AS DOUBLE) AS usual_hits FROM p GROUP BY ALL)
SELECT *, hits - usual_hits AS difference FROM u WHERE hits > 0 OR usual_hits > 0
"""


def _dims(spark: SparkSession, root: str, levels: int = 3) -> dict:
    names = ("hist_projects", "hist_workbooks", "hist_views")[:levels]
    return hist_dims(*[table(spark, root, n) for n in names])


def server_hits_total(spark: SparkSession, root: str) -> DataFrame:
    """Counter: every recorded event, counted once per id."""
    return traffic.count_distinct_ids(events(spark, root))


def server_sessions_total(spark: SparkSession, root: str) -> DataFrame:
    """Counter named sessions total: requests that carry a session id."""
    return traffic.session_requests(requests(spark, root))


def server_distinct_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Counter: distinct interactive sessions in the request log."""
    return traffic.distinct_sessions(requests(spark, root))


def hits_total(spark: SparkSession, root: str) -> DataFrame:
    """Counter: events per project, workbook and view name, all time."""
    return traffic.hits_by_labels(events(spark, root), _dims(spark, root))


def workbook_hits_total(spark: SparkSession, root: str) -> DataFrame:
    """Counter: events per project and workbook name, all time."""
    return traffic.hits_by_labels(events(spark, root), _dims(spark, root, 2))


def hits_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Events per UTC day and label triple over the whole history."""
    ev = events(spark, root)
    return traffic.hits_by_labels(ev, _dims(spark, root),
                                  {"day": F.to_date(F.col("created_at"))})


def view_traffic_against_usual(spark: SparkSession, root: str) -> DataFrame:
    """Hits per view and day against the median of the same weekday's last four.

    Starts on the log's 29th day; a shorter log gives no rows.
    """
    first, last = [F.to_date(F.timestamp_micros(F.lit(t).cast("long")))
                   for t in time_range(events(spark, root), "created_at")]
    return against_usual(hits_by_day(spark, root), LABELS, F.date_add(first, 28), last)


def labeled_events(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct event with its project, workbook and view names."""
    return label_events(events(spark, root), table(spark, root, "hist_projects"),
                        table(spark, root, "hist_workbooks"), table(spark, root, "hist_views"))
