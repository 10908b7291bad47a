"""Latency jobs: the enriched request dataset and view-load time histograms.

A view load is a request whose action is exactly ``bootstrapSession`` or
``show``; its latency is ``completed_at - created_at``.  The labelled
histograms observe a load once per catalog view matching its sheet whose
workbook has a project, and - in the fanned form, as the metrics exporter
computes it - once more per known user of the request's session.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between
from usagepulse.operators import requests as R
from usagepulse.operators.histogram import (RESPONSE_TIME_BOUNDS, histogram_rows,
                                            quantiles_from_buckets)
from usagepulse.operators.in_flight import load_times_in_flight
from usagepulse.operators.ordering import drop_first
from usagepulse.plans.common import (as_micros, histogram_sql, micros_literal, requests, table,
                                     time_range)
from usagepulse.session import run_folder
from usagepulse.sinks.tables import write_table

LABELS = ["project", "workbook", "view"]

CATALOG_SQL = """
    SELECT v.id AS view_id, v.name AS view_name, v.view_url, v.created_at AS view_created_at,
           v.owner_id AS view_owner_id, v.owner_name AS view_owner_name, v."index", v.title,
           v.caption, v.site_id AS view_site_id, w.id AS workbook_id, w.name AS workbook_name,
           w.workbook_url, w.created_at AS workbook_created_at,
           w.updated_at AS workbook_updated_at, w.owner_id AS workbook_owner_id,
           w.owner_name AS workbook_owner_name, w.project_id, w.project_name, w.size,
           w.view_count, w.system_user_id AS workbook_system_user_id,
           w.site_id AS workbook_site_id
    FROM content_views v JOIN content_workbooks w ON v.workbook_id = w.id
"""
CONTENT_CATALOG_SQL = CATALOG_SQL

_SESSION_USERS = """
    SELECT DISTINCT q.vizql_session AS su_session, u.id AS _users_id, u.name AS _users_name,
           u.login_at AS _users_login_at, u.friendly_name AS _users_friendly_name,
           u.system_user_id AS _users_system_user_id, u.domain_name AS _users_domain_name,
           u.domain_short_name AS _users_domain_short_name
    FROM http_requests q JOIN server_users u ON q.user_id = u.id
    WHERE q.vizql_session IS NOT NULL
"""
_OWN_USER = """
    SELECT u.id AS _users_id, u.name AS _users_name, u.login_at AS _users_login_at,
           u.friendly_name AS _users_friendly_name, u.system_user_id AS _users_system_user_id,
           u.domain_name AS _users_domain_name, u.domain_short_name AS _users_domain_short_name
    FROM server_users u
"""
_SESSION_BOUNDS = """
    SELECT vizql_session AS b_session, max(completed_at) AS _http_requests_max_completed_at,
           min(created_at) AS _http_requests_min_created_at
    FROM http_requests WHERE vizql_session IS NOT NULL GROUP BY vizql_session
"""
_ENRICHED_COLUMNS = """
    r.id AS _http_requests_id, r.action AS _http_requests_action,
    r.http_referer AS _http_requests_http_referer,
    r.http_user_agent AS _http_requests_http_user_agent,
    r.http_request_uri AS _http_requests_http_request_uri,
    r.created_at AS _http_requests_created_at, r.completed_at AS _http_requests_completed_at,
    r.worker AS _http_requests_worker, r.vizql_session AS _http_requests_vizql_session,
    r.user_ip AS _http_requests_user_ip, r.currentsheet,
    su._users_id, su._users_name, su._users_login_at, su._users_friendly_name,
    su._users_system_user_id, su._users_domain_name, su._users_domain_short_name,
    c.view_id AS _views_id, c.view_name AS _views_name, c.view_url AS _views_view_url,
    c.view_created_at AS _views_created_at, c.title AS _views_title,
    c.workbook_id AS _workbooks_id, c.workbook_name AS _workbooks_name,
    c.workbook_url AS _workbooks_workbook_url, c.workbook_created_at AS _workbooks_created_at,
    c.workbook_updated_at AS _workbooks_updated_at, c.workbook_owner_id AS _workbooks_owner_id,
    c.size AS _workbooks_size, c.workbook_owner_name AS _workbooks_owner_name,
    c.project_name AS _workbooks_project_name,
    b._http_requests_max_completed_at, b._http_requests_min_created_at
"""

# The enriched dataset: each distinct request with every known user of its
# session, every catalog view matching its sheet and its session's bounds.
ENRICHED_REQUESTS_SQL = f"""
SELECT {_ENRICHED_COLUMNS}
FROM (SELECT DISTINCT * FROM http_requests) r
LEFT JOIN ({_SESSION_USERS}) su ON r.vizql_session = su.su_session
LEFT JOIN ({CATALOG_SQL}) c ON r.currentsheet = c.view_url
LEFT JOIN ({_SESSION_BOUNDS}) b ON r.vizql_session = b.b_session
"""

ENRICHED_REQUESTS_UNFANNED_SQL = f"""
SELECT _http_requests_id, _http_requests_action, _http_requests_created_at,
       _http_requests_completed_at, _http_requests_vizql_session, currentsheet, _users_id,
       _users_name, _users_domain_name, _views_id, _views_name, _workbooks_id, _workbooks_name,
       _workbooks_project_name, _http_requests_max_completed_at, _http_requests_min_created_at
FROM (
SELECT {_ENRICHED_COLUMNS}
FROM (SELECT DISTINCT * FROM http_requests) r
LEFT JOIN ({_OWN_USER}) su ON r.user_id = su._users_id
LEFT JOIN ({CATALOG_SQL}) c ON r.currentsheet = c.view_url
LEFT JOIN ({_SESSION_BOUNDS}) b ON r.vizql_session = b.b_session)
"""

_VIEW_LOAD_ROWS = f"""
    SELECT _http_requests_id AS request_id, _users_id AS user_id, _views_id AS view_id,
           _workbooks_project_name AS project, _workbooks_name AS workbook,
           _views_name AS view, _http_requests_created_at AS created_at,
           _http_requests_completed_at AS completed_at,
           epoch_us(_http_requests_completed_at) - epoch_us(_http_requests_created_at) AS d_us
    FROM ({ENRICHED_REQUESTS_SQL})
    WHERE _http_requests_action IN ('bootstrapSession', 'show')
      AND _workbooks_project_name IS NOT NULL
"""

VIEW_LOAD_DURATIONS_SQL = f"""
SELECT request_id, user_id, view_id, project, workbook, view, created_at,
       d_us / 1e6 AS duration_seconds
FROM ({_VIEW_LOAD_ROWS})
ORDER BY created_at, request_id, user_id NULLS LAST, view_id NULLS LAST
"""

VIEW_LOAD_TAIL_SQL = VIEW_LOAD_DURATIONS_SQL + " OFFSET 1000"

RESPONSE_TIME_SECONDS_SQL = histogram_sql(
    f"SELECT project, workbook, view, d_us FROM ({_VIEW_LOAD_ROWS}) WHERE d_us IS NOT NULL",
    RESPONSE_TIME_BOUNDS, "obs.project, obs.workbook, obs.view")

RESPONSE_TIME_BY_DAY_SQL = histogram_sql(
    f"""SELECT CAST(created_at AS DATE) AS day, project, workbook, view, d_us
        FROM ({_VIEW_LOAD_ROWS}) WHERE d_us IS NOT NULL""",
    RESPONSE_TIME_BOUNDS, "obs.day, obs.project, obs.workbook, obs.view")

# Default window: completions during the last calendar day of the log.
RESPONSE_TIME_SINCE_SQL = histogram_sql(
    f"""SELECT project, workbook, view, d_us FROM ({_VIEW_LOAD_ROWS}),
               (SELECT max(completed_at) AS clock FROM http_requests)
        WHERE d_us IS NOT NULL AND completed_at > date_trunc('day', clock)
          AND completed_at <= clock""",
    RESPONSE_TIME_BOUNDS, "obs.project, obs.workbook, obs.view")

# Completed view loads, once per matching catalog view with a project.
UNFANNED_OBSERVATIONS_SQL = f"""
    SELECT c.project_name AS project, c.workbook_name AS workbook, c.view_name AS view,
           r.created_at, epoch_us(r.completed_at) - epoch_us(r.created_at) AS d_us
    FROM (SELECT DISTINCT * FROM http_requests) r JOIN ({CATALOG_SQL}) c
      ON r.currentsheet = c.view_url
    WHERE r.action IN ('bootstrapSession', 'show') AND c.project_name IS NOT NULL
      AND r.completed_at IS NOT NULL
"""

RESPONSE_TIME_SECONDS_UNFANNED_SQL = histogram_sql(
    UNFANNED_OBSERVATIONS_SQL, RESPONSE_TIME_BOUNDS, "obs.project, obs.workbook, obs.view")

# Default window: requests started during the last seven days of the log.
# Ranks are counted from 1: the least time that 50 % and 95 % of a row's loads do not exceed.
LOAD_TIME_BY_CONCURRENCY_SQL = """
WITH r AS (SELECT DISTINCT id, worker, action, created_at AS a, completed_at AS b
           FROM http_requests WHERE worker IS NOT NULL AND completed_at IS NOT NULL),
     l AS (SELECT r.id, r.worker, epoch_us(r.b) - epoch_us(r.a) AS d_us, count(o.id) AS in_flight
           FROM r LEFT JOIN r o ON o.worker = r.worker AND o.a <= r.a AND o.b > r.a AND o.id <> r.id
           WHERE r.action IN ('bootstrapSession', 'show') GROUP BY ALL),
     g AS (SELECT worker, in_flight, count(*) AS n, list_sort(list(d_us)) AS d FROM l GROUP BY ALL)
SELECT worker, in_flight, n AS load_count, d[(n * 50 + 99) // 100] / 1e6 AS median_seconds,
       d[(n * 95 + 99) // 100] / 1e6 AS p95_seconds
FROM g
"""

ROWS_SINCE_SQL = """
SELECT DISTINCT r.* FROM http_requests r, (SELECT max(created_at) AS hi FROM http_requests)
WHERE r.created_at > hi - INTERVAL 7 DAY AND r.created_at <= hi
"""


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return R.content_catalog(table(spark, root, "content_views"),
                             table(spark, root, "content_workbooks"))


def content_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Views joined to their workbooks: what request sheets are matched against."""
    return _catalog(spark, root)


def enriched_requests(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """The wide request dataset with session-user fan-out, written as a table."""
    df = R.enriched_requests(requests(spark, root), table(spark, root, "server_users"),
                             table(spark, root, "content_views"),
                             table(spark, root, "content_workbooks"), fanout=True)
    return write_table(df, output or run_folder(spark, "enriched_requests"))


def enriched_requests_unfanned(spark: SparkSession, root: str) -> DataFrame:
    """The request dataset with each request's own user: one row per catalog match."""
    df = R.enriched_requests(requests(spark, root), table(spark, root, "server_users"),
                             table(spark, root, "content_views"),
                             table(spark, root, "content_workbooks"), fanout=False)
    return df.select(
        "_http_requests_id", "_http_requests_action", "_http_requests_created_at",
        "_http_requests_completed_at", "_http_requests_vizql_session", "currentsheet",
        "_users_id", "_users_name", "_users_domain_name", "_views_id", "_views_name",
        "_workbooks_id", "_workbooks_name", "_workbooks_project_name",
        "_http_requests_max_completed_at", "_http_requests_min_created_at")


def _response_histogram(spark: SparkSession, root: str, fanout: bool = True,
                        extra_keys: dict | None = None, window=(None, None)) -> DataFrame:
    users = table(spark, root, "server_users") if fanout else None
    wide = R.response_time_wide(requests(spark, root), users, _catalog(spark, root),
                                extra_keys=extra_keys, fanout=fanout, completed_window=window)
    keys = list(extra_keys or {}) + LABELS
    return histogram_rows(wide, keys, RESPONSE_TIME_BOUNDS)


def response_time_seconds(spark: SparkSession, root: str, output: str | None = None
                          ) -> DataFrame:
    """Latency histogram per project, workbook and view, with session-user fan-out.

    The histogram table is written to ``output`` (a fresh folder below the
    shared root by default) and read back.
    """
    df = _response_histogram(spark, root, fanout=True)
    return write_table(df, output or run_folder(spark, "response_time_seconds"))


def response_time_seconds_unfanned(spark: SparkSession, root: str) -> DataFrame:
    """Latency histogram counting each request once per matching catalog view."""
    return _response_histogram(spark, root, fanout=False)


def response_time_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Latency histograms per UTC day of request start and label triple."""
    return _response_histogram(spark, root, extra_keys={"day": F.to_date("created_at")}
                               ).select("day", *LABELS, "le", "bucket_count", "obs_count",
                                        "obs_sum")


def _last_day_window(spark: SparkSession, root: str, since, until) -> tuple[int, int]:
    if since is None or until is None:
        _, clock = time_range(requests(spark, root), "completed_at")
        until = clock if until is None else as_micros(until)
        since = (clock // 86_400_000_000) * 86_400_000_000 if since is None else as_micros(since)
    return as_micros(since), as_micros(until)


def response_time_since(spark: SparkSession, root: str, since=None, until=None) -> DataFrame:
    """Latency histogram of requests completed in ``(since, until]``.

    Fan-out and catalog matches are computed over the whole table.  By
    default the window is the last calendar day of the log, up to its clock.
    """
    lo, hi = _last_day_window(spark, root, since, until)
    return _response_histogram(spark, root, fanout=True,
                               window=(micros_literal(lo), micros_literal(hi)))


def _start_order() -> list:
    """Request start order of the observations: start time, request, user, view."""
    return [F.asc_nulls_last(c) for c in ("created_at", "request_id", "user_id", "view_id")]


def _view_load_rows(spark: SparkSession, root: str) -> DataFrame:
    return R.view_load_observations(requests(spark, root), table(spark, root, "server_users"),
                                    _catalog(spark, root), fanout=True, with_incomplete=True)


def view_load_durations(spark: SparkSession, root: str) -> DataFrame:
    """The per-row observations behind the latency histogram, in request start order."""
    return _view_load_rows(spark, root).orderBy(*_start_order())


def view_load_tail(spark: SparkSession, root: str, n: int = 1000) -> DataFrame:
    """The view-load observations left after skipping the first ``n`` in start order."""
    return drop_first(_view_load_rows(spark, root), _start_order(), n)


def approx_response_time_percentiles(spark: SparkSession, root: str,
                                     fractions: Sequence[float] = (0.5, 0.9, 0.99),
                                     accuracy: int = 10000) -> DataFrame:
    """Approximate latency percentiles per label triple, with the exact count.

    Observations are the fanned ones of ``response_time_seconds``: a request
    weighted by its session users is repeated that many times (the weight is
    the number of users in one session, a small number).  With the default
    accuracy the rank error is at most 1/10000.
    """
    loads = R.with_session_weight(R.view_loads(requests(spark, root)), requests(spark, root),
                                  table(spark, root, "server_users"))
    matched = loads.join(R.catalog_labels(_catalog(spark, root)),
                         loads["currentsheet"] == F.col("view_url"))
    seconds = micros_between(F.col("created_at"), F.col("completed_at")).cast("double") / 1e6
    repeated = matched.select(*LABELS, seconds.alias("d"),
                              F.explode(F.sequence(F.lit(1), F.col("weight").cast("int"))))
    agg = repeated.groupBy(*LABELS).agg(
        F.count("*").alias("obs_count"),
        F.percentile_approx("d", list(fractions), accuracy).alias("_p"))
    names = [f"p{int(round(q * 100))}" for q in fractions]
    return agg.select(*LABELS, "obs_count",
                      *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])


# Quantiles read off the buckets of RESPONSE_TIME_SECONDS_SQL at the default
# fractions: linear inside the first finite bucket reaching the rank, the
# largest finite bound when none does.
RESPONSE_TIME_QUANTILES_SQL = f"""
WITH h AS ({RESPONSE_TIME_SECONDS_SQL}),
     f AS (SELECT *, lag(le, 1, 0) OVER w AS lo, lag(bucket_count, 1, 0) OVER w AS below
           FROM h WHERE le < 'inf'::DOUBLE
           WINDOW w AS (PARTITION BY project, workbook, view ORDER BY le)),
     c AS (SELECT f.*, q, q * obs_count AS r FROM f, (SELECT unnest([0.5, 0.9, 0.99])::DOUBLE AS q) qs)
SELECT project, workbook, view, q,
       coalesce(arg_min(lo + (le - lo) * (r - below) / (bucket_count - below), le)
                FILTER (WHERE bucket_count >= r), 60.0) AS value
FROM c GROUP BY project, workbook, view, q
"""


def response_time_quantiles(spark: SparkSession, root: str,
                            fractions: Sequence[float] = (0.5, 0.9, 0.99)) -> DataFrame:
    """Latency quantiles estimated from the histogram buckets, per series."""
    wide = R.response_time_wide(requests(spark, root), table(spark, root, "server_users"),
                                _catalog(spark, root), fanout=True)
    return quantiles_from_buckets(wide, LABELS, RESPONSE_TIME_BOUNDS, fractions)


def rows_since(spark: SparkSession, root: str, lo=None, hi=None) -> DataFrame:
    """Distinct requests started in ``(lo, hi]``; by default the log's last seven days."""
    reqs = requests(spark, root)
    if lo is None or hi is None:
        _, newest = time_range(reqs, "created_at")
        hi = newest if hi is None else hi
        lo = as_micros(hi) - 7 * 86_400_000_000 if lo is None else lo
    window = reqs.where((F.col("created_at") > micros_literal(as_micros(lo))) &
                        (F.col("created_at") <= micros_literal(as_micros(hi))))
    return window.dropDuplicates(["id"])


def load_time_by_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """View load times against the requests in flight on the same worker: how many it can take."""
    return load_times_in_flight(requests(spark, root))
