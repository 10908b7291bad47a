"""Usage jobs: the daily table of view usage, reports on workbooks and accounts, chargeback."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from usagepulse.operators.chargeback import monthly_usage
from usagepulse.operators.inventory import account_activity, workbook_usage
from usagepulse.operators.labels import hist_dims
from usagepulse.operators.requests import content_catalog
from usagepulse.plans.audience import EVENT_LABELS_SQL
from usagepulse.plans.common import events, requests, table
from usagepulse.plans.latency import CATALOG_SQL, UNFANNED_OBSERVATIONS_SQL
from usagepulse.session import run_folder
from usagepulse.sinks.daily_usage import refresh_usage

# Usage per day over whole logs, as the table must read after its last batch.
DAILY_VIEW_USAGE_SQL = f"""
WITH e AS (SELECT CAST(created_at AS DATE) AS day, project, workbook, view,
                  count(DISTINCT id) AS hits, count(DISTINCT actor) AS users
           FROM ({EVENT_LABELS_SQL}) GROUP BY ALL),
     l AS (SELECT CAST(created_at AS DATE) AS day, project, workbook, view, count(*) AS loads,
                  sum(d_us) / 1e6 AS load_seconds
           FROM (SELECT created_at, d_us, project, coalesce(workbook, '') AS workbook,
                        coalesce(view, '') AS view FROM ({UNFANNED_OBSERVATIONS_SQL}))
           GROUP BY ALL)
SELECT day, project, workbook, view, coalesce(hits, 0) AS hits, coalesce(users, 0) AS users,
       coalesce(loads, 0) AS loads, coalesce(load_seconds, 0) AS load_seconds
FROM e FULL JOIN l USING (day, project, workbook, view)
"""

WORKBOOK_USAGE_REPORT_SQL = """
SELECT w.id AS workbook_id, any_value(w.name) AS name, any_value(w.project_name) AS project_name,
       any_value(w.owner_id) AS owner_id, any_value(w.size) AS size,
       count(DISTINCT r.id) AS load_count, count(DISTINCT r.user_id) AS user_count,
       max(r.created_at) AS last_load_at
FROM content_workbooks w LEFT JOIN content_views v ON v.workbook_id = w.id
LEFT JOIN http_requests r ON r.currentsheet = v.view_url
                         AND r.action IN ('bootstrapSession', 'show')
GROUP BY w.id
"""

ACCOUNT_ACTIVITY_REPORT_SQL = """
WITH e AS (SELECT hist_actor_user_id AS u, count(DISTINCT id) AS n, max(created_at) AS t
           FROM historical_events GROUP BY 1),
     r AS (SELECT user_id AS u, count(DISTINCT id) AS n, max(created_at) AS t
           FROM http_requests GROUP BY 1)
SELECT a.id AS user_id, a.name, a.licensing_role_name, a.site_id, a.login_at,
       coalesce(e.n, 0) AS event_count, coalesce(r.n, 0) AS request_count,
       greatest(a.login_at, e.t, r.t) AS last_active_at
FROM server_users a LEFT JOIN e ON a.id = e.u LEFT JOIN r ON a.id = r.u
"""

MONTHLY_CHARGEBACK_SQL = f"""
WITH c AS ({CATALOG_SQL}),
     r AS (SELECT DISTINCT r.id, r.created_at, r.completed_at, r.currentsheet, u.site_id
           FROM http_requests r LEFT JOIN server_users u ON r.user_id = u.id),
     m AS (SELECT r.*, c.project_name, row_number() OVER (
               PARTITION BY r.id ORDER BY c.view_site_id IS NOT DISTINCT FROM r.site_id DESC, c.view_id)
               AS place
           FROM r LEFT JOIN c ON c.view_url = r.currentsheet),
     g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, site_id,
                  coalesce(project_name, '') AS project, count(*) AS request_count,
                  sum(coalesce(epoch_us(completed_at) - epoch_us(created_at), 0)) AS busy
           FROM m WHERE place = 1 GROUP BY ALL)
SELECT month, site_id, project, request_count, busy / 1e6 AS busy_seconds,
       busy / nullif(sum(busy) OVER (PARTITION BY month), 0) AS time_share
FROM g
"""


def monthly_chargeback(spark: SparkSession, root: str) -> DataFrame:
    """What each site and project caused per month: requests and the server's working time."""
    catalog = content_catalog(table(spark, root, "content_views"),
                              table(spark, root, "content_workbooks"))
    return monthly_usage(requests(spark, root), table(spark, root, "server_users"), catalog)


def workbook_usage_report(spark: SparkSession, root: str) -> DataFrame:
    """Every current workbook with its size and use: those without loads are candidates to go."""
    return workbook_usage(table(spark, root, "content_workbooks"),
                          table(spark, root, "content_views"), requests(spark, root))


def account_activity_report(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its role and activity in both logs: who holds an unused licence."""
    return account_activity(table(spark, root, "server_users"), events(spark, root),
                            requests(spark, root))


def refresh_daily_view_usage(spark: SparkSession, root: str,
                             batches: Iterable[tuple[int, DataFrame, DataFrame]],
                             output: str | None = None) -> DataFrame:
    """Take in batches of events and requests and return the daily usage table.

    ``batches`` are ``(number, events, requests)``; the names come from the
    extract at ``root``.  Running again with the same ``output`` goes on with
    the batches not yet taken in.
    """
    dims = hist_dims(*[table(spark, root, name)
                       for name in ("hist_projects", "hist_workbooks", "hist_views")])
    catalog = content_catalog(table(spark, root, "content_views"),
                              table(spark, root, "content_workbooks"))
    return refresh_usage(spark, batches, dims, catalog,
                         output or run_folder(spark, "daily_view_usage"))
