"""Fill a metrics store with the past: one poll per day over the whole logs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.operators import history as H
from usagepulse.operators.histogram import RESPONSE_TIME_BOUNDS, SESSION_DURATION_BOUNDS
from usagepulse.operators.labels import LABELS, hist_dims
from usagepulse.operators.requests import content_catalog
from usagepulse.operators.samples import union_samples, value_samples, wide_histogram_samples
from usagepulse.plans.common import events, requests, table, time_range
from usagepulse.session import run_folder
from usagepulse.sinks.snapshots import read_snapshots, write_snapshot

EPOCH = dt.date(1970, 1, 1)


def history_samples(spark: SparkSession, root: str, first: int, last: int, prefix: str = ""
                    ) -> DataFrame:
    """The samples of a full poll at the end of each day from ``first`` to ``last``.

    Days are counted from 1970.
    """
    ev, reqs = events(spark, root), requests(spark, root)
    dims = hist_dims(*[table(spark, root, name)
                       for name in ("hist_projects", "hist_workbooks", "hist_views")])
    catalog = content_catalog(table(spark, root, "content_views"),
                              table(spark, root, "content_workbooks"))
    ts = H.day_end(F.col(H.DAY))
    views = max(table(spark, root, name).count() for name in ("hist_views", "content_views"))

    def dealt(rows: DataFrame) -> DataFrame:
        return H.dealt_by_day(rows, LABELS, last - first + 1, views)

    server_hits, hits = H.hits_by_day(ev, dims, first, last)
    latency = H.response_time_by_day(reqs, table(spark, root, "server_users"), catalog, first, last)
    durations = H.session_durations_by_day(reqs, first, last)
    server = union_samples([
        value_samples(H.users_by_day(ev, {}, first, last), prefix + "server_users_count", "gauge",
                      ["period"], "value", ts),
        value_samples(server_hits, prefix + "server_hits_total", "counter", [], "value", ts),
        value_samples(H.session_requests_by_day(reqs, first, last),
                      prefix + "server_sessions_total", "counter", [], "value", ts),
        wide_histogram_samples(durations, prefix + "session_duration_seconds", [],
                               SESSION_DURATION_BOUNDS, ts)])
    # a day's values are brought together before they become samples, which are many times larger
    return union_samples([
        server.repartition("snapshot_ts"),
        value_samples(dealt(H.users_by_day(ev, dims, first, last)), prefix + "users_count", "gauge",
                      ["period", *LABELS], "value", ts),
        value_samples(dealt(hits), prefix + "hits_total", "counter", LABELS, "value", ts),
        wide_histogram_samples(dealt(latency), prefix + "response_time_seconds", LABELS,
                               RESPONSE_TIME_BOUNDS, ts)])


def metrics_history_backfill(spark: SparkSession, root: str, from_day: dt.date | None = None,
                             to_day: dt.date | None = None, prefix: str = "",
                             output: str | None = None) -> DataFrame:
    """Every metric as a poll at the end of each day would have read it.

    By default from the first to the last day of the logs.  The samples go to the
    snapshot table ``output``, replacing the days covered and leaving the others;
    returned are the samples of those days.
    """
    times = [t for log in (events, requests) for t in time_range(log(spark, root), "created_at")
             if t is not None]
    if not times and (from_day is None or to_day is None):
        raise ValueError("the logs are empty; pass from_day and to_day")
    first = min(times) // H.DAY_US if from_day is None else (from_day - EPOCH).days
    last = max(times) // H.DAY_US if to_day is None else (to_day - EPOCH).days
    path = output or f"{run_folder(spark, 'metrics_history_backfill')}/samples"
    write_snapshot(history_samples(spark, root, first, last, prefix), path)
    return read_snapshots(spark, path).where(F.col("snapshot_ts").between(
        H.day_end(F.lit(first)), H.day_end(F.lit(last))))
