"""Snapshot jobs: samples, series keys, exposition text and poll state.

``snapshot_samples`` is one full poll of the exporter: every gauge, counter
and histogram for one evaluation time, as one table of samples.  The poll
jobs replay a sequence of evaluation times in one pass over the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS, period_cutoffs
from usagepulse.functions.series import label_map, series_key
from usagepulse.operators import audience, polls as P, requests as R, samples as SM
from usagepulse.operators import sessions as S, traffic
from usagepulse.operators.histogram import (RESPONSE_TIME_BOUNDS, SESSION_DURATION_BOUNDS,
                                            histogram_rows, histogram_wide, merge_wide)
from usagepulse.operators.labels import LABELS, hist_dims
from usagepulse.operators.reductions import EVENTS, REQUESTS, response_time_wide
from usagepulse.plans.audience import USERS_COUNT_SQL
from usagepulse.plans.traffic import HITS_TOTAL_SQL
from usagepulse.plans.common import (events, micros_literal, requests, resolve_as_of, table,
                                     time_range)
from usagepulse.session import run_folder
from usagepulse.sinks.exposition import exposition_lines as render_lines, write_exposition
from usagepulse.sinks.snapshots import read_snapshots, write_snapshot
from usagepulse.sinks.tables import write_table
from usagepulse.sources.repository import register_views

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def _dims(spark: SparkSession, root: str) -> dict:
    return hist_dims(table(spark, root, "hist_projects"), table(spark, root, "hist_workbooks"),
                     table(spark, root, "hist_views"))


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    return R.content_catalog(table(spark, root, "content_views"),
                             table(spark, root, "content_workbooks"))


def reduced_logs(spark: SparkSession, root: str) -> list[DataFrame]:
    """The reductions of the event and the request log at ``root``, written as tables.

    They feed every metric of a poll, at any time.
    """
    folder = run_folder(spark, "reductions")
    # repeated deliveries are exact copies: distinct() hashes them away, without a sort
    return [write_table(reduction.of(log.distinct()), f"{folder}/{name}")
               for name, reduction, log in (
                   ("events", EVENTS, events(spark, root).select("id", "created_at", *EVENTS.keys)),
                   ("requests", REQUESTS, requests(spark, root).select(
                       "id", "action", "created_at", "completed_at", *REQUESTS.keys)))]


def snapshot_samples(spark: SparkSession, root: str, as_of_us: int, prefix: str = "",
                     dims_root: str | None = None) -> DataFrame:
    """Every metric of one poll at ``as_of_us``, as samples.

    Each log at ``root`` is read once.  The dimensions come from ``dims_root``
    (by default the same folder).
    """
    return reduced_samples(spark, *reduced_logs(spark, root), as_of_us, prefix, dims_root or root)


def reduced_samples(spark: SparkSession, events: DataFrame, requests: DataFrame, as_of_us: int,
                    prefix: str, dims_root: str) -> DataFrame:
    """Every metric of one poll, from the reductions of both logs."""
    ts = micros_literal(as_of_us)
    cutoffs = period_cutoffs(as_of_us)
    dims = _dims(spark, dims_root)
    server_users = audience.users_so_far(events, cutoffs)
    users = audience.users_so_far(events, cutoffs, dims)
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).alias("value")
    server_hits = events.agg(total("hits"))
    hits = traffic.label_counts(events.groupBy(*[id_col for id_col, _ in dims.values()])
                                .agg(F.sum("hits").alias("value")), dims)
    sessions_total = S.with_session(requests).agg(total("requests"))
    latency = histogram_rows(
        response_time_wide(requests, table(spark, dims_root, "server_users"),
                           _catalog(spark, dims_root)),
        LABELS, RESPONSE_TIME_BOUNDS)
    idle = S.idle_sessions(requests)
    durations = histogram_rows(histogram_wide(idle, [], F.col("duration_us"),
                                              SESSION_DURATION_BOUNDS),
                               [], SESSION_DURATION_BOUNDS)
    return SM.union_samples([
        SM.value_samples(server_users, prefix + "server_users_count", "gauge", ["period"],
                         "value", ts),
        SM.value_samples(users, prefix + "users_count", "gauge", ["period", *LABELS], "value", ts),
        SM.value_samples(server_hits, prefix + "server_hits_total", "counter", [], "value", ts),
        SM.value_samples(sessions_total, prefix + "server_sessions_total", "counter", [],
                         "value", ts),
        SM.value_samples(hits, prefix + "hits_total", "counter", LABELS, "value", ts),
        SM.histogram_samples(latency, prefix + "response_time_seconds", LABELS, ts),
        SM.histogram_samples(durations, prefix + "session_duration_seconds", [], ts),
    ])


def metrics_snapshot(spark: SparkSession, root: str, as_of=None, prefix: str = "",
                     output: str | None = None) -> DataFrame:
    """One full poll, stored in the snapshot table and rendered as exposition text.

    ``output`` is a folder holding ``samples`` (partitioned by
    ``snapshot_ts``) and ``exposition``; by default a fresh folder below the
    shared root.  Returns the stored samples of this poll.
    """
    as_of_us = resolve_as_of(spark, root, as_of)
    folder = output or run_folder(spark, "metrics_snapshot")
    write_snapshot(snapshot_samples(spark, root, as_of_us, prefix), f"{folder}/samples")
    stored = read_snapshots(spark, f"{folder}/samples").where(
        F.col("snapshot_ts") == micros_literal(as_of_us))
    write_exposition(render_lines(stored, prefix), f"{folder}/exposition/{as_of_us}")
    return stored


def exposition_lines(spark: SparkSession, root: str, as_of=None, prefix: str = "",
                     output: str | None = None) -> DataFrame:
    """The metrics text of one poll, one row per line, also written as text."""
    as_of_us = resolve_as_of(spark, root, as_of)
    folder = output or run_folder(spark, "exposition_lines")
    write_snapshot(snapshot_samples(spark, root, as_of_us, prefix), f"{folder}/samples")
    stored = read_snapshots(spark, f"{folder}/samples").where(
        F.col("snapshot_ts") == micros_literal(as_of_us))
    lines = render_lines(stored, prefix)
    write_exposition(lines, f"{folder}/exposition/{as_of_us}")
    return lines


def write_snapshot_table(spark: SparkSession, root: str, as_ofs: Sequence | None = None,
                         prefix: str = "", output: str | None = None) -> DataFrame:
    """Run polls in order into one snapshot table; a repeated time replaces its rows.

    By default: the newest event time, one day earlier, then the newest
    again (which replaces the first run's partition).  All polls are evaluated
    over the same reductions of the logs.
    """
    if as_ofs is None:
        newest = resolve_as_of(spark, root, None)
        as_ofs = [newest, newest - DAY_US, newest]
    path = output or f"{run_folder(spark, 'write_snapshot_table')}/samples"
    logs = reduced_logs(spark, root)
    for as_of in as_ofs:
        write_snapshot(reduced_samples(spark, *logs, resolve_as_of(spark, root, as_of), prefix,
                                       root), path)
    return read_snapshots(spark, path)


def _escaped_sql(column: str) -> str:
    return (f"replace(replace(replace({column}, chr(92), chr(92) || chr(92)), "
            f"chr(34), chr(92) || chr(34)), chr(10), chr(92) || 'n')")


def _pair_sql(name: str) -> str:
    return f"'{name}=' || chr(34) || {_escaped_sql(name)} || chr(34)"


# Series keys of the users gauge and hits counter rows at the default as_of.
SERIES_KEYS_SQL = f"""
WITH rows AS (SELECT 'users_count' AS metric, period, project, workbook, view
              FROM ({USERS_COUNT_SQL})
              UNION ALL
              SELECT 'hits_total', NULL, project, workbook, view FROM ({HITS_TOTAL_SQL}))
SELECT metric, period, project, workbook, view,
       metric || '{{' || concat_ws(',', CASE WHEN period IS NOT NULL THEN {_pair_sql('period')} END,
                                   {_pair_sql('project')}, {_pair_sql('view')},
                                   {_pair_sql('workbook')}) || '}}' AS series
FROM rows
"""


def series_keys(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Series identities of the users gauge and the hits counter rows."""
    cutoffs = period_cutoffs(resolve_as_of(spark, root, as_of))
    ev, dims = events(spark, root), _dims(spark, root)
    users = audience.users_so_far(ev, cutoffs, dims).select(
        F.lit("users_count").alias("metric"), "period", *LABELS)
    hits = traffic.hits_by_labels(ev, dims).select(
        F.lit("hits_total").alias("metric"), F.lit(None).cast("string").alias("period"), *LABELS)
    rows = users.unionByName(hits)
    return rows.select("metric", "period", *LABELS, series_key(F.col("metric"), {
        "period": F.col("period"), **{label: F.col(label) for label in LABELS}}).alias("series"))


# A per-worker request gauge: the default query of the custom metric job.
DEFAULT_CUSTOM_QUERY = """
SELECT worker, action, count(DISTINCT id) AS requests
FROM http_requests
GROUP BY worker, action
"""


def custom_sql_metric(spark: SparkSession, root: str, query: str = DEFAULT_CUSTOM_QUERY,
                      kind: str = "gauge", name: str = "requests_by_worker",
                      bounds: Sequence[float] = (), as_of=None) -> DataFrame:
    """Turn any SQL query over the repository relations into samples.

    The relations are registered as temporary views of their names; the
    query's last column is the value and the others are labels.
    """
    as_of_us = resolve_as_of(spark, root, as_of)
    register_views(spark, root)
    return SM.rows_to_samples(spark.sql(query), kind, name, micros_literal(as_of_us), bounds)


def default_polls(spark: SparkSession, root: str, every_hours: int = 24,
                  offset_hours: int = 12) -> list[int]:
    """Polls over the whole history: every ``every_hours`` from the first day."""
    lo, hi = time_range(events(spark, root), "created_at")
    start = (lo // DAY_US) * DAY_US + offset_hours * HOUR_US
    step = every_hours * HOUR_US
    last = hi + step
    return list(range(start, last, step))


def gauge_latest(spark: SparkSession, root: str, polls: Sequence[int] | None = None
                 ) -> DataFrame:
    """Last published value of every users gauge series over the polls, and staleness."""
    polls = list(polls) if polls is not None else default_polls(spark, root)
    return P.gauge_state(events(spark, root), _dims(spark, root), polls).select(
        "metric", "series", "value", "last_seen", "is_stale")


def _counter_increments(spark: SparkSession, root: str, polls: Sequence[int]) -> DataFrame:
    tn = micros_literal(polls[-1])
    ev = (events(spark, root).where(F.col("created_at") <= tn)
          .withColumn("poll", P.poll_index(F.col("created_at"), polls)))
    per_label = traffic.hits_by_labels(ev, _dims(spark, root), {"poll": F.col("poll")})
    named = {label: F.col(label) for label in LABELS}
    hits = per_label.select(F.lit("hits_total").alias("metric"),
                            label_map(named).alias("labels"),
                            series_key(F.lit("hits_total"), named).alias("series"),
                            "poll", F.col("value").alias("n"))
    server = per_label.groupBy("poll").agg(F.sum("value").alias("n")).select(
        F.lit("server_hits_total").alias("metric"), label_map({}).alias("labels"),
        F.lit("server_hits_total").alias("series"), "poll", "n")
    reqs = (requests(spark, root).where(F.col("vizql_session").isNotNull() &
                                        (F.col("created_at") <= tn))
            .select("id", "created_at").dropDuplicates(["id"]))
    sessions = reqs.groupBy(P.poll_index(F.col("created_at"), polls).alias("poll")).agg(
        F.count("*").alias("n")).select(
        F.lit("server_sessions_total").alias("metric"), label_map({}).alias("labels"),
        F.lit("server_sessions_total").alias("series"), "poll", "n")
    return hits.unionByName(server).unionByName(sessions)


def counter_delta(spark: SparkSession, root: str, polls: Sequence[int] | None = None
                  ) -> DataFrame:
    """Increments of the hit and session counters per series at each poll."""
    polls = list(polls) if polls is not None else default_polls(spark, root)
    totals = P.cumulative_totals(_counter_increments(spark, root, polls), polls)
    return P.counter_deltas(totals).select("metric", "series", "snapshot_ts", "total", "delta",
                                           "is_reset")


def _accumulated_latency(spark: SparkSession, root: str, polls: Sequence[int], fanout: bool
                         ) -> DataFrame:
    tn = micros_literal(polls[-1])
    reqs = requests(spark, root)
    loads = R.view_loads(reqs).where(F.col("completed_at") <= tn)
    weight = None
    if fanout:
        loads = R.with_session_weight(loads, reqs, table(spark, root, "server_users"))
        weight = F.col("weight")
    loads = loads.withColumn("poll", P.poll_index(F.col("completed_at"), polls))
    micros = F.unix_micros("completed_at") - F.unix_micros("created_at")
    per_sheet = histogram_wide(loads, ["currentsheet", "poll"], micros, RESPONSE_TIME_BOUNDS,
                               weight)
    labelled = per_sheet.join(R.catalog_labels(_catalog(spark, root)),
                              per_sheet["currentsheet"] == F.col("view_url"))
    increments = merge_wide(labelled, ["poll", *LABELS], RESPONSE_TIME_BOUNDS)
    value_cols = [c for c in increments.columns if c not in ("poll", *LABELS)]
    return P.dense_running_sums(increments, LABELS, value_cols, len(polls))


def histogram_accumulate(spark: SparkSession, root: str, polls: Sequence[int] | None = None
                         ) -> DataFrame:
    """Running view-load histogram: each poll adds the requests completed since the last.

    Defaults to weekly polls over the whole history.
    """
    polls = list(polls) if polls is not None else default_polls(spark, root, every_hours=168)
    dense = _accumulated_latency(spark, root, polls, fanout=False)
    rows = histogram_rows(dense, ["poll", *LABELS], RESPONSE_TIME_BOUNDS)
    return rows.select(P.poll_time(F.col("poll"), polls).alias("snapshot_ts"), *LABELS, "le",
                       "bucket_count", "obs_count", "obs_sum")


def _seen_by(reqs: DataFrame, ts: Column) -> DataFrame:
    """The request log as it stood at ``ts``: later requests and completions are unknown."""
    return reqs.where(F.col("created_at") <= ts).withColumn(
        "completed_at", F.when(F.col("completed_at") <= ts, F.col("completed_at")))


def metrics_poll_replay(spark: SparkSession, root: str, polls: Sequence[int] | None = None,
                        prefix: str = "") -> DataFrame:
    """State published after replaying the polls, as samples at the last poll.

    Gauges keep the value of the last poll that published them (the exporter
    never clears a gauge); counters are the totals at the last poll; the
    histograms hold the view loads completed by the last poll and the sessions
    idle by then.  Rows from after the last poll change nothing.
    """
    polls = list(polls) if polls is not None else default_polls(spark, root)
    tn_us = polls[-1]
    ts = micros_literal(tn_us)
    gauges = P.gauge_state(events(spark, root), _dims(spark, root), polls)
    gauge_samples = gauges.select(
        F.concat(F.lit(prefix), F.col("metric")).alias("metric"), F.lit("gauge").alias("kind"),
        "labels",
        F.concat(F.lit(prefix), F.col("series")).alias("series"), "value",
        ts.alias("snapshot_ts"))
    totals = P.cumulative_totals(_counter_increments(spark, root, polls), polls)
    final_totals = totals.groupBy("metric", "series").agg(
        F.max("total").alias("value"), F.any_value("labels").alias("labels"))
    counter_samples = final_totals.select(
        F.concat(F.lit(prefix), F.col("metric")).alias("metric"), F.lit("counter").alias("kind"),
        "labels",
        F.concat(F.lit(prefix), F.col("series")).alias("series"), "value",
        ts.alias("snapshot_ts"))
    seen = _seen_by(requests(spark, root), ts)
    latency = histogram_rows(
        R.response_time_wide(seen, table(spark, root, "server_users"), _catalog(spark, root)),
        LABELS, RESPONSE_TIME_BOUNDS)
    idle = S.idle_sessions(seen)
    durations = histogram_rows(histogram_wide(idle, [], F.col("duration_us"),
                                              SESSION_DURATION_BOUNDS),
                               [], SESSION_DURATION_BOUNDS)
    return SM.union_samples([
        gauge_samples, counter_samples,
        SM.histogram_samples(latency, prefix + "response_time_seconds", LABELS, ts),
        SM.histogram_samples(durations, prefix + "session_duration_seconds", [], ts)])


__all__ = ["PERIODS"]
