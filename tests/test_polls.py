"""Poll-state jobs against running the plain jobs once per poll.

The brute force writes, for every poll time t, the extract cut to rows
created at or before t, and runs the batch gauge, counter and histogram jobs
on it; the poll jobs must give the same state in their single pass.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from usagepulse.functions.periods import to_micros
from usagepulse.functions.series import series_key
from usagepulse.operators.labels import LABELS
from usagepulse.plans import audience, latency, sessions, snapshot, traffic
from usagepulse.sources.repository import read_relation, relation_path
from usagepulse.sources.schemas import SCHEMAS

POLLS = [dt.datetime(2026, 3, 1), dt.datetime(2026, 3, 20, 6), dt.datetime(2026, 4, 30, 23),
         dt.datetime(2026, 6, 1, 12, 30), dt.datetime(2026, 6, 25)]


@pytest.fixture(scope="module")
def cuts(spark, sf001):
    """Per poll: an extract whose logs hold the rows created by then."""
    out = {}
    for t in POLLS:
        root = tempfile.mkdtemp(prefix="poll-cut-")
        for name in SCHEMAS:
            frame = read_relation(spark, sf001, name)
            if name in ("historical_events", "http_requests"):
                frame = frame.where(F.col("created_at") <= F.lit(t))
            frame.write.parquet(relation_path(root, name))
        out[t] = root
    return out


def _polls_us():
    return [to_micros(t) for t in POLLS]


def _key(metric, row, names):
    labels = {n: F.col(n) for n in names}
    return row.select(F.lit(metric).alias("metric"),
                      series_key(F.lit(metric), labels).alias("series"),
                      F.col("value").cast("double").alias("value"))


def test_gauge_latest(spark, sf001, cuts):
    latest = {}
    for t in POLLS:
        root = cuts[t]
        rows = _key("server_users_count", audience.server_users_count(spark, root, t), ["period"])
        rows = rows.unionByName(_key("users_count", audience.users_count(spark, root, t),
                                     ["period", *LABELS]))
        for r in rows.collect():
            latest[r.series] = (r.metric, r.value, t)
    got = {r.series: (r.metric, r.value, r.last_seen, r.is_stale)
           for r in snapshot.gauge_latest(spark, sf001, _polls_us()).collect()}
    want = {s: (m, v, t, t != POLLS[-1]) for s, (m, v, t) in latest.items()}
    assert got == want


def test_counter_delta(spark, sf001, cuts):
    previous, want = {}, set()
    for t in POLLS:
        root = cuts[t]
        rows = (_key("server_hits_total", traffic.server_hits_total(spark, root), [])
                .unionByName(_key("server_sessions_total",
                                  traffic.server_sessions_total(spark, root), []))
                .unionByName(_key("hits_total", traffic.hits_total(spark, root), list(LABELS))))
        for r in rows.collect():
            before = previous.get(r.series, 0.0)
            if r.value != before:
                want.add((r.metric, r.series, t, r.value, r.value - before, r.value < before))
            previous[r.series] = r.value
    got = {(r.metric, r.series, r.snapshot_ts, r.total, r.delta, r.is_reset)
           for r in snapshot.counter_delta(spark, sf001, _polls_us()).collect()}
    assert got == want


def test_histogram_accumulate(spark, sf001):
    got = snapshot.histogram_accumulate(spark, sf001, _polls_us())
    for t in POLLS:
        root = tempfile.mkdtemp(prefix="poll-done-")
        for name in SCHEMAS:
            frame = read_relation(spark, sf001, name)
            if name == "http_requests":
                frame = frame.where(F.col("completed_at") <= F.lit(t))
            frame.write.parquet(relation_path(root, name))
        want = latency.response_time_seconds_unfanned(spark, root)
        at_t = got.where(F.col("snapshot_ts") == F.lit(t)).drop("snapshot_ts")
        assert rows_of_spark(at_t) == rows_of_spark(want), t


def test_poll_replay_stops_at_its_last_poll(spark, sf001):
    """Equal to a replay, and to the plain histograms, over the logs as they stood then."""
    polls = _polls_us()[:3]
    last = F.lit(POLLS[2])
    root = tempfile.mkdtemp(prefix="poll-seen-")
    for name in SCHEMAS:
        frame = read_relation(spark, sf001, name)
        if name in ("historical_events", "http_requests"):
            frame = frame.where(F.col("created_at") <= last)
        if name == "http_requests":
            frame = frame.withColumn("completed_at", F.when(F.col("completed_at") <= last,
                                                            F.col("completed_at")))
        frame.write.parquet(relation_path(root, name))
    got = {r.series: r.value for r in snapshot.metrics_poll_replay(spark, sf001, polls).collect()}
    assert got == {r.series: r.value
                   for r in snapshot.metrics_poll_replay(spark, root, polls).collect()}
    idle = sessions.session_duration_seconds(spark, root).first()
    assert got["session_duration_seconds_count"] == idle.obs_count > 0
    loads = latency.response_time_seconds(spark, root).where("le = 'Infinity'")
    counts = [v for s, v in got.items() if s.startswith("response_time_seconds_count")]
    assert sum(counts) == loads.agg(F.sum("obs_count")).first()[0] > 0
