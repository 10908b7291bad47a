"""Laws that hold between jobs, checked on the odd extract."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from usagepulse.operators.labels import LABELS
from usagepulse.plans import audience, latency, sessions, traffic

CUTS = [dt.datetime(2026, 4, 1), dt.datetime(2026, 5, 15, 13, 30)]
WIDE = [dt.datetime(2000, 1, 1), *CUTS, dt.datetime(2100, 1, 1)]


def _sum_windows(frames, keys):
    union = frames[0]
    for frame in frames[1:]:
        union = union.unionByName(frame)
    return union.groupBy(*keys).agg(
        F.sum("bucket_count").alias("bucket_count"), F.sum("obs_count").alias("obs_count"),
        F.round(F.sum("obs_sum"), 6).alias("obs_sum"))


def test_session_windows_sum_to_the_whole(spark, odd):
    parts = [sessions.session_duration_since(spark, odd, lo, hi) for lo, hi in zip(WIDE, WIDE[1:])]
    whole = sessions.session_duration_seconds(spark, odd).select(
        "le", "bucket_count", "obs_count", F.round("obs_sum", 6).alias("obs_sum"))
    assert rows_of_spark(_sum_windows(parts, ["le"])) == rows_of_spark(whole)


def test_latency_windows_sum_to_the_whole(spark, odd):
    parts = [latency.response_time_since(spark, odd, lo, hi) for lo, hi in zip(WIDE, WIDE[1:])]
    whole = latency.response_time_seconds(spark, odd).select(
        *LABELS, "le", "bucket_count", "obs_count", F.round("obs_sum", 6).alias("obs_sum"))
    got = _sum_windows(parts, [*LABELS, "le"])
    assert rows_of_spark(got) == rows_of_spark(whole)


def test_buckets_never_fall_and_end_at_the_count(spark, odd):
    rows = latency.response_time_seconds(spark, odd).collect()
    series = {}
    for r in rows:
        series.setdefault((r.project, r.workbook, r.view), []).append(r)
    for buckets in series.values():
        buckets.sort(key=lambda r: r.le)
        counts = [r.bucket_count for r in buckets]
        assert counts == sorted(counts)
        assert buckets[-1].le == float("inf") and counts[-1] == buckets[-1].obs_count


def test_periods_nest_and_hits_add_up(spark, odd):
    users = {r.period: r.value for r in audience.server_users_count(spark, odd).collect()}
    assert users["hour"] <= users["day"] <= users["week"] and users["day"] <= users["month"]
    total = traffic.server_hits_total(spark, odd).first()["value"]
    assert traffic.hits_total(spark, odd).agg(F.sum("value")).first()[0] == total
    assert traffic.workbook_hits_total(spark, odd).agg(F.sum("value")).first()[0] == total
