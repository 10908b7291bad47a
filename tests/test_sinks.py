"""Snapshot table, exposition text and custom SQL metrics."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from usagepulse.plans import snapshot

DAY_US = 86_400_000_000


def test_snapshot_table_replaces_only_rerun_times(spark, sf001):
    newest = snapshot.resolve_as_of(spark, sf001, None)
    times = [newest, newest - DAY_US, newest, newest - 7 * DAY_US]
    path = f"{tempfile.mkdtemp(prefix='snapshots-')}/samples"
    table = snapshot.write_snapshot_table(spark, sf001, times, output=path)
    sizes = {t: snapshot.metrics_snapshot(spark, sf001, t).count() for t in set(times)}
    assert table.count() == sum(sizes.values())
    one = table.where(F.col("snapshot_ts") == F.timestamp_micros(F.lit(newest)))
    assert rows_of_spark(one) == rows_of_spark(snapshot.metrics_snapshot(spark, sf001, newest))
    assert table.select("snapshot_ts", "series").distinct().count() == table.count()


def test_polls_of_one_run_share_the_reduced_logs(spark, sf001, monkeypatch):
    written, write = [], snapshot.write_table
    monkeypatch.setattr(snapshot, "write_table",
                        lambda df, path: written.append(path) or write(df, path))
    newest = snapshot.resolve_as_of(spark, sf001, None)
    table = snapshot.write_snapshot_table(spark, sf001, [newest, newest - DAY_US, newest])
    assert table.select("snapshot_ts").distinct().count() == 2
    assert len(written) == 2  # one table per log


def test_exposition_lines_are_numbered_and_well_formed(spark, sf001):
    lines = snapshot.exposition_lines(spark, sf001).collect()
    families = {}
    for r in lines:
        families.setdefault(r.metric, []).append((r.line_no, r.line))
    assert set(families) >= {"server_users_count", "users_count", "server_hits_total",
                             "server_sessions_total", "hits_total", "response_time_seconds",
                             "session_duration_seconds"}
    for family, rows in families.items():
        rows.sort()
        assert [n for n, _ in rows] == list(range(1, len(rows) + 1))
        assert rows[0][1].startswith(f"# HELP {family} ")
        assert rows[1][1].split(" ")[:3] == ["#", "TYPE", family]
        assert all("\n" not in line for _, line in rows)
    durations = [line for _, line in sorted(families["session_duration_seconds"])[2:]]
    assert durations[0].startswith('session_duration_seconds_bucket{le="10"} ')
    assert durations[11].startswith('session_duration_seconds_bucket{le="+Inf"} ')
    assert durations[12].startswith("session_duration_seconds_sum ")
    assert durations[13].startswith("session_duration_seconds_count ")
    gauge = [line for _, line in sorted(families["server_users_count"])[2:]]
    assert [g.split('"')[1] for g in gauge] == sorted(["day", "hour", "month", "week"])


def test_custom_sql_metric_keeps_the_last_row_and_builds_histograms(spark, sf001):
    query = """
        SELECT worker, v FROM (VALUES ('a', 1.0, 1), ('a', 5.0, 2), (NULL, 2.0, 3),
                                      ('b', NULL, 4), ('c', 7, 5)) AS t(worker, v, k)
        ORDER BY k
    """
    gauge = {r.series: r.value for r in snapshot.custom_sql_metric(
        spark, sf001, query, "gauge", "m").collect()}
    assert gauge == {'m{worker="a"}': 5.0, 'm{worker=""}': 2.0, 'm{worker="c"}': 7.0}
    hist = {r.series: r.value for r in snapshot.custom_sql_metric(
        spark, sf001, query, "histogram", "h", bounds=(2.0, 6.0)).collect()}
    assert hist['h_bucket{le="2",worker="a"}'] == 1.0
    assert hist['h_bucket{le="+Inf",worker="a"}'] == 2.0
    assert hist['h_count{worker="a"}'] == 2.0 and hist['h_sum{worker="a"}'] == 6.0
