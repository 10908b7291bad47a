"""Each day of the backfill equals a full poll over logs cut at that day's end."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.extracts import make_extract
from usagepulse.operators.histogram import histogram_rows
from usagepulse.operators.history import DAY_US, day_end, first_day_at
from usagepulse.operators.samples import histogram_samples, wide_histogram_samples
from usagepulse.plans.backfill import EPOCH, history_samples, metrics_history_backfill
from usagepulse.plans.snapshot import snapshot_samples
from usagepulse.sources.repository import read_relation, relation_path


def poll_of_cut_logs(spark, root: str, day: int, folder: str) -> set[tuple]:
    """The poll at the end of ``day`` by the snapshot job, which knows no cut."""
    t = F.timestamp_micros(F.lit((day + 1) * DAY_US - 1))
    for name in ("historical_events", "http_requests"):
        log = read_relation(spark, root, name).where(F.col("created_at") <= t)
        if name == "http_requests":
            log = log.withColumn("completed_at",
                                 F.when(F.col("completed_at") <= t, F.col("completed_at")))
        log.write.parquet(relation_path(folder, name))
    return as_rows(snapshot_samples(spark, folder, (day + 1) * DAY_US - 1, dims_root=root))


def as_rows(samples) -> set[tuple]:
    rows = [(r.metric, r.kind, tuple(sorted(r.labels.items())), r.series, round(r.value, 6),
             r.snapshot_ts) for r in samples.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


@pytest.fixture(scope="module")
def sessions_of_days(spark) -> str:
    """Made-up sessions that become idle, go on and gain users over several days."""
    def at(day: int, hour: float) -> dt.datetime:
        return dt.datetime(2026, 3, 30, tzinfo=dt.timezone.utc) + dt.timedelta(day, hour * 3600)

    def request(k: int, session: str, user: int | None, start, end, action: str = "show") -> dict:
        return {"id": k, "vizql_session": session, "user_id": user, "created_at": start,
                "completed_at": end, "action": action, "currentsheet": "w/v"}

    requests = [
        request(1, "a", 1, at(0, 5), at(0, 5.1)), request(2, "a", 2, at(2, 5), at(2, 5.1), "x"),
        request(3, "a", 3, at(2, 6), None), request(4, "a", 9, at(3, 1), at(3, 1.2)),
        request(5, "b", None, at(0, 23.5), at(1, 0.5)), request(6, "b", 2, at(4, 2), at(3, 23)),
        request(7, "c", 1, at(1, 23.9), at(1, 23.95)), request(7, "c", 1, at(1, 23.9), at(1, 23.95)),
        request(8, None, 1, at(5, 3), at(5, 3.1))]
    events = [{"id": k, "created_at": at(day, hour), "hist_actor_user_id": user, "hist_view_id": view}
              for k, (day, hour, user, view) in enumerate(
                  [(0, 1, 1, 1), (0, 23.5, 2, 1), (1, 3, 1, 2), (4, 23.9, None, 1), (6, 1, 1, 1)])]
    return make_extract(spark, {
        "http_requests": requests, "historical_events": events + events[:2],
        "server_users": [{"id": k, "name": "n", "site_id": 1, "system_user_id": k} for k in (1, 2, 3)],
        "hist_views": [{"id": 1, "name": "one"}, {"id": 2, "name": None}],
        "content_views": [{"id": 1, "name": "v", "view_url": "w/v", "workbook_id": 5}],
        "content_workbooks": [{"id": 5, "name": "w", "project_name": "p"}]})


def check_days(spark, root: str, every: int, tmp_path) -> None:
    filled = metrics_history_backfill(spark, root, output=str(tmp_path / "samples")).cache()
    days = sorted({(r[0].date() - EPOCH).days for r in filled.select("snapshot_ts").distinct()
                   .collect()})
    assert days == list(range(days[0], days[-1] + 1))
    for day in days[::every]:
        got = as_rows(filled.where(F.col("snapshot_ts") == day_end(F.lit(day))))
        want = poll_of_cut_logs(spark, root, day, str(tmp_path / f"day-{day}"))
        assert got == want, (day, sorted(got ^ want, key=str)[:6])


def test_made_sessions(spark, sessions_of_days, tmp_path):
    check_days(spark, sessions_of_days, 1, tmp_path)


def test_extract(spark, odd, tmp_path):
    check_days(spark, odd, 37, tmp_path)


def test_a_rerun_replaces_only_its_days(spark, sessions_of_days, tmp_path):
    path = str(tmp_path / "samples")
    whole = as_rows(metrics_history_backfill(spark, sessions_of_days, output=path))
    day = dt.date(2026, 4, 1)
    part = as_rows(metrics_history_backfill(spark, sessions_of_days, day, day, output=path))
    assert part == {r for r in whole if r[-1].date() == day}
    again = spark.read.parquet(path)
    assert again.count() == len(whole)


def test_samples_of_wide_histograms_equal_those_of_their_rows(spark):
    rows = [("p\"q", None, 0, 1, 1, 400_000), (None, "z\\", 2, 2, 3, 70_000_000), (None, None, 0, 0, 0, 0)]
    for bounds in ((0.5, 60), (1, 2.25)):
        wide = spark.createDataFrame(
            rows, "area string, zone string, _b0 long, _b1 long, obs_count long, obs_sum_us long"
        ).withColumn("_b2", F.col("obs_count"))
        ts = F.timestamp_micros(F.lit(0))
        want = histogram_samples(histogram_rows(wide, ["area", "zone"], bounds), "m", ["area", "zone"], ts)
        got = wide_histogram_samples(wide, "m", ["area", "zone"], bounds, ts)
        assert got.columns == want.columns
        by_series = lambda df: sorted((r.series, r.metric, r.kind, sorted(r.labels.items(), key=str),
                                       r.value, r.snapshot_ts) for r in df.collect())
        assert by_series(got) == by_series(want)


def test_values_are_brought_together_by_day_before_they_are_samples(spark, sessions_of_days):
    plan = history_samples(spark, sessions_of_days, 20_542, 20_548
                           )._jdf.queryExecution().optimizedPlan().toString()
    shuffles = [line for line in plan.splitlines() if "RepartitionByExpression [day" in line]
    assert len(shuffles) == 3


def test_first_day_at_a_clock(spark):
    steps = [(3, 10), (4, 20), (9, 21), (12, 40)]
    moments = spark.range(0, 45)
    got = {r.id: r.day for r in moments.select("id", first_day_at(F.col("id"), steps).alias("day"))
           .collect()}
    assert got == {m: next((d for d, clock in steps if clock >= m), None) for m in range(45)}
