"""Hand-worked edge cases of periods, labels, histograms, series keys and polls."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.extracts import make_extract
from usagepulse.functions.formatting import format_bound
from usagepulse.functions.series import series_key
from usagepulse.operators.histogram import histogram_rows, histogram_wide, quantiles_from_buckets
from usagepulse.operators.polls import counter_deltas
from usagepulse.plans import audience, latency, sessions, traffic, usage

AS_OF = dt.datetime(2026, 4, 1, 10, 30)


def _event(i, actor, at, project=None, workbook=None, view=None):
    return {"id": i, "hist_actor_user_id": actor, "created_at": at, "hist_project_id": project,
            "hist_workbook_id": workbook, "hist_view_id": view}


def test_period_cutoffs_have_no_upper_bound(spark):
    monday = dt.datetime(2026, 3, 30, 12, 0)
    assert monday.weekday() == 0
    root = make_extract(spark, {"historical_events": [
        _event(1, 1, monday),                                  # this week, last month
        _event(2, 2, dt.datetime(2026, 4, 1, 9, 0)),
        _event(3, 2, dt.datetime(2026, 4, 1, 9, 0)),
        _event(3, 2, dt.datetime(2026, 4, 1, 9, 0)),           # delivered twice
        _event(4, 3, dt.datetime(2026, 4, 1, 10, 15)),
        _event(5, None, dt.datetime(2026, 4, 1, 10, 20)),      # system action
        _event(6, 4, dt.datetime(2026, 4, 5, 0, 0)),           # after as_of: still counts
        _event(7, 5, dt.datetime(2026, 3, 29, 23, 59)),        # before every cutoff
    ]})
    got = {r.period: r.value for r in audience.server_users_count(spark, root, AS_OF).collect()}
    assert got == {"month": 3, "week": 4, "day": 3, "hour": 2}


def test_empty_periods_read_zero(spark):
    root = make_extract(spark, {"historical_events": [
        _event(1, 1, dt.datetime(2026, 1, 5, 0, 0))]})
    got = {r.period: r.value for r in audience.server_users_count(spark, root, AS_OF).collect()}
    assert got == {"month": 0, "week": 0, "day": 0, "hour": 0}


def test_labels_merge_by_name_and_blank_missing(spark):
    root = make_extract(spark, {
        "historical_events": [
            _event(1, 1, AS_OF, project=1, workbook=10, view=100),
            _event(2, 2, AS_OF, project=2, workbook=11, view=101),   # same names, other ids
            _event(3, 3, AS_OF, project=3, workbook=99),             # dangling workbook id
            _event(4, None, AS_OF),                                   # no content, no actor
        ],
        "hist_projects": [{"id": 1, "name": "Sales"}, {"id": 2, "name": "Sales"},
                          {"id": 3, "name": None}],
        "hist_workbooks": [{"id": 10, "name": "Plan"}, {"id": 11, "name": "Plan"}],
        "hist_views": [{"id": 100, "name": "Map"}, {"id": 101, "name": "Map"}],
    })
    hits = {(r.project, r.workbook, r.view): r.value
            for r in traffic.hits_total(spark, root).collect()}
    assert hits == {("Sales", "Plan", "Map"): 2, ("", "", ""): 2}
    users = {(r.period, r.project, r.workbook, r.view): r.value
             for r in audience.users_count(spark, root, AS_OF).collect()}
    assert users[("hour", "Sales", "Plan", "Map")] == 2
    assert users[("hour", "", "", "")] == 1


def test_histogram_bounds_are_inclusive(spark):
    micros = [500_000, 500_001, 60_000_000, 61_000_000, -2_000_000, None]
    df = spark.createDataFrame([(m,) for m in micros], "d long")
    rows = histogram_rows(histogram_wide(df, [], F.col("d"), (0.5, 1, 60)), [], (0.5, 1, 60))
    got = {r.le: (r.bucket_count, r.obs_count, r.obs_sum) for r in rows.collect()}
    assert got[0.5] == (2, 5, 120.000001)
    assert got[1.0][0] == 3 and got[60.0][0] == 4 and got[float("inf")][0] == 5


def test_quantiles_interpolate_inside_the_bucket(spark):
    wide = spark.createDataFrame([("a", 2, 4, 4, 4), ("b", 0, 1, 3, 3)],
                                 "s string, _b0 long, _b1 long, _b2 long, obs_count long")
    got = {(r.s, r.q): round(r.value, 9) for r in
           quantiles_from_buckets(wide, ["s"], (1, 2), (0.5, 0.75, 0.9)).collect()}
    assert got[("a", 0.5)] == 1.0
    assert got[("a", 0.75)] == 1.5
    assert got[("b", 0.9)] == 2.0


def test_counter_deltas_flag_falling_totals(spark):
    ts = [dt.datetime(2026, 4, d) for d in (1, 2, 3, 4)]
    totals = spark.createDataFrame([("m", "m", t, v) for t, v in zip(ts, (5, 5, 7, 3))],
                                   "metric string, series string, snapshot_ts timestamp, "
                                   "total long")
    got = [(r.delta, r.is_reset) for r in counter_deltas(totals).orderBy("snapshot_ts").collect()]
    assert got == [(5.0, False), (2.0, False), (-4.0, True)]


def test_series_keys_escape_and_separate(spark):
    df = spark.createDataFrame([("a/b", "c"), ("a", "b/c"), ('x"y\\z\n', None)], "p string, w string")
    keys = [r.k for r in df.select(series_key(F.lit("m"), {"w": F.col("w"), "p": F.col("p")})
                                   .alias("k")).collect()]
    assert keys[0] != keys[1]
    assert keys[0] == 'm{p="a/b",w="c"}'
    assert keys[2] == 'm{p="x\\"y\\\\z\\n"}'


def test_bounds_print_shortest(spark):
    df = spark.createDataFrame([(0.5,), (1.0,), (60.0,), (float("inf"),)], "b double")
    assert [r.t for r in df.select(format_bound(F.col("b")).alias("t")).collect()] == \
        ["0.5", "1", "60", "+Inf"]


def test_idle_threshold_is_inclusive(spark):
    t0 = dt.datetime(2026, 4, 1, 8, 0)
    end = t0 + dt.timedelta(seconds=30)

    def req(i, session, start, done):
        return {"id": i, "action": "show", "vizql_session": session, "created_at": start,
                "completed_at": done}

    root = make_extract(spark, {"http_requests": [
        req(1, "a", t0, end),                                         # idle exactly one hour
        req(2, "b", t0, end + dt.timedelta(microseconds=1)),          # one microsecond short
        req(3, "c", t0, None),                                        # never completes
        req(4, None, t0 + dt.timedelta(hours=1), end + dt.timedelta(hours=1)),  # sets the clock
    ]})
    got = {r.vizql_session for r in sessions.idle_session_durations(spark, root).collect()}
    assert got == {"a"}


def test_usage_jobs_without_rows(spark):
    root = make_extract(spark, {})
    for job in (audience.weekly_user_retention, traffic.view_traffic_against_usual,
                latency.load_time_by_concurrency, usage.monthly_chargeback):
        assert job(spark, root).count() == 0, job.__name__


def test_retention_counts_weeks_without_anyone(spark):
    at = lambda day: dt.datetime(2026, 3, day, 12)
    # user 1 starts on a Sunday and returns two weeks later; a system action ends the log
    events = [dict(id=1, hist_actor_user_id=1, created_at=at(8)),
              dict(id=2, hist_actor_user_id=1, created_at=at(16)),
              dict(id=3, hist_actor_user_id=2, created_at=at(9)), dict(id=4, created_at=at(23))]
    root = make_extract(spark, {"historical_events": events})
    got = sorted(tuple(r)[:4] for r in audience.weekly_user_retention(spark, root).collect())
    first, second = dt.date(2026, 3, 2), dt.date(2026, 3, 9)
    assert got == [(first, 0, 1, 1), (first, 1, 1, 0), (first, 2, 1, 1), (first, 3, 1, 0),
                   (second, 0, 1, 1), (second, 1, 1, 0), (second, 2, 1, 0)]
