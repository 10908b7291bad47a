"""Plan shape: filters reach the scan, scans read only needed columns, no Python."""

from __future__ import annotations

from usagepulse.operators.requests import enriched_requests
from usagepulse.plans import audience, latency, sessions, snapshot, traffic, usage
from usagepulse.sources.repository import Repository


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_period_cutoff_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(audience.users_count(spark, sf001))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_scans_read_only_the_needed_columns(spark, sf001):
    plan = _plan(traffic.hits_total(spark, sf001))
    scan = [line for line in plan.splitlines() if "historical_events" in line][0]
    assert "created_at" not in scan.split("ReadSchema")[1]


def test_periods_of_an_actor_are_told_apart_without_a_shuffle(spark, sf001):
    for job in (audience.view_users_history, snapshot.gauge_latest):
        shuffles = [line for line in _plan(job(spark, sf001)).splitlines()
                    if "Exchange hashpartitioning(period" in line]
        assert shuffles and not [line for line in shuffles if "hist_actor_user_id" in line]


def test_batch_jobs_run_without_python(spark, sf001):
    jobs = [audience.server_users_count, audience.view_users_history, traffic.hits_total,
            latency.response_time_seconds, latency.enriched_requests, sessions.session_segments,
            sessions.session_duration_seconds, snapshot.series_keys, audience.weekly_user_retention,
            traffic.view_traffic_against_usual, latency.load_time_by_concurrency,
            usage.monthly_chargeback]
    for job in jobs:
        plan = _plan(job(spark, sf001))
        assert "Python" not in plan and "ArrowEval" not in plan, job.__name__


def test_enriched_requests_read_the_wide_rows_once(spark, sf001):
    repo = Repository.open(spark, sf001)
    plan = _plan(enriched_requests(repo.http_requests, repo.server_users, repo.content_views,
                                     repo.content_workbooks))
    assert "Union" not in plan
    # only the scan of the wide rows reads this column
    assert plan.count("http_user_agent:string") == 1
