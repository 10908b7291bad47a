"""Approximate jobs stay within their error bound of the exact ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usagepulse.operators.labels import LABELS
from usagepulse.plans import audience, latency


def _within(approx: dict, exact: dict, bound: float = 0.05) -> None:
    assert set(approx) == set(exact)
    for key, want in exact.items():
        got = approx[key]
        if want == 0:
            assert got == 0, key
        else:
            assert abs(got - want) <= bound * want, (key, got, want)


@pytest.mark.parametrize("approx,exact,keys", [
    (audience.approx_server_users_count, audience.server_users_count, ["period"]),
    (audience.approx_users_count, audience.users_count, ["period", *LABELS]),
    (audience.approx_period_users_history, audience.period_users_history,
     ["period", "period_start"]),
])
def test_distinct_user_estimates(spark, odd, approx, exact, keys):
    def values(df):
        return {tuple(r[k] for k in keys): r["value"] for r in df.collect()}
    _within(values(approx(spark, odd)), values(exact(spark, odd)))


def test_percentiles_keep_counts_and_order(spark, odd):
    got = {tuple(r[k] for k in LABELS): r for r in
           latency.approx_response_time_percentiles(spark, odd).collect()}
    counts = {tuple(r[k] for k in LABELS): r.obs_count for r in
              latency.response_time_seconds(spark, odd).where(
                  F.col("le") == float("inf")).collect()}
    assert {k: r.obs_count for k, r in got.items()} == counts
    for r in got.values():
        assert r.p50 <= r.p90 <= r.p99
