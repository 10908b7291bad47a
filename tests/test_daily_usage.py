"""The daily usage table equals one computation over whole logs, however rows arrive."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from usagepulse.plans.usage import DAILY_VIEW_USAGE_SQL, refresh_daily_view_usage
from usagepulse.sources.repository import read_relation


def files_by_day(path: str) -> dict[str, set[str]]:
    return {day: set(os.listdir(f"{path}/usage/{day}"))
            for day in os.listdir(f"{path}/usage") if day.startswith("day=")}


@pytest.fixture(scope="module")
def logs(spark, odd):
    return [read_relation(spark, odd, n).cache() for n in ("historical_events", "http_requests")]


def shared_out(logs, parts: int) -> list[tuple]:
    """Batches in which rows of every day turn up, some of them in two batches."""
    part = F.pmod(F.hash("id"), F.lit(parts))
    return [(k, *[log.where(part.isin(k, (k + 1) % parts) if k == 0 else part == k)
                  for log in logs]) for k in range(parts)]


def test_any_order_replays_and_restarts_give_the_same_table(spark, odd, logs, tmp_path):
    batches = shared_out(logs, 4)
    random.Random(3).shuffle(batches)
    path = str(tmp_path / "table")
    refresh_daily_view_usage(spark, odd, batches[:2], path)
    # a stop after a batch was stored and before it was logged: it is taken in again
    number, events, requests = batches[2]
    refresh_daily_view_usage(spark, odd, [(number + 100, events, requests)], path)
    table = refresh_daily_view_usage(spark, odd, batches + batches[:1], path)
    assert_same(table, odd, DAILY_VIEW_USAGE_SQL)


def test_only_touched_days_are_written_again(spark, odd, logs, tmp_path):
    path = str(tmp_path / "table")
    refresh_daily_view_usage(spark, odd, [(0, *logs)], path)
    before = files_by_day(path)
    late_day = sorted(before)[len(before) // 2].removeprefix("day=")
    late = [log.where(F.to_date("created_at") == late_day) for log in logs]
    table = refresh_daily_view_usage(spark, odd, [(1, *late)], path)
    after = files_by_day(path)
    assert {day for day in after if after[day] != before.get(day)} == {f"day={late_day}"}
    assert_same(table, odd, DAILY_VIEW_USAGE_SQL)


def test_no_rows(spark, odd, logs, tmp_path):
    none = [log.limit(0) for log in logs]
    assert refresh_daily_view_usage(spark, odd, [(0, *none)], str(tmp_path / "a")).count() == 0
    assert refresh_daily_view_usage(spark, odd, [], str(tmp_path / "b")).count() == 0
