"""Period starts where clocks change, and in sessions outside UTC."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS, period_start, timestamp_literal
from usagepulse.operators.samples import rows_to_samples


def _start(spark, at: str, unit: str, zone: str) -> int:
    start = period_start(timestamp_literal(at), unit, zone)
    return spark.range(1).select(F.unix_seconds(start)).first()[0]


def _seconds(spark, at: str) -> int:
    return spark.range(1).select(F.unix_seconds(timestamp_literal(at))).first()[0]


@pytest.mark.parametrize("at, unit, start", [
    ("2026-11-01T05:30:00", "hour", "2026-11-01T05:00:00"),
    ("2026-11-01T06:30:00", "hour", "2026-11-01T06:00:00"),
    ("2026-11-01T12:00:00", "day", "2026-11-01T04:00:00"),
    ("2026-03-08T07:10:00", "hour", "2026-03-08T07:00:00"),
    ("2026-03-08T12:00:00", "day", "2026-03-08T05:00:00"),
])
def test_days_on_which_clocks_change(spark, at, unit, start):
    assert _start(spark, at, unit, "America/New_York") == _seconds(spark, start)


def test_periods_do_not_depend_on_the_session_zone(spark):
    at = "2026-06-01T02:30:00"
    want = [_start(spark, at, unit, "UTC") for unit in PERIODS]
    assert want == [_seconds(spark, s) for s in ("2026-06-01", "2026-06-01", "2026-06-01",
                                                 "2026-06-01T02:00:00")]
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        assert [_start(spark, at, unit, "UTC") for unit in PERIODS] == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_a_date_is_no_sample_value(spark):
    rows = spark.sql("SELECT 'a' AS label, DATE'2026-01-01' AS value")
    assert rows_to_samples(rows, "gauge", "made", F.current_timestamp()).count() == 0
