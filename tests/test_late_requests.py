"""Streamed visits equal the batch result whatever the order of arrival.

The request rows are made up for the tests; each list is one micro-batch.
"""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest

from tests.oracle import rows_of_spark
from usagepulse.operators.histogram import (SESSION_DURATION_BOUNDS, histogram_rows,
                                            histogram_wide)
from usagepulse.operators.segments import session_segments, visit_duration_by_user
from usagepulse.streaming import sessions as S

START = dt.datetime(2026, 3, 1, 22, tzinfo=dt.timezone.utc)
LATE = [[("a", 1, 0, 5), ("b", 2, 10, 12)], [("a", 4, 200, 210), (None, 5, 0, 900)],
        [("a", 3, 60, 150)], [("c", 6, 1500, 1501)]]
LONG = [[("a", 1, 0, 1), ("b", 2, 2, 900)], [("a", 3, 50, 51)], [("a", 4, 3000, None)]]
SPLIT = [[("a", 1, 0, None), ("a", 2, 600, 610)], [("b", 3, 2000, 2001)], [("a", 4, 1, 2)], []]


def frame(spark, rows):
    at = lambda minutes: None if minutes is None else START + dt.timedelta(minutes=minutes)
    return spark.createDataFrame([(s, i, at(lo), at(hi)) for s, i, lo, hi in rows],
                                 S.REQUEST_SCHEMA)


@pytest.mark.parametrize("rewrite_every", [2, 32])
@pytest.mark.parametrize("batches", [LATE, LONG, SPLIT])
def test_visits_follow_late_requests(spark, monkeypatch, batches, rewrite_every):
    monkeypatch.setattr(S, "REWRITE_EVERY", rewrite_every)
    keeper = S.VisitKeeper(tempfile.mkdtemp(prefix="visits-"), histogram=True)
    for k, rows in enumerate(batches):
        keeper(frame(spark, rows), k)
    keeper(frame(spark, batches[-1]), len(batches) - 1)  # replayed after a failure
    closed = session_segments(frame(spark, sum(batches, []))).where("closed").drop("closed")
    assert rows_of_spark(keeper.closed_visits(spark)) == rows_of_spark(closed)
    micros = (closed.segment_end.cast("double") - closed.segment_start.cast("double")) * 1e6
    want = histogram_wide(closed, [], micros.cast("long"), SESSION_DURATION_BOUNDS)
    assert rows_of_spark(histogram_rows(keeper.duration_histogram(spark), [],
                                        SESSION_DURATION_BOUNDS)) == \
        rows_of_spark(histogram_rows(want, [], SESSION_DURATION_BOUNDS))


def test_visits_per_user_and_day(spark):
    at = lambda minutes: START + dt.timedelta(minutes=minutes)
    rows = [("a", 1, at(0), at(10), 7), ("a", 2, at(20), at(130), 8),  # one visit, ends next day
            ("a", 2, at(20), at(130), 8),                              # delivered twice
            ("a", 3, at(400), at(401), 7),                             # a second visit
            ("b", 4, at(0), at(1), None),                              # nobody's
            ("c", 5, at(2000), at(2001), 9)]                           # still open
    requests = spark.createDataFrame(
        rows, "vizql_session string, id long, created_at timestamp, completed_at timestamp, "
              "user_id long")
    day = dt.date(2026, 3, 2)
    assert rows_of_spark(visit_duration_by_user(requests)) == [
        (7, day, 2, 7860.0), (8, day, 1, 7800.0)]
