"""Concurrent visits against a count at every moment at which the number can change."""

from __future__ import annotations

import random

import pytest

from usagepulse.functions.periods import to_micros
from usagepulse.operators.concurrency import HOUR_US, open_by_hour
from usagepulse.operators.segments import visit_extents
from usagepulse.plans.sessions import concurrent_visits_by_hour
from usagepulse.sources.repository import read_relation

VISITS = "start_us long, end_us long"


def by_hand(visits: list[tuple]) -> set[tuple]:
    spans = [(a, max(a, b if b is not None else a)) for a, b in visits]
    hours = {h for a, b in spans for h in range(a // HOUR_US, b // HOUR_US + 1)}
    found = set()
    for h in hours:
        first, last = h * HOUR_US, (h + 1) * HOUR_US - 1
        here = [(a, b) for a, b in spans if a <= last and b >= first]
        moments = {max(a, first) for a, _ in here}
        found.add((first, len(here), max(sum(a <= m <= b for a, b in here) for m in moments)))
    return found


def rows(result) -> set[tuple]:
    got = [(to_micros(r.hour_start), r.visit_count, r.peak_visits) for r in result.collect()]
    assert len(got) == len(set(got))
    return set(got)


@pytest.mark.parametrize("chunk_seconds", [1, 60, 3600])
def test_made_visits(spark, chunk_seconds):
    draw = random.Random(4)
    h = HOUR_US
    visits = [(5, 9), (9, 12), (9, 9), (12, None), (13, 2),  # touching, no end, end before start
              (h - 1, h - 1), (h - 5, h), (2 * h, 2 * h), (h, 7 * h + 3), (30 * h, 33 * h - 1),
              (40 * h, 41 * h)]
    for _ in range(300):
        a = 50 * h + draw.randrange(6) * h // 2 + draw.randrange(20)
        visits.append((a, a + draw.choice([0, 3, h // 2, 3 * h])))
    got = rows(open_by_hour(spark.createDataFrame(visits, VISITS), chunk_seconds))
    assert got == by_hand(visits)


def test_extract(spark, odd):
    visits = visit_extents(read_relation(spark, odd, "http_requests")).select("start_us", "end_us")
    got = rows(concurrent_visits_by_hour(spark, odd))
    assert got == by_hand([tuple(r) for r in visits.collect()])
    assert all(1 <= peak <= count for _, count, peak in got)


def test_no_visits(spark):
    assert open_by_hour(spark.createDataFrame([], VISITS)).count() == 0
