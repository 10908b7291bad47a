"""Quantiles by bins against sorted values; requests in flight at touching moments."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from usagepulse.operators.in_flight import loads_in_flight
from usagepulse.operators.quantiles import group_quantiles, leading_digits


def test_group_quantiles(spark):
    draw = random.Random(5)
    groups = {"one": [7], "same": [5] * 99 + [-5], "tens": [10 ** k for k in range(18)] + [0],
              "mixed": [draw.randrange(-10**5, 10**7) for _ in range(3000)]}
    rows = [(g, v) for g, values in groups.items() for v in values]
    got = group_quantiles(spark.createDataFrame(rows, "g string, v long"), ["g"], "v", (1, 50, 95, 100))
    want = {(g, len(v), *[sorted(v)[-(-len(v) * p // 100) - 1] for p in (1, 50, 95, 100)])
            for g, v in groups.items()}
    assert {tuple(r) for r in got.collect()} == want


def test_bins_keep_the_order(spark):
    frame = spark.range(-20000, 20000).select("id", leading_digits(F.col("id")).alias("bin"))
    bins = [r.bin for r in frame.orderBy("id").collect()]
    assert bins == sorted(bins) and len(set(bins)) < 5000


def test_requests_in_flight(spark):
    start = dt.datetime(2026, 3, 2, 23, 59, 59)
    at = lambda s: None if s is None else start + dt.timedelta(seconds=s)
    spans = [(0, 5), (0, 2), (2, 2), (2, 1), (5, 700), (60, 61), (60, 60), (699, 900), (700, None),
             (700, 701)]
    rows = [(k, "w", "show", at(a), at(b)) for k, (a, b) in enumerate(spans)]
    rows += [rows[0], (50, None, "show", at(0), at(1)), (51, "W", "Show", at(0), at(1))]
    log = spark.createDataFrame(
        rows, "id long, worker string, action string, created_at timestamp, completed_at timestamp")
    done = {k: s for k, s in enumerate(spans) if s[1] is not None}
    want = sorted(("w", sum(c <= a < d for j, (c, d) in done.items() if j != k), (b - a) * 1_000_000)
                  for k, (a, b) in done.items())
    assert sorted(tuple(r) for r in loads_in_flight(log).collect()) == want
