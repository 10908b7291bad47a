"""Cumulative histograms with fixed bounds, as a metrics library keeps them.

A histogram series has one cumulative count per bound (observations ``<=``
the bound) plus ``+Inf``, the number of observations and their sum.  The
bounds are uneven, so instead of a bucket index each bound gets its own
conditional count; all counts are partial aggregates, so a hot series is
reduced map-side and only one small row per group is shuffled.

Observations are timestamp differences held in whole microseconds; sums stay
integral until the final division, so they are exact and independent of the
order of addition.  An optional integer weight counts an observation several
times (one request seen once per session user, for example).

The "wide" form keeps one column per bound (``_b0`` .. ``_bN``) plus
``obs_count`` and ``obs_sum_us``; wide rows of different inputs merge by
plain sums.  ``histogram_rows`` turns them into one row per bound.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Bounds of the view-load latency histogram, in seconds.
RESPONSE_TIME_BOUNDS = (0.5, 1, 2, 3, 4, 5, 10, 15, 20, 30, 40, 50, 60)
# Bounds of the session-duration histogram, in seconds.
SESSION_DURATION_BOUNDS = (10, 60, 300, 600, 900, 1800, 3600, 7200, 10800, 14400, 28800)

INF = float("inf")


def bucket_columns(bounds: Sequence[float]) -> list[str]:
    return [f"_b{i}" for i in range(len(bounds) + 1)]


def histogram_aggs(micros: Column, bounds: Sequence[float], weight: Column | None = None
                   ) -> list[Column]:
    """Aggregate expressions of the wide form for observations in microseconds.

    Rows whose observation is NULL are not observed.
    """
    seconds = micros.cast("double") / F.lit(1_000_000.0)
    w = F.lit(1).cast("long") if weight is None else weight.cast("long")
    observed = micros.isNotNull()
    aggs = []
    for name, bound in zip(bucket_columns(bounds), list(bounds) + [INF]):
        hit = observed & (seconds <= F.lit(float(bound)))
        aggs.append(F.coalesce(F.sum(F.when(hit, w)), F.lit(0)).cast("long").alias(name))
    aggs.append(F.coalesce(F.sum(F.when(observed, w)), F.lit(0)).cast("long").alias("obs_count"))
    aggs.append(F.coalesce(F.sum(F.when(observed, micros * w)), F.lit(0)).cast("long")
                .alias("obs_sum_us"))
    return aggs


def histogram_wide(df: DataFrame, group_cols: Sequence[str], micros: Column,
                   bounds: Sequence[float], weight: Column | None = None) -> DataFrame:
    """Wide histogram per group (one row even for an empty input when ungrouped)."""
    aggs = histogram_aggs(micros, bounds, weight)
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def merge_wide(df: DataFrame, group_cols: Sequence[str], bounds: Sequence[float]) -> DataFrame:
    """Add up wide histograms per group."""
    cols = bucket_columns(bounds) + ["obs_count", "obs_sum_us"]
    aggs = [F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c) for c in cols]
    if group_cols:
        return df.groupBy(*group_cols).agg(*aggs)
    return df.agg(*aggs)


def histogram_rows(wide: DataFrame, group_cols: Sequence[str], bounds: Sequence[float]
                   ) -> DataFrame:
    """One row per group and bound: ``le, bucket_count, obs_count, obs_sum``."""
    entries = [F.struct(F.lit(float(b)).alias("le"), F.col(c).alias("bucket_count"))
               for b, c in zip(list(bounds) + [INF], bucket_columns(bounds))]
    return wide.select(*group_cols, F.inline(F.array(*entries)),
                       F.col("obs_count"),
                       (F.col("obs_sum_us").cast("double") / F.lit(1_000_000.0)).alias("obs_sum"))


def quantiles_from_buckets(wide: DataFrame, group_cols: Sequence[str], bounds: Sequence[float],
                           fractions: Sequence[float]) -> DataFrame:
    """Estimate quantiles from cumulative buckets by linear interpolation.

    For fraction ``q`` the rank is ``q * obs_count``; within the first finite
    bound whose count reaches the rank the value is interpolated between the
    previous bound (0 for the first) and this one.  When no finite bound
    reaches the rank the largest finite bound is returned, as metrics
    consumers do.
    """
    finite = [float(b) for b in bounds]
    counts = F.array(*[F.col(c) for c in bucket_columns(bounds)[:-1]])
    uppers = F.array(*[F.lit(b) for b in finite])
    lowers = F.array(*[F.lit(b) for b in [0.0] + finite[:-1]])
    idx = F.sequence(F.lit(1), F.lit(len(finite)))
    rows = []
    for q in fractions:
        rank = F.lit(float(q)) * F.col("obs_count").cast("double")
        first = F.try_element_at(F.filter(idx, lambda i: F.element_at(counts, i) >= rank),
                                 F.lit(1))
        below = F.when(first == 1, F.lit(0)).otherwise(F.try_element_at(counts, first - 1))
        at = F.try_element_at(counts, first)
        a = F.try_element_at(lowers, first)
        b = F.try_element_at(uppers, first)
        value = a + (b - a) * (rank - below) / (at - below).cast("double")
        rows.append(F.struct(F.lit(float(q)).alias("q"),
                             F.when(first.isNull(), F.lit(finite[-1])).otherwise(value)
                             .alias("value")))
    return wide.select(*group_cols, F.inline(F.array(*rows)))
