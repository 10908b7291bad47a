"""Logs reduced to sums and extremes per key, from which every metric follows.

One pass over a log, counting each id once, leaves one row per key.  Reductions
of parts of a log add up to the reduction of the whole, so a stream can store
one per micro-batch.  Minimum and maximum times let a reduction stand in for
its log where only the newest event or a session's extent matters.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between
from usagepulse.operators.audience import ACTOR
from usagepulse.operators.histogram import (RESPONSE_TIME_BOUNDS, bucket_columns, histogram_aggs,
                                            merge_wide)
from usagepulse.operators.labels import EVENT_CONTENT_IDS
from usagepulse.operators.requests import label_sheets, view_load_filter, with_session_weight
from usagepulse.operators.sessions import SESSION

LATENCY_COLUMNS = (*bucket_columns(RESPONSE_TIME_BOUNDS), "obs_count", "obs_sum_us")


@dataclass(frozen=True)
class Reduction:
    """Aggregates per ``keys``, and how each is put together from parts."""

    keys: tuple[str, ...]
    aggregates: Callable[[], list[Column]]
    merges: dict[str, Callable[[str], Column]]

    def of(self, rows: DataFrame) -> DataFrame:
        """Reduce rows whose ids are distinct."""
        return rows.groupBy(*self.keys).agg(*self.aggregates())

    def merged(self, parts: DataFrame) -> DataFrame:
        return parts.groupBy(*self.keys).agg(*[f(c).alias(c) for c, f in self.merges.items()])


def _request_aggregates() -> list[Column]:
    load = F.when(view_load_filter(), micros_between(F.col("created_at"), F.col("completed_at")))
    return [F.count("id").alias("requests"), F.min("created_at").alias("created_at"),
            F.max("completed_at").alias("completed_at"),
            *histogram_aggs(load, RESPONSE_TIME_BOUNDS)]


# Per content touched and actor: events and the newest one's time.
EVENTS = Reduction(
    (*EVENT_CONTENT_IDS.values(), ACTOR),
    lambda: [F.count("id").alias("hits"), F.max("created_at").alias("created_at")],
    {"hits": F.sum, "created_at": F.max})

# Per session, user and sheet: requests, first start, last completion, view load times.
REQUESTS = Reduction(
    (SESSION, "user_id", "currentsheet"), _request_aggregates,
    {"requests": F.sum, "created_at": F.min, "completed_at": F.max,
     **{c: F.sum for c in LATENCY_COLUMNS}})


def response_time_wide(requests: DataFrame, users: DataFrame, catalog: DataFrame) -> DataFrame:
    """Wide latency histograms per label triple, with the session-user fan-out, from the
    reduction of a request log."""
    loads = requests.where((F.col("obs_count") > 0) & F.col("currentsheet").isNotNull()).select(
        SESSION, "currentsheet", *LATENCY_COLUMNS)
    weighted = with_session_weight(loads, requests, users, "currentsheet").select(
        "currentsheet", *[(F.col(c) * F.col("weight")).alias(c) for c in LATENCY_COLUMNS])
    per_sheet = merge_wide(weighted, ["currentsheet"], RESPONSE_TIME_BOUNDS)
    return label_sheets(per_sheet, catalog)
