"""Streaming view-load latency.

``LOADS`` keeps one histogram per sheet, in which a request delivered twice is
observed once; the catalog labels it when it is read.  The session-user fan-out
of the batch histogram is not applied: it needs every request of a session,
which a stream never has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between
from usagepulse.operators import requests as R
from usagepulse.operators.histogram import RESPONSE_TIME_BOUNDS, histogram_aggs
from usagepulse.operators.reductions import LATENCY_COLUMNS, Reduction

LOADS = Reduction(
    ("currentsheet",),
    lambda: histogram_aggs(micros_between(F.col("created_at"), F.col("completed_at")),
                           RESPONSE_TIME_BOUNDS),
    {c: F.sum for c in LATENCY_COLUMNS})


def observed_loads(requests: DataFrame) -> DataFrame:
    """Completed view loads with a sheet, as delivered."""
    return requests.where(R.view_load_filter() & F.col("completed_at").isNotNull()
                          & F.col("currentsheet").isNotNull()).select(
        "id", "currentsheet", "created_at", "completed_at")


def view_load_rows(requests: DataFrame, catalog: DataFrame) -> DataFrame:
    """One row per completed view load and matching catalog view with a project."""
    return R.view_load_observations(requests, None, catalog, fanout=False,
                                    with_incomplete=False).drop("user_id")
