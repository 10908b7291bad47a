"""Streaming counters and distinct-user buckets.

``counted_rows`` are the events and session-bearing requests, and ``COUNTS``
counts them per source and content ids.  ``counter_values`` names that small
result when it is read, so no log row enters a join with a dimension.

``active_hours`` is all that distinct users per calendar bucket need of a
micro-batch: who touched what in which hour.  It is a set, so repeated and late
rows need no memory of earlier batches; the buckets are counted when they are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.periods import period_start
from usagepulse.operators.labels import EVENT_CONTENT_IDS, LABELS, attach_names
from usagepulse.operators.reductions import Reduction
from usagepulse.operators.sessions import SESSION

ACTOR = "hist_actor_user_id"

CONTENT_IDS = tuple(EVENT_CONTENT_IDS.values())
COUNTS = Reduction(("source", *CONTENT_IDS), lambda: [F.count("id").alias("value")],
                   {"value": F.sum})


def counted_rows(events: DataFrame, requests: DataFrame) -> DataFrame:
    """``source``, ``id`` and content ids of every row that a counter counts."""
    ev = events.select(F.lit("event").alias("source"), "id", *CONTENT_IDS)
    rq = requests.where(F.col(SESSION).isNotNull()).select(
        F.lit("request").alias("source"), "id",
        *[F.lit(None).cast("long").alias(c) for c in CONTENT_IDS])
    return ev.unionByName(rq)


def counter_values(counts: DataFrame, dims: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """The counters, one row per (metric, project, workbook, view), from running counts."""
    events = counts.where(F.col("source") == F.lit("event"))
    hits = attach_names(events.select(*CONTENT_IDS, "value"), dims).groupBy(*LABELS).agg(
        F.sum("value").alias("value"))
    blank = [F.lit("").alias(c) for c in LABELS]
    totals = [F.struct(F.lit(metric).alias("metric"), *blank, F.coalesce(
        F.sum(F.when(F.col("source") == F.lit(source), F.col("value"))), F.lit(0)).alias("value"))
        for metric, source in (("server_hits_total", "event"),
                               ("server_sessions_total", "request"))]
    server = counts.agg(F.array(*totals).alias("totals")).select(F.inline("totals"))
    return server.unionByName(hits.select(F.lit("hits_total").alias("metric"), *LABELS, "value"))


def active_hours(events: DataFrame, dims: dict[str, tuple[str, DataFrame]] | None = None
                 ) -> DataFrame:
    """Distinct hours (as ``created_at``), content ids of ``dims`` and actors of the events."""
    ids = [id_col for id_col, _ in (dims or {}).values()]
    return (events.where(F.col("created_at").isNotNull())
            .select(period_start(F.col("created_at"), "hour").alias("created_at"), *ids, ACTOR)
            .distinct())
