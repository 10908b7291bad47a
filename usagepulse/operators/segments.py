"""Split sessions into visits at idle gaps.

Within a session, requests are taken once each in ``created_at`` (then id)
order.  A request opens a new visit when it starts at least ``idle`` after
the newest completion seen so far in the current visit; while the visit has
no completion every request joins it.

The rule looks like a running maximum that resets at each visit, but it can
be stated with the plain running maximum ``cmax`` over *all* earlier
requests of the session: every completion of an earlier visit lies at least
``idle`` before the current visit's first start, so it never decides a
comparison.  With ``C(r) = start(r) >= cmax(r) + idle``::

    boundary(r) = C(r) and (previous request completed or not C(previous))

(after a request without completion, only the first request that satisfies
``C`` opens the visit; later ones share its ``cmax`` and join it).

Both the running maximum and the lags are prefix computations, so a session
need not sit in one task.  Requests are cut into chunks of ``chunk_seconds``
of start time; windows run per (session, chunk), and a small per-chunk
summary carries the maximum, the last request and the visit count across
chunk borders.  A session holding a large share of the log is spread over
as many tasks as it has chunks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds
from usagepulse.operators.sessions import SESSION, clock_value, with_session

_KEYS = (SESSION, "_chunk")


def _starts_after(start: Column, newest: Column, idle_us: int) -> Column:
    """``C``: a newest completion exists and ``start`` is at least ``idle`` after it."""
    return F.coalesce(start >= newest + F.lit(idle_us), F.lit(False))


def mark_visit_starts(requests: DataFrame, idle_seconds: int = 3600,
                      chunk_seconds: int = 3600) -> DataFrame:
    """Distinct session requests with ``visit``: the visit's number in its session."""
    idle_us = idle_seconds * 1_000_000
    reqs = (with_session(requests)
            .select(SESSION, "id", F.unix_micros("created_at").alias("created_us"),
                    F.unix_micros("completed_at").alias("completed_us"))
            .dropDuplicates([SESSION, "id"])
            .withColumn("_chunk", F.floor(F.col("created_us") / F.lit(chunk_seconds * 1_000_000))))
    in_chunk = Window.partitionBy(*_KEYS).orderBy("created_us", "id")
    local = reqs.select(
        "*",
        F.max("completed_us").over(in_chunk.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_max_before"),
        F.max("completed_us").over(in_chunk.rowsBetween(Window.unboundedPreceding, -2))
        .alias("_max_before_prev"),
        F.lag("completed_us").over(in_chunk).alias("_prev_completed"),
        F.lag("created_us").over(in_chunk).alias("_prev_created"),
        (F.row_number().over(in_chunk) == 1).alias("_first"))

    # Carry into each chunk: the newest completion of earlier chunks and the
    # last request of the previous chunk (its completion and its C).
    by_chunk = Window.partitionBy(SESSION).orderBy("_chunk")
    summary = local.groupBy(*_KEYS).agg(
        F.max("completed_us").alias("_chunk_max"),
        F.max_by(F.struct("created_us", "completed_us", "_max_before"),
                 F.struct("created_us", "id")).alias("_last"))
    carried = summary.select(
        *_KEYS, F.max("_chunk_max").over(
            by_chunk.rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"),
        F.lag("_last").over(by_chunk).alias("_prev_last"))
    carried = carried.select(
        *_KEYS, "_carry",
        F.col("_prev_last.completed_us").alias("_carry_prev_completed"),
        _starts_after(F.col("_prev_last.created_us"),
                      F.greatest(F.lag("_carry").over(by_chunk),
                                 F.col("_prev_last._max_before")), idle_us)
        .alias("_carry_prev_c"))

    joined = local.join(carried, list(_KEYS))
    newest = F.greatest(F.col("_carry"), F.col("_max_before"))
    prev_completed = F.when(F.col("_first"), F.col("_carry_prev_completed")).otherwise(
        F.col("_prev_completed"))
    prev_c = F.when(F.col("_first"), F.col("_carry_prev_c")).otherwise(
        _starts_after(F.col("_prev_created"),
                      F.greatest(F.col("_carry"), F.col("_max_before_prev")), idle_us))
    boundary = (_starts_after(F.col("created_us"), newest, idle_us)
                & (prev_completed.isNotNull() | ~F.coalesce(prev_c, F.lit(False))))
    marked = joined.select(*_KEYS, "id", "created_us", "completed_us",
                           boundary.cast("int").alias("_boundary"))

    # Visit number: boundaries in earlier chunks plus the running count here.
    counts = marked.groupBy(*_KEYS).agg(F.sum("_boundary").alias("_n"))
    before = counts.select(*_KEYS, F.coalesce(F.sum("_n").over(
        by_chunk.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"))
    return marked.join(before, list(_KEYS)).select(
        SESSION, "id", "created_us", "completed_us",
        (F.col("_before") + F.sum("_boundary").over(
            in_chunk.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
        .alias("visit"))


def visit_extents(requests: DataFrame, idle_seconds: int = 3600, chunk_seconds: int = 3600
                  ) -> DataFrame:
    """Per visit: first and last request start, newest completion and size."""
    marked = mark_visit_starts(requests, idle_seconds, chunk_seconds)
    return marked.groupBy(SESSION, "visit").agg(
        F.min("created_us").alias("start_us"), F.max("created_us").alias("last_us"),
        F.max("completed_us").alias("end_us"), F.count("*").alias("request_count"))


def visit_columns() -> list[Column]:
    """A visit's output columns from its extent."""
    start, end = F.timestamp_micros(F.col("start_us")), F.timestamp_micros(F.col("end_us"))
    return [F.col(SESSION), start.alias("segment_start"), end.alias("segment_end"),
            F.col("request_count"), to_seconds(micros_between(start, end)).alias("duration_seconds")]


def session_segments(requests: DataFrame, idle_seconds: int = 3600,
                     chunk_seconds: int = 3600) -> DataFrame:
    """Visits per session with start, end, size, duration and a closed flag.

    ``closed`` is true when the log's clock (newest completion of any
    request) is at least ``idle_seconds`` past the visit's end.
    """
    return visit_extents(requests, idle_seconds, chunk_seconds).select(
        *visit_columns(), is_closed(requests, idle_seconds).alias("closed"))


def is_closed(requests: DataFrame, idle_seconds: int) -> Column:
    """Whether the log's clock is at least ``idle_seconds`` past a visit's newest completion."""
    idle = micros_between(F.timestamp_micros(F.col("end_us")), clock_value(requests))
    return F.coalesce(idle >= F.lit(idle_seconds * 1_000_000), F.lit(False))


def visit_duration_by_user(requests: DataFrame, idle_seconds: int = 3600,
                           chunk_seconds: int = 3600) -> DataFrame:
    """Number and total seconds of closed visits per user and UTC day of the visit's end.

    A visit counts in full for every user among its own requests.
    """
    marked = mark_visit_starts(requests, idle_seconds, chunk_seconds)
    people = (with_session(requests).where(F.col("user_id").isNotNull())
              .select(SESSION, "id", "user_id").distinct())
    visitors = marked.join(people, [SESSION, "id"]).select(SESSION, "visit", "user_id").distinct()
    closed = visit_extents(requests, idle_seconds, chunk_seconds).where(
        is_closed(requests, idle_seconds))
    day = F.date_from_unix_date(F.floor(F.col("end_us") / F.lit(86_400_000_000)).cast("int"))
    return (closed.join(visitors, [SESSION, "visit"]).groupBy("user_id", day.alias("day")).agg(
        F.count("*").alias("visit_count"),
        to_seconds(F.sum(F.col("end_us") - F.col("start_us"))).alias("total_seconds")))
