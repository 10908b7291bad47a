"""Metric state across a sequence of polls.

A metrics exporter polls the repository at times ``t1 < ... < tn`` and
publishes gauges (last value wins), counters (absolute totals, scraped as
increments) and histograms (observations added per poll).  These operators
compute the state after every poll in one pass over the log instead of one
query per poll: each row is assigned to the poll (or calendar bucket) it
first counts in, and running sums over the polls give every state.

Poll times are a list held by the caller; they become literals and a
balanced comparison tree, so no join against the list is needed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS, period_start, timestamp_literal
from usagepulse.functions.search import index_of_first_at_or_after
from usagepulse.functions.series import label_map, series_key
from usagepulse.operators.audience import ACTOR
from usagepulse.operators.labels import attach_names


def poll_literals(polls: Sequence[int]) -> list[Column]:
    if list(polls) != sorted(set(polls)):
        raise ValueError("polls must be distinct and ascending")
    return [timestamp_literal(int(t)) for t in polls]


def poll_index(ts: Column, polls: Sequence[int]) -> Column:
    """Index of the first poll at or after ``ts`` (``len(polls)`` when none)."""
    return index_of_first_at_or_after(ts, poll_literals(polls))


def poll_time(index: Column, polls: Sequence[int]) -> Column:
    return F.element_at(F.array(*poll_literals(polls)), index + 1)


def counter_deltas(totals: DataFrame) -> DataFrame:
    """Increments of absolute counter totals per series.

    ``totals`` has ``metric, series, snapshot_ts, total``; a series missing
    from a snapshot keeps its previous total.  One row per series and
    snapshot whose total differs from the previous one (0 before the first);
    ``is_reset`` flags totals that fell.
    """
    order = Window.partitionBy("series").orderBy("snapshot_ts")
    prev = F.lag("total", 1, 0.0).over(order)
    out = totals.select("metric", "series", "snapshot_ts",
                        F.col("total").cast("double").alias("total"),
                        (F.col("total") - prev).cast("double").alias("delta"))
    return out.where(F.col("delta") != 0).withColumn("is_reset", F.col("delta") < 0)


def latest_gauges(history: DataFrame) -> DataFrame:
    """Last published value of every gauge series and whether it went stale.

    ``history`` has ``metric, series, snapshot_ts, value`` for the series
    each poll published; a series is stale when the newest poll did not
    publish it.
    """
    newest = history.agg(F.max("snapshot_ts")).scalar()
    last = history.groupBy("metric", "series").agg(
        F.max_by(F.struct("value", "snapshot_ts"), "snapshot_ts").alias("_last"))
    return last.select(
        "metric", "series", F.col("_last.value").alias("value"),
        F.col("_last.snapshot_ts").alias("last_seen"),
        (F.col("_last.snapshot_ts") < newest).alias("is_stale"))


def gauge_state(events: DataFrame, dims: dict[str, tuple[str, DataFrame]],
                polls: Sequence[int], metric: str = "users_count",
                server_metric: str = "server_users_count") -> DataFrame:
    """Latest published users gauges over polls, without one query per poll.

    Poll ``t`` publishes, per period, the distinct actors of events in
    ``[start of the period containing t, t]``.  An event can only count at
    polls inside its own calendar bucket, and the latest such poll is the
    last poll of that bucket.  So per (period, bucket, labels, actor) the
    earliest event time is kept; a series' latest publishing poll is the
    newest bucket whose last poll is at or after one of those times, and its
    value there is the number of actors whose earliest time is by then.
    """
    spark = events.sparkSession
    polls = sorted(polls)
    tn = timestamp_literal(int(polls[-1]))
    first_poll = timestamp_literal(int(polls[0]))
    lo = F.least(*[period_start(first_poll, p) for p in PERIODS])
    # (period, bucket, last poll in it): at most 4 rows per poll, a size the
    # caller fixed with the poll list
    poll_rows = spark.createDataFrame([(int(t),) for t in polls], "t long").select(
        F.timestamp_micros("t").alias("t"))
    last_in_bucket = (poll_rows.select("t", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), period_start(F.col("t"), p).alias("period_start"))
        for p in PERIODS]))).groupBy("period", "period_start").agg(F.max("t").alias("t_b")))

    window = events.where((F.col("created_at") <= tn) & (F.col("created_at") >= lo))
    id_cols = [id_col for id_col, _ in dims.values()]
    labels = list(dims)
    hourly = window.groupBy(F.date_trunc("hour", "created_at").alias("hour"), *id_cols, ACTOR
                            ).agg(F.min("created_at").alias("first_at"))
    # an actor's rows of one label tuple meet in one task: the four periods need no shuffle
    named = attach_names(hourly, dims).repartition(*labels, ACTOR)
    expanded = named.select("*", F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), period_start(F.col("hour"), p).alias("period_start"))
        for p in PERIODS])))
    firsts = expanded.groupBy("period", "period_start", *labels, ACTOR).agg(
        F.min("first_at").alias("first_at"))
    published = (firsts.join(F.broadcast(last_in_bucket), ["period", "period_start"])
                 .where(F.col("first_at") <= F.col("t_b")))
    per_bucket = published.groupBy("period", "period_start", *labels, "t_b").agg(
        F.count(ACTOR).alias("users"))
    latest = per_bucket.groupBy("period", *labels).agg(
        F.max_by(F.struct("users", "t_b"), "t_b").alias("_s"))
    named_labels = {"period": F.col("period"), **{label: F.col(label) for label in labels}}
    labelled = latest.select(
        F.lit(metric).alias("metric"), label_map(named_labels).alias("labels"),
        series_key(F.lit(metric), named_labels).alias("series"),
        F.col("_s.users").cast("double").alias("value"), F.col("_s.t_b").alias("last_seen"),
        (F.col("_s.t_b") < tn).alias("is_stale"))

    # the server-wide gauge is published at every poll: its value at tn
    cutoffs = {p: period_start(tn, p) for p in PERIODS}
    per_actor = (window.where(F.col("created_at") >= F.least(*cutoffs.values()))
                 .groupBy(ACTOR).agg(F.max("created_at").alias("last_at")))
    server = per_actor.agg(*[
        F.count_if(F.col(ACTOR).isNotNull() & (F.col("last_at") >= cutoffs[p])).alias(p)
        for p in PERIODS])
    server_rows = server.select(F.inline(F.array(*[
        F.struct(F.lit(p).alias("period"), F.col(p).alias("value")) for p in PERIODS])))
    server_out = server_rows.select(
        F.lit(server_metric).alias("metric"), label_map({"period": F.col("period")}).alias("labels"),
        series_key(F.lit(server_metric), {"period": F.col("period")}).alias("series"),
        F.col("value").cast("double").alias("value"), tn.alias("last_seen"),
        F.lit(False).alias("is_stale"))
    return labelled.unionByName(server_out)


def cumulative_totals(increments: DataFrame, polls: Sequence[int]) -> DataFrame:
    """Totals per series at each poll where the series grew.

    ``increments`` has ``metric, series, poll, n``: how many rows first count
    at poll index ``poll``; a ``labels`` column is carried along.
    """
    order = Window.partitionBy("series").orderBy("poll").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    carried = ["labels"] if "labels" in increments.columns else []
    return increments.select(
        "metric", *carried, "series", poll_time(F.col("poll"), polls).alias("snapshot_ts"),
        F.sum("n").over(order).cast("double").alias("total"))


def dense_running_sums(increments: DataFrame, keys: Sequence[str], value_cols: Sequence[str],
                       n_polls: int) -> DataFrame:
    """Running sums per key at every poll from the key's first increment on.

    ``increments`` has ``keys, poll, value_cols``.  Each key gets a row at
    every later poll even without a new increment, so a series never
    disappears from the state once it has appeared.
    """
    firsts = increments.groupBy(*keys).agg(F.min("poll").alias("_first"))
    grid = firsts.select(*keys, F.explode(F.sequence(F.col("_first"), F.lit(n_polls - 1)))
                         .alias("poll"))
    filled = grid.join(increments, [*keys, "poll"], "left")
    order = Window.partitionBy(*keys).orderBy("poll").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    return filled.select(*keys, "poll", *[
        F.sum(F.coalesce(F.col(c), F.lit(0))).over(order).cast("long").alias(c)
        for c in value_cols])
