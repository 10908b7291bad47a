"""Distinct users: so far this period, per calendar bucket, and over polls.

Exact distinct counts are computed in two aggregation levels instead of with
``count_distinct``: first one row per (group, user) with the user's newest or
earliest event time, then a count per group.  The first level runs with a
map-side partial aggregate, so a hot user or a hot view collapses to one row
per input partition before anything is shuffled, and the same intermediate
serves all four periods (one scan instead of four).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS, earliest_cutoff, period_start
from usagepulse.operators.labels import attach_names
from usagepulse.operators.unpivot import periods_to_rows

ACTOR = "hist_actor_user_id"


def users_so_far(events: DataFrame, cutoffs: dict[str, Column],
                 dims: dict[str, tuple[str, DataFrame]] | None = None) -> DataFrame:
    """Distinct actors with an event at or after each period's cutoff.

    Without ``dims`` the result is server-wide and always has one row per
    period (0 when empty).  With ``dims`` it has one row per period and label
    tuple that has at least one event in the period; the value counts the
    non-NULL actors (0 when every actor is NULL).

    Events after the cutoff count however late, as the gauges have no upper
    bound.
    """
    periods = list(cutoffs)
    lo = earliest_cutoff(cutoffs)
    recent = events.where(F.col("created_at") >= lo)
    if not dims:
        # One row per actor with their newest event: a hot actor collapses
        # in the partial aggregate.
        per_actor = recent.groupBy(ACTOR).agg(F.max("created_at").alias("last_at"))
        counts = per_actor.agg(*[
            F.count_if(F.col(ACTOR).isNotNull() & (F.col("last_at") >= cutoffs[p])).alias(f"u_{p}")
            for p in periods])
        return periods_to_rows(counts, [], periods, {"value": "u_{p}"})

    id_cols = [id_col for id_col, _ in dims.values()]
    labels = list(dims)
    per_ids = recent.groupBy(*id_cols, ACTOR).agg(F.max("created_at").alias("last_at"))
    named = attach_names(per_ids, dims)
    per_label_actor = named.groupBy(*labels, ACTOR).agg(F.max("last_at").alias("last_at"))
    per_label = per_label_actor.groupBy(*labels).agg(
        *[F.max("last_at").alias("newest")],
        *[F.count_if(F.col(ACTOR).isNotNull() & (F.col("last_at") >= cutoffs[p])).alias(f"u_{p}")
          for p in periods])
    rows = per_label.select(*labels, "newest", *[F.col(f"u_{p}") for p in periods],
                            *[(F.col("newest") >= cutoffs[p]).alias(f"in_{p}") for p in periods])
    out = periods_to_rows(rows, labels, periods, {"value": "u_{p}", "_in": "in_{p}"})
    return out.where("_in").select("period", *labels, "value")


def hits_so_far(events: DataFrame, cutoffs: dict[str, Column],
                dims: dict[str, tuple[str, DataFrame]]) -> DataFrame:
    """Distinct event ids at or after each period's cutoff, per label tuple."""
    periods = list(cutoffs)
    id_cols = [id_col for id_col, _ in dims.values()]
    labels = list(dims)
    recent = (events.where(F.col("created_at") >= earliest_cutoff(cutoffs))
              .select("id", "created_at", *id_cols).dropDuplicates(["id"]))
    per_ids = recent.groupBy(*id_cols).agg(
        *[F.count_if(F.col("created_at") >= cutoffs[p]).alias(f"h_{p}") for p in periods])
    named = attach_names(per_ids, dims)
    per_label = named.groupBy(*labels).agg(*[F.sum(f"h_{p}").alias(f"h_{p}") for p in periods])
    out = periods_to_rows(per_label, labels, periods, {"value": "h_{p}"})
    return out.where(F.col("value") > 0).select("period", *labels, "value")


def _hour_buckets(events: DataFrame, keys: Sequence[str], agg: Column) -> DataFrame:
    return events.groupBy(F.date_trunc("hour", "created_at").alias("hour"), *keys).agg(agg)


def _explode_periods(df: DataFrame, hour_col: str = "hour",
                     periods: Sequence[str] = PERIODS) -> DataFrame:
    """One row per period kind with the bucket that contains the hour (UTC)."""
    entries = [F.struct(F.lit(p).alias("period"),
                        period_start(F.col(hour_col), p).alias("period_start")) for p in periods]
    return df.select("*", F.inline(F.array(*entries))).drop(hour_col)


def users_per_bucket(events: DataFrame, dims: dict[str, tuple[str, DataFrame]] | None = None,
                     periods: Sequence[str] = PERIODS) -> DataFrame:
    """Distinct actors for every calendar bucket of every period kind (UTC).

    Events are first reduced to distinct (hour, content ids, actor); the hour
    determines the day, week and month, so the four period kinds are derived
    from that small intermediate.
    """
    dims = dims or {}
    id_cols = [id_col for id_col, _ in dims.values()]
    labels = list(dims)
    hourly = (events.where(F.col("created_at").isNotNull())
              .select(F.date_trunc("hour", "created_at").alias("hour"), *id_cols, ACTOR).distinct())
    named = attach_names(hourly, dims) if dims else hourly
    # an actor's rows of one label tuple meet in one task, so that all four period kinds are
    # told apart there, with no shuffle of the repeated rows
    expanded = _explode_periods(named.repartition(*dims, ACTOR), periods=periods)
    distinct_pairs = expanded.select("period", "period_start", *labels, ACTOR).distinct()
    return (distinct_pairs.groupBy("period", "period_start", *labels)
            .agg(F.count(ACTOR).alias("value")))


def approx_users_per_bucket(events: DataFrame, periods: Sequence[str] = PERIODS,
                            lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct actors per calendar bucket with mergeable HLL sketches.

    One sketch per hour is built with a partial aggregate (no shuffle of
    actors), and coarser buckets union the hourly sketches.  With
    ``lg_config_k=14`` the relative standard error is about 0.8%.
    """
    hourly = (events.where(F.col("created_at").isNotNull())
              .groupBy(F.date_trunc("hour", "created_at").alias("hour"))
              .agg(F.hll_sketch_agg(F.col(ACTOR), lg_config_k).alias("sketch")))
    expanded = _explode_periods(hourly, periods=periods)
    merged = expanded.groupBy("period", "period_start").agg(
        F.hll_union_agg("sketch").alias("sketch"))
    return merged.select("period", "period_start",
                         F.hll_sketch_estimate("sketch").cast("double").alias("value"))


def approx_users_so_far(events: DataFrame, cutoffs: dict[str, Column],
                        dims: dict[str, tuple[str, DataFrame]] | None = None,
                        lg_config_k: int = 14) -> DataFrame:
    """Estimated ``users_so_far``: the same rows, HLL estimates as values.

    Sketches are built per content-id combination, then unioned per label
    tuple after the names are attached, so actors are never shuffled.
    """
    periods = list(cutoffs)
    recent = events.where(F.col("created_at") >= earliest_cutoff(cutoffs))
    sketches = [F.hll_sketch_agg(F.when(F.col("created_at") >= cutoffs[p], F.col(ACTOR)),
                                 lg_config_k).alias(f"s_{p}") for p in periods]
    if not dims:
        merged = recent.agg(*sketches)
        est = merged.select(*[F.coalesce(F.hll_sketch_estimate(f"s_{p}"), F.lit(0))
                              .cast("double").alias(f"u_{p}") for p in periods])
        return periods_to_rows(est, [], periods, {"value": "u_{p}"})
    id_cols = [id_col for id_col, _ in dims.values()]
    labels = list(dims)
    per_ids = recent.groupBy(*id_cols).agg(F.max("created_at").alias("newest"), *sketches)
    named = attach_names(per_ids, dims)
    per_label = named.groupBy(*labels).agg(
        F.max("newest").alias("newest"),
        *[F.hll_union_agg(f"s_{p}").alias(f"s_{p}") for p in periods])
    est = per_label.select(
        *labels,
        *[F.hll_sketch_estimate(f"s_{p}").cast("double").alias(f"u_{p}") for p in periods],
        *[(F.col("newest") >= cutoffs[p]).alias(f"in_{p}") for p in periods])
    out = periods_to_rows(est, labels, periods, {"value": "u_{p}", "_in": "in_{p}"})
    return out.where("_in").select("period", *labels, "value")


def users_at_hour_ends(events: DataFrame, first_hour: Column, last_hour: Column,
                       periods: Sequence[str] = PERIODS) -> DataFrame:
    """The server users gauge as read at the end of every hour in a range.

    For each hour start ``H`` in ``[first_hour, last_hour]`` and each period,
    the distinct actors with an event from the start of the period containing
    ``H`` up to ``H + 1h - 1us``.  An actor's first event in a bucket is
    counted once; a running sum over the hours of each bucket gives the gauge
    at every hour without re-scanning the log per hour.
    """
    spark = events.sparkSession
    grid_start = F.least(*[period_start(first_hour, p) for p in periods])
    bounds = spark.range(1).select(grid_start.alias("g0"), last_hour.alias("g1"))
    # one row per hour of the grid; its length is the requested range plus
    # at most one month of lead-in, independent of the data size
    hours = bounds.select(F.explode(F.sequence("g0", "g1", F.expr("INTERVAL 1 HOUR"))).alias("hour"))
    grid = _explode_periods(hours.withColumn("hour_start", F.col("hour")), periods=periods)

    window_events = events.where(
        (F.col("created_at") >= grid_start) &
        (F.col("created_at") < last_hour + F.expr("INTERVAL 1 HOUR")) &
        F.col(ACTOR).isNotNull())
    first_hours = (window_events.select(F.date_trunc("hour", "created_at").alias("hour"), ACTOR)
                   .distinct())
    per_bucket = _explode_periods(first_hours.withColumn("h", F.col("hour")), periods=periods)
    firsts = per_bucket.groupBy("period", "period_start", ACTOR).agg(F.min("h").alias("hour_start"))
    new_users = firsts.groupBy("period", "period_start", "hour_start").agg(F.count("*").alias("n"))

    from pyspark.sql import Window
    running = Window.partitionBy("period", "period_start").orderBy("hour_start").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    gauge = (grid.join(new_users, ["period", "period_start", "hour_start"], "left")
             .withColumn("value", F.sum(F.coalesce(F.col("n"), F.lit(0))).over(running)))
    return (gauge.where(F.col("hour_start") >= first_hour)
            .select("hour_start", "period", F.col("value").cast("long").alias("value")))
