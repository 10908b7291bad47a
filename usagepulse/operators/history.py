"""Every metric as it read at the end of each day, from one pass over the logs.

A poll at the end of day ``d`` knows the rows created by then and the requests
completed by then.  Instead of polling once per day, every row adds *changes*:
by how much a value differs from the day before, on the days when the row
makes a difference.  ``values_by_day`` adds the changes up per series and
repeats a value until the next change.  Days are numbers (days since 1970).

- Counters change once per row.
- A users gauge restarts with its calendar period.  An actor counts from the
  day of their first event in the period.
- A view load counts once for every known user of its session.  The second
  user and each later one add the session's earlier loads again on the day
  they first appear.
- A session is observed while it is idle.  A new completion takes back what it
  showed before, and shows its new duration once the log's clock is far
  enough past it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.functions.periods import PERIODS
from usagepulse.operators import requests as R
from usagepulse.operators.audience import ACTOR
from usagepulse.operators.histogram import (RESPONSE_TIME_BOUNDS, SESSION_DURATION_BOUNDS,
                                            bucket_columns, histogram_wide)
from usagepulse.operators.labels import EVENT_CONTENT_IDS, LABELS, attach_names
from usagepulse.operators.sessions import SESSION, with_session

DAY = "day"
DAY_US = 86_400_000_000
# A series of a day has up to 16 samples; a task sorts those of its series in memory.
SERIES_PER_TASK = 25_000


def day_of(ts: Column) -> Column:
    return F.floor(F.unix_micros(ts) / DAY_US).cast("int")


def day_end(day: Column) -> Column:
    """The last microsecond of a day."""
    return F.timestamp_micros((day.cast("long") + 1) * DAY_US - 1)


def values_by_day(changes: DataFrame, keys: Sequence[str], values: Sequence[str], first: int,
                  until: Column) -> DataFrame:
    """Per key, the sums of all changes so far, for each day from ``first`` to ``until``.

    A key has rows from the day of its first change on.
    """
    daily = changes.groupBy(*keys, DAY).agg(*[F.sum(c).alias(c) for c in values])
    order = Window.partitionBy(*keys).orderBy(DAY)
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    steps = daily.select(*keys, *[F.sum(c).over(so_far).alias(c) for c in values],
                         F.greatest(F.col(DAY), F.lit(first)).alias("_from"),
                         F.least(F.lead(DAY).over(order) - 1, until).alias("_to"))
    return steps.where(F.col("_from") <= F.col("_to")).select(
        *keys, F.explode(F.sequence("_from", "_to")).alias(DAY), *values)


def dealt_by_day(rows: DataFrame, labels: Sequence[str], days: int, series: int) -> DataFrame:
    """Rows of one day together, in parts of about ``SERIES_PER_TASK`` series.

    ``series`` is about how many a day has.
    """
    parts = series // SERIES_PER_TASK + 1
    return rows.repartition(days * series // SERIES_PER_TASK + 1, DAY,
                            F.pmod(F.xxhash64(*labels), F.lit(parts)))


def _always(changes: DataFrame, first: int, keys: dict[str, Sequence] | None = None) -> DataFrame:
    """Add a change of 0 on day ``first``, so that a series exists from then on."""
    names = [c for c in changes.columns if c != DAY and c not in (keys or {})]
    zero = changes.sparkSession.range(1).select(
        *[F.explode(F.array(*map(F.lit, v))).alias(k) for k, v in (keys or {}).items()],
        F.lit(first).alias(DAY), *[F.lit(0).cast("long").alias(c) for c in names])
    return changes.unionByName(zero)


def hits_by_day(events: DataFrame, dims: dict[str, tuple[str, DataFrame]], first: int, last: int
                ) -> tuple[DataFrame, DataFrame]:
    """The hit counters (server-wide, per label triple) at the end of each day."""
    distinct = events.select(day_of(F.col("created_at")).alias(DAY), "id",
                             *EVENT_CONTENT_IDS.values()).dropDuplicates(["id"])
    per_ids = distinct.groupBy(DAY, *EVENT_CONTENT_IDS.values()).agg(F.count("*").alias("value"))
    named = attach_names(per_ids, dims)
    server = _always(named.select(DAY, "value"), first)
    return (values_by_day(server, [], ["value"], first, F.lit(last)),
            values_by_day(named, LABELS, ["value"], first, F.lit(last)))


def session_requests_by_day(requests: DataFrame, first: int, last: int) -> DataFrame:
    """Requests that carry a session id, at the end of each day."""
    distinct = with_session(requests).select("id", "created_at").dropDuplicates(["id"])
    counts = distinct.groupBy(day_of(F.col("created_at")).alias(DAY)).agg(
        F.count("*").alias("value"))
    return values_by_day(_always(counts, first), [], ["value"], first, F.lit(last))


def users_by_day(events: DataFrame, dims: dict[str, tuple[str, DataFrame]], first: int, last: int
                 ) -> DataFrame:
    """Distinct actors so far this month, week, day and hour, at the end of each day.

    Without ``dims`` the gauges are server-wide and read 0 when nobody was active.
    """
    created = F.unix_micros("created_at")
    last_hour = (F.pmod(created, F.lit(DAY_US)) >= DAY_US - DAY_US // 24).alias("_last_hour")
    labels = list(dims)
    daily = events.select(day_of(F.col("created_at")).alias(DAY), last_hour,
                          *[id_col for id_col, _ in dims.values()], ACTOR).distinct()
    named = attach_names(daily, dims) if dims else daily.where(F.col(ACTOR).isNotNull())
    # an actor's days are brought together once, before they are repeated per period
    named = named.repartition(*labels, ACTOR)
    date = F.date_from_unix_date(DAY)
    # first and last day on which an event counts towards the period's gauge
    spans = {"month": (F.trunc(date, "month"), F.last_day(date)),
             "week": (F.trunc(date, "week"), F.date_add(F.trunc(date, "week"), 6)),
             "day": (date, date), "hour": (date, date)}
    periods = F.filter(F.array(*[
        F.struct(F.lit(p).alias("period"), F.unix_date(spans[p][0]).alias("_start"),
                 F.unix_date(spans[p][1]).alias("_end")) for p in PERIODS]),
        lambda p: (p["period"] != "hour") | F.col("_last_hour"))
    actors = (named.select(DAY, *labels, ACTOR, F.inline(periods))
              .groupBy("period", "_start", "_end", *labels, ACTOR).agg(F.min(DAY).alias(DAY)))
    new = actors.groupBy("period", "_start", "_end", *labels, DAY).agg(F.count(ACTOR).alias("value"))
    gauge = values_by_day(new, ["period", "_start", "_end", *labels], ["value"], first,
                          F.least(F.col("_end"), F.lit(last))).select(DAY, "period", *labels, "value")
    if dims:
        return gauge
    days = events.sparkSession.range(first, last + 1).select(
        F.col("id").cast("int").alias(DAY), F.explode(F.array(*map(F.lit, PERIODS))).alias("period"))
    return days.join(gauge, [DAY, "period"], "left").withColumn(
        "value", F.coalesce("value", F.lit(0)))


def _known(created: Column, completed: Column) -> Column:
    """The day from whose end on a request's completion is known."""
    return day_of(F.greatest(created, completed))


def response_time_by_day(requests: DataFrame, users: DataFrame, catalog: DataFrame, first: int,
                         last: int) -> DataFrame:
    """Wide latency histograms per label triple at the end of each day."""
    columns = [*bucket_columns(RESPONSE_TIME_BOUNDS), "obs_count", "obs_sum_us"]
    loads = R.view_loads(requests).withColumn(
        DAY, _known(F.col("created_at"), F.col("completed_at")))
    micros = F.unix_micros("completed_at") - F.unix_micros("created_at")
    once = histogram_wide(loads, ["currentsheet", DAY], micros, RESPONSE_TIME_BOUNDS)

    seen = (with_session(requests).where(F.col("user_id").isNotNull())
            .groupBy(SESSION, "user_id").agg(F.min(day_of(F.col("created_at"))).alias("_seen"))
            .join(users.select(F.col("id").alias("user_id")), "user_id"))
    by_day = seen.groupBy(SESSION, "_seen").agg(F.count("*").alias("_more"))
    # a session's first known user adds nothing: a load without one counts once too
    earliest = F.min("_seen").over(Window.partitionBy(SESSION))
    more = by_day.withColumn("_more", F.when(F.col("_seen") == earliest, F.col("_more") - 1)
                             .otherwise(F.col("_more"))).where("_more > 0")
    again = loads.where(F.col(SESSION).isNotNull()).join(more, SESSION).withColumn(
        DAY, F.greatest(DAY, "_seen"))
    again = histogram_wide(again, ["currentsheet", DAY], micros, RESPONSE_TIME_BOUNDS,
                           F.col("_more"))
    changes = R.label_sheets(once.unionByName(again), catalog, [DAY])
    return values_by_day(changes, LABELS, columns, first, F.lit(last))


def session_durations_by_day(requests: DataFrame, first: int, last: int, idle_seconds: int = 3600
                             ) -> DataFrame:
    """The wide duration histogram of the sessions idle at the end of each day."""
    columns = [*bucket_columns(SESSION_DURATION_BOUNDS), "obs_count", "obs_sum_us"]
    completed = F.unix_micros("completed_at")
    daily = requests.where(F.col("completed_at").isNotNull()).groupBy(
        _known(F.col("created_at"), F.col("completed_at")).alias("day")).agg(
        F.max(completed).alias("newest"))
    # the log's clock at the end of each day, at most one row per calendar day
    clock, steps = None, []
    for row in daily.orderBy("day").collect():
        if clock is None or row.newest > clock:
            clock = row.newest
            steps.append((row.day, clock))

    starts = with_session(requests).groupBy(SESSION).agg(
        F.min(F.unix_micros("created_at")).alias("_start"))
    ends = (with_session(requests).where(F.col("completed_at").isNotNull())
            .groupBy(SESSION, _known(F.col("created_at"), F.col("completed_at")).alias("_known"))
            .agg(F.max(completed).alias("_end")))
    order = Window.partitionBy(SESSION).orderBy("_known")
    newest = F.max("_end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    grown = ends.withColumn("_before", newest).where(
        F.col("_before").isNull() | (F.col("_end") > F.col("_before")))
    spans = grown.withColumn("_next", F.lead("_known").over(order)).join(starts, SESSION)
    idle = first_day_at(F.col("_end") + idle_seconds * 1_000_000, steps)
    shown = spans.withColumn("_shown", F.greatest(idle, F.col("_known"))).where(
        idle.isNotNull() & (F.col("_next").isNull() | (F.col("_shown") < F.col("_next"))))
    changes = shown.select(
        (F.col("_end") - F.col("_start")).alias("micros"), F.inline(F.array(
            F.struct(F.col("_shown").alias(DAY), F.lit(1).alias("sign")),
            F.struct(F.col("_next").alias(DAY), F.lit(-1).alias("sign"))))).where(
        F.col(DAY).isNotNull())
    wide = histogram_wide(changes, [DAY], F.col("micros"), SESSION_DURATION_BOUNDS, F.col("sign"))
    return values_by_day(_always(wide, first), [], columns, first, F.lit(last))


def first_day_at(moment: Column, steps: Sequence[tuple[int, int]]) -> Column:
    """The first day whose clock is at or past ``moment``; NULL if none is.

    ``steps`` are the days on which the clock advanced, with its value.  They are
    searched by halving, so a row costs some ten comparisons.
    """
    if not steps:
        return F.lit(None).cast("int")
    days, clocks = (F.array(*[F.lit(step[k]) for step in steps]) for k in (0, 1))
    halvings = F.sequence(F.lit(0), F.lit(len(steps).bit_length()))
    start = F.struct(F.lit(0).alias("low"), F.lit(len(steps)).alias("high"))

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2).cast("int")
        reached = F.get(clocks, middle) >= moment
        done = span["low"] >= span["high"]
        return F.struct(F.when(done | reached, span["low"]).otherwise(middle + 1).alias("low"),
                        F.when(~done & reached, middle).otherwise(span["high"]).alias("high"))

    return F.get(days, F.aggregate(halvings, start, halve, lambda span: span["low"]))
