"""Usage of each view per UTC day: hits, users and load times.

Events and view loads are first reduced to the few columns the table needs
(``event_facts``, ``load_facts``).  Those facts can be kept, so that a day is
worked out again from its own rows when late ones arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds
from usagepulse.operators import requests as R
from usagepulse.operators.audience import ACTOR
from usagepulse.operators.histogram import histogram_wide
from usagepulse.operators.labels import EVENT_CONTENT_IDS, LABELS, attach_names

DAY = "day"


def event_facts(events: DataFrame) -> DataFrame:
    return events.select(F.to_date("created_at").alias(DAY), "id", ACTOR,
                         *EVENT_CONTENT_IDS.values())


def load_facts(requests: DataFrame) -> DataFrame:
    """Completed view loads with their duration."""
    return R.view_loads(requests).select(
        F.to_date("created_at").alias(DAY), "id", "currentsheet",
        micros_between(F.col("created_at"), F.col("completed_at")).alias("micros"))


def view_usage(events: DataFrame, loads: DataFrame, dims: dict[str, tuple[str, DataFrame]],
               catalog: DataFrame) -> DataFrame:
    """``day, project, workbook, view, hits, users, loads, load_seconds`` from the facts.

    Repeated facts (equal ids) count once.  Events are reduced to one row per
    day, content ids and actor before they are named, loads to one row per day
    and sheet, so hot views and users are combined before they are shuffled.
    """
    per_actor = (events.dropDuplicates([DAY, "id"])
                 .groupBy(DAY, *EVENT_CONTENT_IDS.values(), ACTOR).agg(F.count("*").alias("hits")))
    hits = (attach_names(per_actor, dims).groupBy(DAY, *LABELS, ACTOR)
            .agg(F.sum("hits").alias("hits")).groupBy(DAY, *LABELS)
            .agg(F.sum("hits").alias("hits"), F.count(ACTOR).alias("users")))
    per_sheet = histogram_wide(loads.dropDuplicates([DAY, "id"]), [DAY, "currentsheet"],
                               F.col("micros"), ())
    named = R.label_sheets(per_sheet, catalog, [DAY], ())
    none = F.lit(0).cast("long")
    both = hits.select(DAY, *LABELS, "hits", "users", none.alias("loads"), none.alias("micros")
                       ).unionByName(named.select(
                           DAY, *LABELS, none.alias("hits"), none.alias("users"),
                           F.col("obs_count").alias("loads"), F.col("obs_sum_us").alias("micros")))
    sums = {c: F.sum(c).alias(c) for c in ("hits", "users", "loads")}
    return both.groupBy(DAY, *LABELS).agg(*sums.values(),
                                          to_seconds(F.sum("micros")).alias("load_seconds"))
