"""How many users of each week's newcomers come back in later weeks.

The log is reduced to one row per user and week, so a user with very many events
is combined before the shuffle.  What follows handles counts per pair of weeks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.operators.audience import ACTOR


def weekly_retention(events: DataFrame) -> DataFrame:
    """One row per week of first activity and week since then, also when nobody was active.

    Weeks start on Monday, 00:00 UTC, and go on to the newest event of any kind.
    Events without a user only move that end.
    """
    week = F.date_trunc("week", "created_at").cast("date")
    active = events.select(ACTOR, week.alias("week")).distinct()
    cohorts = active.withColumn("cohort", F.when(F.col(ACTOR).isNotNull(), F.min("week").over(
        Window.partitionBy(ACTOR))))
    counts = cohorts.groupBy("cohort", "week").agg(F.count(ACTOR).alias("users"))
    # one row per pair of weeks, whatever the size of the log
    newest = F.max("week").over(Window.partitionBy(F.lit(0)))
    per_cohort = (counts.withColumn("newest", newest).where(F.col("cohort").isNotNull())
                  .groupBy("cohort", "newest").agg(F.map_from_entries(F.collect_list(F.struct(
                      F.datediff("week", "cohort").alias("days"), "users"))).alias("users")))
    weeks = F.sequence(F.lit(0), F.floor(F.datediff("newest", "cohort") / 7).cast("int"))
    size = F.element_at("users", F.lit(0))
    found = F.coalesce(F.try_element_at("users", F.col("week_number") * 7), F.lit(0))
    return per_cohort.withColumn("week_number", F.explode(weeks)).select(
        F.col("cohort").alias("cohort_week"), "week_number", size.alias("cohort_users"),
        found.cast("long").alias("active_users"), (found / size).alias("retained_share"))
