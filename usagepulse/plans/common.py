"""Helpers shared by the jobs: opening relations and resolving parameters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.functions.periods import default_as_of, timestamp_literal, to_micros
from usagepulse.sources.repository import read_relation


def events(spark: SparkSession, root: str) -> DataFrame:
    return read_relation(spark, root, "historical_events")


def requests(spark: SparkSession, root: str) -> DataFrame:
    return read_relation(spark, root, "http_requests")


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_relation(spark, root, name)


def resolve_as_of(spark: SparkSession, root: str, as_of) -> int:
    """``as_of`` as epoch microseconds; the newest event time when not given."""
    if as_of is None:
        return default_as_of(events(spark, root))
    if isinstance(as_of, int):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.datetime.fromisoformat(as_of.replace("Z", "+00:00"))
    return to_micros(as_of)


def micros_literal(value: int) -> Column:
    return timestamp_literal(int(value))


def as_micros(value) -> int:
    if isinstance(value, int):
        return value
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    return to_micros(value)


def time_range(df: DataFrame, column: str) -> tuple[int | None, int | None]:
    """Oldest and newest value of a time column, as epoch microseconds."""
    row = df.agg(F.min(F.unix_micros(F.col(column))).alias("lo"),
                 F.max(F.unix_micros(F.col(column))).alias("hi")).first()
    return row["lo"], row["hi"]


def histogram_sql(obs_sql: str, bounds, keys: str = "") -> str:
    """Reference SQL of cumulative histograms over ``obs(d_us[, keys])``.

    Without keys the result has one row per bound even when ``obs`` is
    empty; with keys only groups that have observations appear.
    """
    les = [f"{float(b)}::DOUBLE" for b in bounds] + ["'inf'::DOUBLE"]
    group = f"{keys}, " if keys else ""
    if keys:
        return f"""
WITH obs AS ({obs_sql}),
     b AS (SELECT unnest([{', '.join(les)}]) AS le)
SELECT {group}b.le, count(*) FILTER (WHERE obs.d_us / 1e6 <= b.le) AS bucket_count,
       count(*) AS obs_count, sum(obs.d_us) / 1e6 AS obs_sum
FROM obs, b
GROUP BY {group}b.le
"""
    return f"""
WITH obs AS ({obs_sql}),
     b AS (SELECT unnest([{', '.join(les)}]) AS le)
SELECT b.le, count(obs.d_us) FILTER (WHERE obs.d_us / 1e6 <= b.le) AS bucket_count,
       count(obs.d_us) AS obs_count, coalesce(sum(obs.d_us), 0) / 1e6 AS obs_sum
FROM b LEFT JOIN obs ON TRUE
GROUP BY b.le
"""
