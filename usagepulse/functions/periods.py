"""Calendar periods: month, week (from Monday), day and hour.

A gauge "so far this period" counts events at or after the start of the
calendar period that contains the evaluation time ``as_of``, with no upper
bound.  Cutoffs are computed from a literal ``as_of``, so Catalyst folds them
to constants and the comparison reaches the Parquet scan as a pushed filter.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The four calendar periods of the audience gauges, coarsest first.
PERIODS = ("month", "week", "day", "hour")
HOUR_US = 3_600_000_000


def check_period(unit: str) -> str:
    # date_trunc gives NULL for an unknown unit instead of failing.
    if unit not in PERIODS:
        raise ValueError(f"unknown period {unit!r}; expected one of {PERIODS}")
    return unit


def timestamp_literal(value) -> Column:
    """A timestamp literal from a datetime, an ISO string or epoch microseconds.

    Naive datetimes and strings without an offset are read as UTC.
    """
    if isinstance(value, Column):
        return value
    if isinstance(value, int):
        return F.timestamp_micros(F.lit(value))
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is None:
            value = value.replace(tzinfo=dt.timezone.utc)
        return F.timestamp_micros(F.lit(to_micros(value)))
    raise TypeError(f"cannot use {value!r} as a timestamp")


def to_micros(value: dt.datetime) -> int:
    """Epoch microseconds of an aware (or UTC-naive) datetime, exactly."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return calendar.timegm(value.utctimetuple()) * 1_000_000 + value.microsecond


def period_start(ts: Column, unit: str, zone: str = "UTC") -> Column:
    """Start of the calendar ``unit`` containing ``ts``, as seen in ``zone``."""
    check_period(unit)
    # plain arithmetic on the local clock: date_trunc would use the session's zone
    local = F.unix_micros(ts if zone == "UTC" else F.from_utc_timestamp(ts, zone))
    if unit == "hour":
        # counted back from ts, so the hour that is repeated when clocks go back stays itself
        return F.timestamp_micros(F.unix_micros(ts) - F.pmod(local, F.lit(HOUR_US)))
    epoch = F.lit("1970-01-01").cast("date")
    day = F.date_add(epoch, F.floor(local / F.lit(24 * HOUR_US)).cast("int"))
    first = day if unit == "day" else F.trunc(day, unit)
    start = F.timestamp_micros(F.datediff(first, epoch).cast("long") * F.lit(24 * HOUR_US))
    return start if zone == "UTC" else F.to_utc_timestamp(start, zone)


def period_cutoffs(as_of, zone: str = "UTC") -> dict[str, Column]:
    """Start of the current month, week, day and hour at ``as_of``."""
    at = timestamp_literal(as_of)
    return {unit: period_start(at, unit, zone) for unit in PERIODS}


def earliest_cutoff(cutoffs: dict[str, Column]) -> Column:
    # The week can begin before the month, so the earliest cutoff is the
    # least of the two, not always the month's.
    return F.least(*cutoffs.values())


def data_clock(df: DataFrame, column: str = "created_at") -> int | None:
    """Newest value of ``column`` as epoch microseconds (one small aggregate)."""
    row = df.agg(F.max(F.unix_micros(F.col(column))).alias("m")).first()
    return None if row is None else row["m"]


def default_as_of(events: DataFrame) -> int:
    """The evaluation time used when none is given: the log's newest event.

    A live exporter would use the wall clock; an extract is judged against its
    own newest row so that reruns give the same answer.
    """
    clock = data_clock(events)
    if clock is None:
        raise ValueError("no events to take a default as_of from; pass as_of")
    return clock
