"""Timestamp differences as fractional seconds.

Differences are taken in whole microseconds (exact) and divided once, so
sums stay exact until the final division.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(start: Column, end: Column) -> Column:
    """``end - start`` in microseconds; NULL when either side is NULL."""
    return F.unix_micros(end) - F.unix_micros(start)


def to_seconds(micros: Column) -> Column:
    return micros.cast("double") / F.lit(1_000_000.0)


def seconds_between(start: Column, end: Column) -> Column:
    """``end - start`` in seconds, exact to the microsecond, negatives kept."""
    return to_seconds(micros_between(start, end))
