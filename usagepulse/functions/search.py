"""Place a value among sorted points without a join.

The points are a short list held by the caller (poll times, bucket bounds).
The expression is a balanced tree of comparisons, so each row costs
``log2(n)`` comparisons inside generated code.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def index_of_first_at_or_after(value: Column, points: Sequence[Column]) -> Column:
    """0-based index of the first point ``>= value``; ``len(points)`` when none.

    ``points`` must be sorted ascending.  A NULL value gives NULL.
    """
    def build(lo: int, hi: int) -> Column:
        # answer lies in [lo, hi]; hi == len(points) means "none".
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(value <= points[mid], build(lo, mid)).otherwise(build(mid + 1, hi))

    return F.when(value.isNull(), F.lit(None).cast("int")).otherwise(build(0, len(points)))
