"""Daily hits against what is usual on the same weekday.

Each day's count is handed on to the four days, one to four weeks later, that are
compared with it.  The four earlier counts of a day then meet in one aggregation,
without a window over a series' history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEEKS = 4


def against_usual(daily: DataFrame, labels: Sequence[str], first: Column, last: Column
                  ) -> DataFrame:
    """Hits, usual hits and their difference from day ``first`` to day ``last``.

    ``daily`` has ``day``, the labels and ``value``; a missing row means no hits.
    Usual is the median of the same weekday's hits in the four weeks before.
    """
    weeks = F.explode(F.sequence(F.lit(0), F.lit(WEEKS))).alias("weeks")
    spread = daily.select("day", *labels, "value", weeks).withColumn(
        "day", F.date_add("day", F.col("weeks") * 7)).where(F.col("day").between(first, last))
    today, before = F.col("weeks") == 0, F.when(F.col("weeks") > 0, F.col("value"))
    found = spread.groupBy("day", *labels).agg(
        F.coalesce(F.sum(F.when(today, F.col("value"))), F.lit(0)).alias("hits"),
        F.sum(before).alias("total"), F.max(before).alias("most"), F.min(before).alias("least"),
        F.count(before).alias("weeks"))
    # the middle two of four counts: all but the greatest and the least, which is 0 if one is missing
    least = F.when(F.col("weeks") == WEEKS, F.col("least")).otherwise(0)
    usual = F.coalesce((F.col("total") - F.col("most") - least) / 2, F.lit(0.0))
    return found.select("day", *labels, "hits", usual.alias("usual_hits")).where(
        (F.col("hits") > 0) | (F.col("usual_hits") > 0)).withColumn(
        "difference", F.col("hits") - F.col("usual_hits"))
