"""Exact quantiles of groups of any size.

Sorting a hot group's values would be one task's work.  Instead, equal values are
counted, counts are added up in bins of values that agree in their leading three
digits, and only the bin that holds the wanted rank is looked at value by value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def leading_digits(value: Column) -> Column:
    """A whole number rounded down to three digits; keeps the order of values."""
    digits = F.length(F.abs(value).cast("string"))
    width = F.pow(F.lit(10), F.greatest(digits - 3, F.lit(0))).cast("long")
    return value - F.pmod(value, width)


def group_quantiles(values: DataFrame, keys: Sequence[str], value: str, percents: Sequence[int]
                    ) -> DataFrame:
    """Per group its ``count`` and, as ``p<percent>``, the least value that so many do not exceed.

    ``value`` is a whole number and neither it nor a key is NULL; percents are 1 to 100.
    """
    keys = list(keys)
    counts = (values.groupBy(*keys, value).agg(F.count("*").alias("n"))
              .withColumn("bin", leading_digits(F.col(value))))
    bins = counts.groupBy(*keys, "bin").agg(F.sum("n").alias("in_bin"))
    group = Window.partitionBy(*keys)
    up_to = F.sum("in_bin").over(group.orderBy("bin"))
    total = F.sum("in_bin").over(group)
    ranks = F.array(*[F.struct(F.lit(p).alias("percent"),
                               F.ceil(F.col("count") * p / 100).alias("rank")) for p in percents])
    wanted = (bins.withColumn("count", total).withColumn("before", up_to - F.col("in_bin"))
              .select("*", F.inline(ranks))
              .where((F.col("rank") > F.col("before"))
                     & (F.col("rank") <= F.col("before") + F.col("in_bin"))))
    reached = F.col("before") + F.sum("n").over(
        Window.partitionBy(*keys, "bin", "percent").orderBy(value))
    hits = (counts.join(wanted, [*keys, "bin"]).withColumn("reached", reached)
            .where(F.col("reached") >= F.col("rank")))
    return hits.groupBy(*keys).agg(
        F.first("count").alias("count"),
        *[F.min(F.when(F.col("percent") == p, F.col(value))).alias(f"p{p}") for p in percents])
