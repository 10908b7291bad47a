"""How many visits are open at the same moment, per hour.

The starts and ends of all visits are swept in time order.  Between two
moments the number of open visits changes by the starts at the later one and
the ends at the earlier one, since a visit is still open at its last moment.
A running sum over a whole log would be one task's work, so the sweep runs in
chunks of ``chunk_seconds``; each chunk gives its net change and its greatest
level above its beginning, chunks are added up within their hour, and hours
over the log.  The last step handles one small row per hour, however many
visits there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

HOUR_US = 3_600_000_000


def open_by_hour(visits: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """``hour_start, visit_count, peak_visits`` of every hour in which a visit is open.

    ``visits`` has ``start_us`` and ``end_us``, both moments included.  A visit
    without an end, or with one before its start, is open only at its start.
    ``chunk_seconds`` divides an hour.
    """
    start, end = F.col("start_us"), F.greatest("start_us", "end_us")
    moments = visits.select(F.inline(F.array(
        F.struct(start.alias("at"), F.lit(1).alias("starts"), F.lit(0).alias("ends")),
        F.struct(end.alias("at"), F.lit(0).alias("starts"), F.lit(1).alias("ends")))))
    changes = (moments.groupBy("at").agg(F.sum("starts").alias("starts"), F.sum("ends").alias("ends"))
               .withColumn("hour", F.floor(F.col("at") / HOUR_US))
               .withColumn("chunk", F.floor(F.col("at") / (chunk_seconds * 1_000_000))))

    def before(order) -> Window:
        return order.rowsBetween(Window.unboundedPreceding, -1)

    # visits open at each moment, above those open when the chunk began
    in_chunk = Window.partitionBy("hour", "chunk").orderBy("at")
    level = (F.coalesce(F.sum(F.col("starts") - F.col("ends")).over(before(in_chunk)), F.lit(0))
             + F.col("starts"))
    chunks = changes.withColumn("level", level).groupBy("hour", "chunk").agg(
        F.max("level").alias("peak"), F.sum("starts").alias("starts"),
        F.sum(F.col("starts") - F.col("ends")).alias("net"))
    in_hour = Window.partitionBy("hour").orderBy("chunk")
    hours = (chunks.withColumn("peak", F.col("peak") + F.coalesce(
                F.sum("net").over(before(in_hour)), F.lit(0)))
             .groupBy("hour").agg(F.max("peak").alias("peak"), F.sum("starts").alias("starts"),
                                  F.sum("net").alias("net")))

    # one row per hour with a start or an end: this order needs no parts
    by_hour = Window.partitionBy(F.lit(0)).orderBy("hour")
    carried = hours.select(
        "hour", "starts", "peak", "net", F.lead("hour").over(by_hour).alias("next"),
        F.coalesce(F.sum("net").over(before(by_hour)), F.lit(0)).alias("open"))
    # hours without a start or an end, between two others, keep the visits open then
    left = F.col("open") + F.col("net")
    rows = F.array(F.struct("hour", (F.col("open") + F.col("starts")).alias("visits"),
                            F.greatest(F.col("open"), F.col("open") + F.col("peak")).alias("peak")))
    quiet = F.when((left > 0) & (F.col("next") > F.col("hour") + 1), F.transform(
        F.sequence(F.col("hour") + 1, F.col("next") - 1),
        lambda hour: F.struct(hour.alias("hour"), left.alias("visits"), left.alias("peak"))))
    return carried.select(F.inline(F.concat(rows, F.coalesce(quiet, F.slice(rows, 1, 0))))).select(
        F.timestamp_micros(F.col("hour") * HOUR_US).alias("hour_start"),
        F.col("visits").cast("long").alias("visit_count"),
        F.col("peak").cast("long").alias("peak_visits"))
