"""View load times against the number of requests a worker handles at that moment.

Starts and ends of all requests are swept in time order per worker.  One worker may
have a third of the log, so the running count is taken in chunks of time, and a
second, small sum over the chunks gives the number in flight when each begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.functions.durations import micros_between, to_seconds
from usagepulse.operators.quantiles import group_quantiles
from usagepulse.operators.requests import view_load_filter


def loads_in_flight(requests: DataFrame, chunk_seconds: int = 60) -> DataFrame:
    """``worker, in_flight, load_us`` of every completed view load.

    A request is in flight from its start until just before its end.  ``in_flight``
    counts the others on the same worker when the load starts, those that start at
    the same moment included.
    """
    done = (requests.where(F.col("worker").isNotNull() & F.col("completed_at").isNotNull())
            .select("id", "worker", "action", "created_at", "completed_at").dropDuplicates(["id"]))
    took = micros_between(F.col("created_at"), F.col("completed_at"))
    own = (took > 0).cast("int")
    start = F.struct(F.unix_micros("created_at").alias("at"), own.alias("change"),
                     F.when(view_load_filter(), took).alias("load_us"))
    end = F.struct(F.unix_micros("completed_at").alias("at"), (-own).alias("change"),
                   F.lit(None).cast("long").alias("load_us"))
    moments = (done.select("worker", F.inline(F.array(start, end)))
               .where((F.col("change") != 0) | F.col("load_us").isNotNull())
               .withColumn("chunk", F.floor(F.col("at") / (chunk_seconds * 1_000_000))))

    by_chunk = Window.partitionBy("worker").orderBy("chunk")
    begun = (moments.groupBy("worker", "chunk").agg(F.sum("change").alias("net"))
             .select("worker", "chunk", (F.sum("net").over(by_chunk) - F.col("net")).alias("open")))
    # rows of one moment share its level: this window's frame ends with the last of them
    in_chunk = Window.partitionBy("worker", "chunk").orderBy("at")
    loads = moments.withColumn("level", F.sum("change").over(in_chunk)).where("load_us IS NOT NULL")
    return loads.join(begun, ["worker", "chunk"]).select(
        "worker", (F.col("open") + F.col("level") - F.col("change")).alias("in_flight"), "load_us")


def load_times_in_flight(requests: DataFrame) -> DataFrame:
    """Number, median and 95th percentile of load times per worker and requests in flight."""
    times = group_quantiles(loads_in_flight(requests), ["worker", "in_flight"], "load_us", (50, 95))
    return times.select("worker", "in_flight", F.col("count").alias("load_count"),
                        to_seconds(F.col("p50")).alias("median_seconds"),
                        to_seconds(F.col("p95")).alias("p95_seconds"))
