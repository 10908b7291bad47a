"""A daily table of view usage, brought up to date batch by batch.

Each batch's facts are stored in partitions of their own (``batch``, ``day``).
Then the days on which the batch has rows are worked out again from all
stored facts of those days, and only these partitions of the usage table are
replaced.  So the cost of a batch depends on the days it touches, not on the
length of the history, and a late row corrects the day it belongs to.

Every step replaces what an earlier attempt left, and a batch enters the log
of merged batches last: a stopped run takes its batch in again, and a batch
already in the log is skipped.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, LongType, StringType, StructField,
                               StructType)

from usagepulse.operators.audience import ACTOR
from usagepulse.operators.daily import DAY, event_facts, load_facts, view_usage
from usagepulse.operators.labels import EVENT_CONTENT_IDS, LABELS
from usagepulse.sources.merge import log_merged, merged_batches


def _schema(**columns) -> StructType:
    return StructType([StructField(name, kind()) for name, kind in columns.items()])


FACTS = {
    "events": _schema(id=LongType, **{ACTOR: LongType},
                      **{c: LongType for c in EVENT_CONTENT_IDS.values()},
                      batch=LongType, day=DateType),
    "loads": _schema(id=LongType, currentsheet=StringType, micros=LongType, batch=LongType,
                     day=DateType)}
USAGE = _schema(**{c: StringType for c in LABELS}, hits=LongType, users=LongType, loads=LongType,
                load_seconds=DoubleType, day=DateType)


def _replace(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write rows, replacing only the partitions they fall into."""
    # one file per partition, or several where a partition is large
    (rows.hint("rebalance", *[F.col(c) for c in partitions]).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(*partitions).parquet(path))


def _facts(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.schema(FACTS[name]).parquet(f"{path}/{name}")


def read_usage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(USAGE).parquet(f"{path}/usage").select(
        DAY, *LABELS, "hits", "users", "loads", "load_seconds")


def _touched_days(spark: SparkSession, path: str, number: int) -> list[dt.date]:
    """Days on which a stored batch has facts: at most one per calendar day."""
    days = [_facts(spark, path, name).where(F.col("batch") == number).select(DAY)
            for name in FACTS]
    return [row[0] for row in days[0].union(days[1]).distinct().collect()]


def take_in(spark: SparkSession, number: int, events: DataFrame, requests: DataFrame,
            dims: dict[str, tuple[str, DataFrame]], catalog: DataFrame, path: str
            ) -> list[dt.date]:
    """Store one batch and refresh the days it touches; returns those days."""
    for name, rows in (("events", event_facts(events)), ("loads", load_facts(requests))):
        _replace(rows.withColumn("batch", F.lit(int(number)).cast("long")), f"{path}/{name}",
                 "batch", DAY)
    days = _touched_days(spark, path, number)
    if days:
        stored = {name: _facts(spark, path, name).where(F.col(DAY).isin(days)).drop("batch")
                  for name in FACTS}
        _replace(view_usage(stored["events"], stored["loads"], dims, catalog), f"{path}/usage",
                 DAY)
    log_merged(spark, path, number)
    return days


def refresh_usage(spark: SparkSession, batches: Iterable[tuple[int, DataFrame, DataFrame]],
                  dims: dict[str, tuple[str, DataFrame]], catalog: DataFrame, path: str
                  ) -> DataFrame:
    """Take in numbered batches of events and requests; returns the usage table.

    Batches may come in any order, overlap, and hold rows of any day.
    """
    for name, schema in {**FACTS, "usage": USAGE}.items():  # so that each can be read when empty
        spark.createDataFrame([], schema).write.mode("append").parquet(f"{path}/{name}")
    done = merged_batches(spark, path)
    for number, events, requests in batches:
        if number not in done:
            take_in(spark, number, events, requests, dims, catalog, path)
            done.add(number)
    return read_usage(spark, path)
