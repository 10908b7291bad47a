"""Keep session visits current as requests stream in, in any order of arrival.

A late request can extend, join, split or reopen visits, so a visit is never
final.  Each micro-batch:

1. adds its session requests to the *request table*, narrow rows partitioned
   by day of start and batch;
2. reads back the other requests of the sessions it touched, from the days on
   which those sessions were active only, and splits them into visits again;
3. stores these visits as the sessions' new version and, when asked to, the
   duration histogram of all closed visits;
4. stores the log's clock, the newest completion of any request so far.

A session's visits are those of its newest version, and the clock tells which
of them are closed.  Every ``REWRITE_EVERY`` batches a version holds all
sessions, so readers never go further back than that.  Every write goes to the
batch's own partitions, and a batch reads only what earlier ones stored, so a
replayed batch replaces its output instead of adding to it.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (LongType, StringType, StructField, StructType, TimestampType)

from usagepulse.operators.histogram import (SESSION_DURATION_BOUNDS, bucket_columns,
                                            histogram_wide)
from usagepulse.operators.joins import SALT, with_salts
from usagepulse.operators.segments import visit_columns, visit_extents
from usagepulse.operators.sessions import SESSION
from usagepulse.sinks.changelog import BATCH, read_batches, write_changes

REWRITE_EVERY = 32
DAY = "day"
DAY_US = 86_400_000_000

REQUEST_SCHEMA = StructType([
    StructField(SESSION, StringType()), StructField("id", LongType()),
    StructField("created_at", TimestampType()), StructField("completed_at", TimestampType())])
CLOCK_SCHEMA = StructType([StructField("clock_us", LongType())])
VISIT_SCHEMA = StructType([
    StructField(SESSION, StringType()), StructField("start_us", LongType()),
    StructField("last_us", LongType()), StructField("end_us", LongType()),
    StructField("request_count", LongType())])
DURATION_WIDE_SCHEMA = StructType([
    *[StructField(c, LongType()) for c in bucket_columns(SESSION_DURATION_BOUNDS)],
    StructField("obs_count", LongType()), StructField("obs_sum_us", LongType())])


def visit_requests(requests: DataFrame) -> DataFrame:
    """The columns visits need.  Repeated rows may pass: visits count each id once."""
    return requests.select(*REQUEST_SCHEMA.fieldNames())


class VisitKeeper:
    """``foreachBatch`` handler that keeps visits current; all state is under ``folder``."""

    def __init__(self, folder: str, idle_seconds: int = 3600, histogram: bool = False,
                 chunk_seconds: int = 3600):
        self.folder = folder.rstrip("/")
        self.idle_seconds, self.chunk_seconds = idle_seconds, chunk_seconds
        self.histogram = histogram

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            self._store(batch.sparkSession, batch, batch_id)
        finally:
            batch.unpersist()

    def closed_visits(self, spark: SparkSession) -> DataFrame:
        """The visits that the clock has closed, as of the last finished batch."""
        last = self._clocks(spark).agg(F.max(BATCH), F.max("clock_us")).first()
        batch_id = -1 if last[0] is None else last[0]
        return self._closed(self._visits(spark, batch_id), last[1]).select(*visit_columns())

    def duration_histogram(self, spark: SparkSession) -> DataFrame:
        """The wide histogram that the newest batch stored."""
        stored = read_batches(spark, f"{self.folder}/histogram", DURATION_WIDE_SCHEMA)
        newest = stored.agg(F.max(BATCH)).first()[0]
        return stored.where(F.col(BATCH) == F.lit(newest)).drop(BATCH)

    def _clocks(self, spark: SparkSession) -> DataFrame:
        return read_batches(spark, f"{self.folder}/clock", CLOCK_SCHEMA)

    def _closed(self, visits: DataFrame, clock_us: int | None) -> DataFrame:
        clock = F.lit(clock_us).cast("long")
        return visits.where(F.col("end_us") + F.lit(self.idle_seconds * 1_000_000) <= clock)

    def _visits(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """Every session's newest visits, as batch ``batch_id`` left them."""
        base = max(batch_id, 0) // REWRITE_EVERY * REWRITE_EVERY
        stored = read_batches(spark, f"{self.folder}/versions", VISIT_SCHEMA).where(
            F.col(BATCH).between(base, batch_id))
        newest = stored.groupBy(SESSION).agg(F.max(BATCH).alias(BATCH))
        return stored.join(newest, [SESSION, BATCH]).select(*VISIT_SCHEMA.fieldNames())

    def _earlier_requests(self, spark: SparkSession, days: list[int], batch_id: int) -> DataFrame:
        schema = StructType([*REQUEST_SCHEMA.fields, StructField(DAY, LongType()),
                             StructField(BATCH, LongType())])
        try:
            stored = spark.read.schema(schema).parquet(f"{self.folder}/requests")
        except AnalysisException:  # the first batch
            return spark.createDataFrame([], REQUEST_SCHEMA)
        return stored.where(F.col(DAY).isin(days) & (F.col(BATCH) < F.lit(batch_id))).select(
            *REQUEST_SCHEMA.fieldNames())

    def _store(self, spark: SparkSession, batch: DataFrame, batch_id: int) -> None:
        rows = batch.where(F.col(SESSION).isNotNull() & F.col("created_at").isNotNull())
        day = F.floor(F.unix_micros("created_at") / F.lit(DAY_US))
        # Sorted ranges keep the files few when a batch covers many days.
        (rows.withColumn(DAY, day).withColumn(BATCH, F.lit(batch_id).cast("long"))
         .repartitionByRange("created_at", "id").write
         .option("partitionOverwriteMode", "dynamic").mode("overwrite")
         .partitionBy(DAY, BATCH).parquet(f"{self.folder}/requests"))

        touched = rows.select(SESSION).distinct()
        before = self._visits(spark, batch_id - 1)
        # At most one number per calendar day of the log.
        active = F.sequence(F.floor(F.col("start_us") / F.lit(DAY_US)),
                            F.floor(F.col("last_us") / F.lit(DAY_US)))
        days = [r[0] for r in before.join(touched, SESSION, "left_semi")
                .select(F.explode(active)).distinct().collect()]
        earlier, sessions = with_salts(self._earlier_requests(spark, days, batch_id), touched,
                                       "id")
        earlier = earlier.join(sessions, [SESSION, SALT], "left_semi").drop(SALT)
        visits = visit_extents(earlier.unionByName(rows), self.idle_seconds,
                               self.chunk_seconds).drop("visit")
        if batch_id % REWRITE_EVERY == 0:
            visits = visits.unionByName(before.join(touched, SESSION, "left_anti"))
        write_changes(visits, batch_id, f"{self.folder}/versions")

        clock_us = (self._clocks(spark).where(F.col(BATCH) < F.lit(batch_id)).select("clock_us")
                    .unionByName(batch.select(F.unix_micros("completed_at").alias("clock_us")))
                    .agg(F.max("clock_us")).first()[0])
        if self.histogram:
            closed = self._closed(self._visits(spark, batch_id), clock_us)
            write_changes(histogram_wide(closed, [], F.col("end_us") - F.col("start_us"),
                                         SESSION_DURATION_BOUNDS),
                          batch_id, f"{self.folder}/histogram")
        write_changes(spark.createDataFrame([(clock_us,)], CLOCK_SCHEMA), batch_id,
                      f"{self.folder}/clock")
