"""Publish a full samples snapshot after every micro-batch.

Each log's stream keeps the reduction from which its metrics follow.  A batch
adds its own new rows to that reduction; then the full poll is evaluated over
the reductions of both logs and the static dimensions, at the newest event
time so far, and stored in the snapshot table under that time.  No batch reads
log rows of an earlier one.  A scraper reads the newest partition.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagepulse.operators.reductions import EVENTS, REQUESTS
from usagepulse.sinks.snapshots import write_snapshot
from usagepulse.sources.schemas import SCHEMAS
from usagepulse.streaming.increments import ReductionKeeper

REDUCTIONS = {"historical_events": EVENTS, "http_requests": REQUESTS}
COLUMNS = {"historical_events": ("id", "created_at", *EVENTS.keys),
           "http_requests": ("id", "action", "created_at", "completed_at", *REQUESTS.keys)}


class SnapshotPublisher:
    """Keeps both logs' reductions and publishes the metrics they give."""

    def __init__(self, folder: str, dims_root: str, prefix: str = ""):
        self.samples_path, self.dims_root, self.prefix = f"{folder}/samples", dims_root, prefix
        self.keepers = {
            name: ReductionKeeper(f"{folder}/{name}", reduction,
                                  StructType([SCHEMAS[name][c] for c in COLUMNS[name]]))
            for name, reduction in REDUCTIONS.items()}

    def rows_of(self, log: DataFrame, relation: str) -> DataFrame:
        return log.select(*COLUMNS[relation])

    def handler(self, relation: str) -> Callable[[DataFrame, int], None]:
        """The ``foreachBatch`` handler of one log's stream."""
        def take_in(batch: DataFrame, batch_id: int) -> None:
            self.keepers[relation](batch, batch_id)
            self.publish(batch.sparkSession)

        return take_in

    def publish(self, spark: SparkSession) -> None:
        from usagepulse.plans.snapshot import reduced_samples

        # the metrics only sum up and take extremes, so the parts need not be merged first
        events, requests = (keeper.parts(spark) for keeper in self.keepers.values())
        as_of = events.agg(F.max(F.unix_micros("created_at"))).first()[0]
        if as_of is not None:
            write_snapshot(reduced_samples(spark, events, requests, as_of, self.prefix,
                                           self.dims_root), self.samples_path)
