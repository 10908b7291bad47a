"""Running aggregates over a log stream in which a row may come twice.

Each micro-batch leaves out the ids that earlier batches had, reduces the
rest and stores the reduction, with the set of its ids as bitmaps.  So there
is no state row per log row, and a batch reads only the id sets of the ranges
it touches.  Both go to the batch's own partition, and a batch looks only at
earlier ones: a replayed batch replaces its output.

Every ``REWRITE_EVERY`` batches the stored reduction covers all batches so
far, so readers never go further back than that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from usagepulse.operators.id_sets import RANGE, SET_FIELDS, id_sets, with_range, without
from usagepulse.operators.reductions import Reduction
from usagepulse.sinks.changelog import BATCH, read_batches, write_changes

REWRITE_EVERY = 32


class ReductionKeeper:
    """``foreachBatch`` handler that keeps a log's reduction current under ``folder``.

    ``rows`` is an empty frame with the stream's columns.  Ids are unique within
    each value of ``source``, a column of the stream, when one is named.
    """

    def __init__(self, folder: str, reduction: Reduction, rows: StructType,
                 source: str | None = None):
        self.folder, self.reduction, self.rows = folder.rstrip("/"), reduction, rows
        self.keys = [source] if source else []

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        # dealt out by id range, as the sets of earlier ids are: one shuffle serves every step
        batch = (with_range(batch).repartition(*self.keys, RANGE)
                 .dropDuplicates([*self.keys, RANGE, "id"]).persist())
        try:
            new = self.reduction.of(without(batch, self._seen(batch, batch_id), self.keys))
            if batch_id % REWRITE_EVERY == 0:
                new = self.reduction.merged(new.unionByName(self.parts(spark, batch_id - 1)))
            write_changes(new, batch_id, f"{self.folder}/reduction")
            write_changes(id_sets(batch, self.keys), batch_id, f"{self.folder}/ids")
        finally:
            batch.unpersist()

    def current(self, spark: SparkSession) -> DataFrame:
        """The reduction of all rows so far."""
        return self.reduction.merged(self.parts(spark))

    def _stored(self, spark: SparkSession) -> DataFrame:
        schema = self.reduction.of(spark.createDataFrame([], self.rows)).schema
        return read_batches(spark, f"{self.folder}/reduction", schema)

    def parts(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Stored reductions that add up to that of all rows up to ``batch_id``, by default
        the newest batch."""
        if batch_id is None:
            newest = self._stored(spark).agg(F.max(BATCH)).first()[0]
            batch_id = -1 if newest is None else newest
        base = max(batch_id, 0) // REWRITE_EVERY * REWRITE_EVERY
        return self._stored(spark).where(F.col(BATCH).between(base, batch_id)).drop(BATCH)

    def _seen(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """Id sets of earlier batches, in the ranges that this batch touches."""
        low, high = batch.agg(F.min(RANGE), F.max(RANGE)).first()
        schema = StructType([*[self.rows[k] for k in self.keys], *SET_FIELDS])
        return read_batches(batch.sparkSession, f"{self.folder}/ids", schema).where(
            (F.col(BATCH) < batch_id) & F.col(RANGE).between(F.lit(low), F.lit(high))).drop(BATCH)
