"""Positions in a global order without funnelling rows into one partition.

``OFFSET`` after a sort is planned as a single-partition step.  Here the
sorted rows stay range-partitioned: each row is tagged with its partition and
its position inside it, the tagged rows are checkpointed (so the positions
are fixed and a lost executor cannot reshuffle them), the per-partition row
counts - one row per partition - give each partition's offset, and a row's
global position is its partition offset plus its position inside.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from usagepulse.session import ensure_checkpoint_dir


def with_global_position(df: DataFrame, order: Sequence[Column], name: str = "position"
                         ) -> DataFrame:
    """Add the 0-based position of each row in ``order`` (a total order)."""
    ensure_checkpoint_dir(df.sparkSession)
    tagged = df.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid")).checkpoint(eager=True)
    counts = tagged.groupBy("_part").agg(F.count("*").alias("_n"), F.min("_mid").alias("_first"))
    # one row per partition: a bounded frame even for a single-partition window
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", "_first",
                            F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    positioned = tagged.join(F.broadcast(offsets), "_part")
    return positioned.withColumn(
        name, (F.col("_before") + F.col("_mid") - F.col("_first")).cast("long")
    ).drop("_part", "_mid", "_first", "_before")


def drop_first(df: DataFrame, order: Sequence[Column], n: int) -> DataFrame:
    """Rows after the first ``n`` in ``order``; rows keep their columns.

    The result stays in sorted partition order.
    """
    if n < 0:
        raise ValueError("n must be 0 or more")
    return with_global_position(df, order, "_position").where(
        F.col("_position") >= F.lit(n)).drop("_position")
