"""A reduction kept batch by batch equals the reduction of all distinct rows."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from tests.oracle import rows_of_spark
from usagepulse.operators.reductions import Reduction
from usagepulse.streaming import increments
from usagepulse.streaming.increments import ReductionKeeper

COUNTS = Reduction(("kind",), lambda: [F.count("id").alias("n"), F.max("size").alias("size")],
                   {"n": F.sum, "size": F.max})


def test_repeats_replays_and_rewrites(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(increments, "REWRITE_EVERY", 2)
    draw = random.Random(6)
    rows = [(k, f"kind{k % 3}", draw.randrange(10**6)) for k in range(60_000)]
    log = spark.createDataFrame(rows, "id long, kind string, size long").cache()
    keeper = ReductionKeeper(str(tmp_path), COUNTS, log.schema)
    assert keeper.current(spark).count() == 0
    for batch_id in range(5):
        # each batch repeats some rows of the one before, and some of its own
        batch = log.where(F.col("id").between(batch_id * 12_000 - 3000, batch_id * 12_000 + 11_999))
        batch = batch.unionByName(batch.where(F.col("id") % 100 == 0))
        keeper(batch, batch_id)
        if batch_id in (2, 3):
            keeper(batch, batch_id)  # the stream stopped before it noted the batch
    assert rows_of_spark(keeper.current(spark)) == rows_of_spark(COUNTS.of(log))
    stored = spark.read.parquet(f"{tmp_path}/ids").agg(F.sum(F.octet_length("ids"))).first()[0]
    assert stored < len(rows) * 8 / 10
