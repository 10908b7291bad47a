"""Id sets hold exactly the ids they were built from."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from usagepulse.operators.id_sets import id_sets, without


def test_rows_without_known_ids(spark):
    draw = random.Random(2)
    known = {draw.randrange(100_000) for _ in range(3000)} | {0, 1, 7, 8, 32_767, 32_768, 2**40}
    ids = sorted(known | {draw.randrange(100_000) for _ in range(3000)} | {2, 9, 32_769, 2**40 + 1})
    rows = spark.createDataFrame([(k, "a") for k in ids], "id long, kind string")
    halves = [rows.where(F.col("id").isin(list(part)))
              for part in (sorted(known)[::2], sorted(known)[1::2])]
    sets = id_sets(halves[0], ["kind"]).unionByName(id_sets(halves[1], ["kind"]))
    assert {r.id for r in without(rows, sets, ["kind"]).collect()} == set(ids) - known
    other = sets.withColumn("kind", F.lit("b"))
    assert without(rows, other, ["kind"]).count() == len(ids)
    assert sets.agg(F.sum(F.bitmap_count("ids"))).first()[0] == len(known)
