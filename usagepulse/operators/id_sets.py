"""Exact sets of ids, one bit per id.

Ids are cut into ranges of 32,768; a range's set is a bitmap of 4 KB, built
and united by Spark's bitmap aggregates.  Ids are handed out in order, so the
ids of a batch fill few ranges, and a set takes about a sixtieth of the ids.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField

RANGE = "id_range"
SET_FIELDS = (StructField(RANGE, LongType()), StructField("ids", BinaryType()))


def with_range(rows: DataFrame) -> DataFrame:
    """Add the range of each row's id, unless the rows have it."""
    if RANGE in rows.columns:
        return rows
    return rows.withColumn(RANGE, F.bitmap_bucket_number("id"))


def id_sets(rows: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """``keys, id_range, ids`` of the rows' non-NULL ids."""
    return (with_range(rows.where(F.col("id").isNotNull())).groupBy(*keys, RANGE)
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position("id")).alias("ids")))


def contains(ids: Column, id: Column) -> Column:
    """Whether the set of the id's range holds the id; false for a NULL set."""
    bit = F.bitmap_bit_position(id)
    byte = F.substr(ids, F.floor(bit / 8).cast("int") + 1, F.lit(1))
    value = F.conv(F.hex(byte), 16, 10).cast("int")
    return F.coalesce(F.getbit(value, F.pmod(bit, F.lit(8)).cast("int")) == 1, F.lit(False))


def without(rows: DataFrame, sets: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """The rows whose id is in none of ``sets``; several sets of a range are united."""
    united = sets.groupBy(*keys, RANGE).agg(F.bitmap_or_agg("ids").alias("_ids"))
    return (with_range(rows).join(united, [*keys, RANGE], "left")
            .where(~contains(F.col("_ids"), F.col("id"))).select(*rows.columns))
