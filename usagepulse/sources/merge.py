"""Upsert batches of rows into one table keyed by id.

Every batch is first stored as it comes, in a partition of its own under
``incoming``, and noted in the merge log (``_merged``): batches in the log are
skipped, so replays change nothing and a stopped run resumes with the next one.
When the batches at hand are stored, all that are not in the table yet are
merged into it together.  So a range of ids is rewritten once per run and not
once per batch, however the ids of a batch are spread.

The table is stored in partitions of ``ids_per_bucket`` consecutive ids, and only
the ranges with incoming rows are rewritten.  Every row keeps its batch number:
per id the copy of the highest batch wins, in whatever order batches arrive;
within one batch the choice between differing copies is fixed by a hash of the
row.  A second log (``_applied``) names the batches that the table holds; a run
that stops before it is written merges them again, to the same table.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BUCKET = "id_bucket"
BATCH = "id_batch"
LOG_SCHEMA = StructType([StructField("batch", LongType())])
# Rows that one task of the merge sorts, about: few enough to be sorted in memory.
TASK_ROWS = 250_000


def _bucket(ids_per_bucket: int):
    return F.floor(F.col("id") / F.lit(int(ids_per_bucket))).cast("long")


def merged_batches(spark: SparkSession, path: str, log: str = "_merged") -> set[int]:
    """Numbers of the batches that the table at ``path`` has taken in."""
    try:
        log = spark.read.schema(LOG_SCHEMA).parquet(f"{path}/{log}")
    except AnalysisException:
        return set()
    return {r.batch for r in log.distinct().collect()}


def log_merged(spark: SparkSession, path: str, *numbers: int, log: str = "_merged") -> None:
    """Note that the table at ``path`` has taken in some batches."""
    spark.createDataFrame([(int(n),) for n in numbers], LOG_SCHEMA).coalesce(1).write.mode(
        "append").parquet(f"{path}/{log}")


def _stored(spark: SparkSession, path: str, schema: StructType, part: str = "data") -> DataFrame:
    full = StructType([*schema.fields, StructField(BATCH, LongType()),
                       StructField(BUCKET, LongType())])
    try:
        return spark.read.schema(full).parquet(f"{path}/{part}")
    except AnalysisException:
        return spark.createDataFrame([], full)


def read_merged(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return _stored(spark, path, schema).select(*schema.fieldNames())


def touched_rows(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Stored rows in the id ranges that ``incoming`` touches; other ranges are not read."""
    low, high = incoming.agg(F.min(BUCKET), F.max(BUCKET)).first()
    touched = incoming.select(F.col(BUCKET).alias("_touched")).distinct()
    within = F.col(BUCKET).isNull() | F.col(BUCKET).between(low, high)
    return stored.where(within).join(
        touched, F.col(BUCKET).eqNullSafe(F.col("_touched")), "left_semi")


def _take_in(spark: SparkSession, batch: DataFrame, number: int, path: str) -> None:
    """Store a batch's rows for the merge, replacing what a stopped run left of it."""
    (batch.withColumn(BATCH, F.lit(int(number)).cast("long")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BATCH).parquet(f"{path}/incoming"))
    log_merged(spark, path, number)


def _apply(spark: SparkSession, numbers: set[int], schema: StructType, path: str,
           ids_per_bucket: int) -> None:
    """Merge stored batches into the table by id."""
    columns = schema.fieldNames()
    incoming = _stored(spark, path, schema, "incoming").where(
        F.col(BATCH).isin(sorted(numbers))).withColumn(BUCKET, _bucket(ids_per_bucket))
    rows = touched_rows(_stored(spark, path, schema), incoming).unionByName(incoming)
    rank = F.struct(BATCH, F.xxhash64(*columns).alias("_h"))
    others = [c for c in [*columns, BATCH] if c != "id"]
    tasks = rows.count() // TASK_ROWS + 1
    merged = (rows.repartitionByRange(tasks, "id").groupBy(BUCKET, "id")
              .agg(F.max_by(F.struct(*others), rank).alias("_row"))
              .select("id", *[F.col(f"_row.{c}").alias(c) for c in others], BUCKET)
              .select(*columns, BATCH, BUCKET))
    # the old files of a range are replaced when all new ones are written
    (merged.write.option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BUCKET).parquet(f"{path}/data"))
    log_merged(spark, path, *sorted(numbers), log="_applied")


def merge_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]], path: str,
                  ids_per_bucket: int = 1_000_000) -> DataFrame:
    """Merge numbered batches, in any order; returns the table's content."""
    schema = None
    done = merged_batches(spark, path)
    for number, batch in batches:
        schema = batch.schema
        if number not in done:
            _take_in(spark, batch, number, path)
            done.add(number)
    if schema is None:
        raise ValueError("no batches given")
    if waiting := done - merged_batches(spark, path, "_applied"):
        _apply(spark, waiting, schema, path, ids_per_bucket)
    return read_merged(spark, path, schema)
