"""A table of poll snapshots, one partition per evaluation time.

Each run of a snapshot replaces exactly the partition of its ``snapshot_ts``
(dynamic partition overwrite), so rerunning an evaluation time is idempotent
and leaves every other snapshot untouched; a failed run never commits its
partition, so earlier snapshots stay intact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (DoubleType, MapType, StringType, StructField, StructType,
                               TimestampType)

SAMPLES_SCHEMA = StructType([
    StructField("metric", StringType()), StructField("kind", StringType()),
    StructField("labels", MapType(StringType(), StringType())),
    StructField("series", StringType()), StructField("value", DoubleType()),
    StructField("snapshot_ts", TimestampType())])


def write_snapshot(samples: DataFrame, path: str) -> None:
    """Store one or more snapshots, replacing only their own partitions."""
    (samples.select(*SAMPLES_SCHEMA.fieldNames()).write
     .option("partitionOverwriteMode", "dynamic")
     .mode("overwrite").partitionBy("snapshot_ts").parquet(path))


def read_snapshots(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(SAMPLES_SCHEMA).parquet(path)
            .select(*SAMPLES_SCHEMA.fieldNames()))
