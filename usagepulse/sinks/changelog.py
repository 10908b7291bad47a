"""Tables to which every micro-batch of a stream adds its part.

``write_changes`` stores a micro-batch's rows in the batch's own partition
(``batch_id=N``), replacing that partition if the batch is run again after a
failure, so a replayed batch never adds rows.  Readers never see a half-written
batch.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

BATCH = "batch_id"


def write_changes(batch: DataFrame, batch_id: int, path: str) -> None:
    """Store one micro-batch of changed rows as partition ``batch_id``."""
    (batch.withColumn(BATCH, F.lit(int(batch_id)).cast("long")).write
     .option("partitionOverwriteMode", "dynamic").mode("overwrite")
     .partitionBy(BATCH).parquet(path))


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Every stored batch, with its ``batch_id``; empty before the first batch."""
    full = StructType([*schema.fields, StructField(BATCH, LongType())])
    try:
        return spark.read.schema(full).parquet(path)
    except AnalysisException:
        return spark.createDataFrame([], full)
