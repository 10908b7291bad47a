"""Copy repository relations from the server's database into the lake.

Each relation is read over JDBC in ``partitions`` parallel ranges of its id
(Spark splits ``[min(id), max(id)]`` into equal strides, one query per
range), with the declared column list, and written as
``<lake>/<relation>.parquet``.  The id bounds come from one small aggregate
query per relation.  The first range also takes the rows whose id is NULL.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from usagepulse.sources.repository import relation_path
from usagepulse.sources.schemas import SCHEMAS


def _columns(name: str) -> str:
    return ", ".join(f'"{c}"' for c in SCHEMAS[name].fieldNames())


def read_relation_jdbc(spark: SparkSession, url: str, name: str, properties: dict,
                       partitions: int = 64, schema_prefix: str = "public.") -> DataFrame:
    """One relation of the live database, read in parallel id ranges."""
    source = f"{schema_prefix}{name}"
    bounds = spark.read.jdbc(url, f"(SELECT min(id) AS lo, max(id) AS hi FROM {source}) b",
                             properties=properties).first()
    projected = f"(SELECT {_columns(name)} FROM {source}) t"
    if bounds["lo"] is None:
        return spark.read.jdbc(url, projected, properties=properties)
    return spark.read.jdbc(url, projected, column="id", lowerBound=int(bounds["lo"]),
                           upperBound=int(bounds["hi"]) + 1, numPartitions=partitions,
                           properties=properties)


def extract_repository(spark: SparkSession, url: str, lake: str, properties: dict,
                       names: Sequence[str] = tuple(SCHEMAS), partitions: int = 64) -> None:
    """Copy every relation into ``lake``, replacing the previous copy."""
    for name in names:
        frame = read_relation_jdbc(spark, url, name, properties, partitions)
        frame.select(*SCHEMAS[name].fieldNames()).write.mode("overwrite").parquet(
            relation_path(lake, name))
