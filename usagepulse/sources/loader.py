"""Validate a repository extract and write clean tables.

Per relation: rows without an id (and, in the two logs, without a start
time) cannot be keyed or placed in time, so they go to the quarantine table
with the reason; the other rows are reduced to one per id (repeated
deliveries are exact copies) and written as the clean relation.  Dangling
references, NULL names, negative durations and odd action spellings are
valid data and pass unchanged.  Every table is overwritten as a whole, so a
rerun gives the same tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.sources.repository import read_relation, relation_path
from usagepulse.sources.schemas import SCHEMAS

TIMED = ("historical_events", "http_requests")


def unusable_reason(name: str) -> Column:
    """Why a row of relation ``name`` cannot be loaded; NULL when it can."""
    reason = F.when(F.col("id").isNull(), F.lit("id is null"))
    if name in TIMED:
        reason = reason.when(F.col("created_at").isNull(), F.lit("created_at is null"))
    return reason


def load_relation(spark: SparkSession, root: str, name: str, output: str) -> DataFrame:
    """Load one relation; returns its one-row load report."""
    rows = read_relation(spark, root, name).withColumn("_reason", unusable_reason(name))
    bad = rows.where(F.col("_reason").isNotNull())
    # one folder per relation, so that a run without unusable rows empties it
    (bad.select(F.col("_reason").alias("reason"),
                F.to_json(F.struct(*SCHEMAS[name].fieldNames())).alias("row"))
     .write.mode("overwrite").parquet(f"{output}/quarantine/table={name}"))
    clean_path = relation_path(f"{output}/clean", name)
    (rows.where(F.col("_reason").isNull()).drop("_reason").dropDuplicates(["id"])
     .write.mode("overwrite").parquet(clean_path))
    read = rows.agg(F.count("*").alias("rows_read"),
                    F.count("_reason").alias("rows_quarantined")).withColumn("table", F.lit(name))
    loaded = (read_relation(spark, f"{output}/clean", name).agg(F.count("*").alias("rows_loaded"))
              .withColumn("table", F.lit(name)))
    return read.join(loaded, "table").select(
        "table", "rows_read", "rows_loaded", "rows_quarantined",
        (F.col("rows_read") - F.col("rows_loaded") - F.col("rows_quarantined"))
        .alias("repeats_dropped"))


def load_repository(spark: SparkSession, root: str, output: str,
                    names: Sequence[str] = tuple(SCHEMAS)) -> DataFrame:
    """Load every relation into ``output/clean``; returns one report row per relation."""
    reports = [load_relation(spark, root, name, output) for name in names]
    out = reports[0]
    for report in reports[1:]:
        out = out.unionByName(report)
    return out
