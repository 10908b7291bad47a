"""Spark session settings and shared working folders.

Every job works on the session it is given.  ``build_session`` is a
convenience for local runs and tests; on a cluster the session comes from the
platform and only the SQL settings in ``SQL_SETTINGS`` matter.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# SQL settings every job relies on.  Times are compared as UTC instants; the
# adaptive planner coalesces small shuffles, splits skewed join partitions and
# turns joins into broadcasts when a side proves small at run time.
SQL_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    # Stream state (deduplication keys, running aggregates) lives in RocksDB,
    # so it can outgrow executor memory.
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "usagepulse", extra: dict | None = None) -> SparkSession:
    """Create (or get) a session with the library's settings."""
    builder = (SparkSession.builder.master(master).appName(app_name)
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    for key, value in {**SQL_SETTINGS, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_sql_settings(spark)
    return spark


def apply_sql_settings(spark: SparkSession) -> None:
    """Set the SQL settings on an existing session."""
    for key, value in SQL_SETTINGS.items():
        spark.conf.set(key, value)


def shared_root(spark: SparkSession) -> str:
    """The cluster-wide folder for checkpoints, stream state and job tables.

    ``spark.checkpoint.dir`` names it; without that setting the context's
    checkpoint folder or, last, the SQL warehouse folder is used.  All three
    are cluster settings, so the folder is visible to every executor and
    survives the loss of any of them.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir") + "/_usagepulse"
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Give the context a reliable checkpoint folder below the shared root."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/checkpoints")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` below the shared root."""
    return f"{shared_root(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
