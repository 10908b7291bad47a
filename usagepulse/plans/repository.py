"""Repository jobs: load a validated extract, merge batches, publish the log without names."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from usagepulse.operators.pseudonyms import private_requests
from usagepulse.plans.common import requests, table
from usagepulse.session import run_folder
from usagepulse.sinks.tables import write_table
from usagepulse.sources.loader import load_repository
from usagepulse.sources.merge import merge_batches


def load_repository_tables(spark: SparkSession, root: str, output: str | None = None
                           ) -> DataFrame:
    """Clean tables and quarantine under ``output``; one load report row per relation."""
    folder = output or run_folder(spark, "load_repository_tables")
    return load_repository(spark, root, folder)


def merge_relation_batches(spark: SparkSession, batches: Iterable[tuple[int, DataFrame]],
                           output: str | None = None, ids_per_bucket: int = 1_000_000
                           ) -> DataFrame:
    """Upsert numbered batches of one relation into the id-keyed table at ``output``."""
    folder = output or run_folder(spark, "merge_batches")
    return merge_batches(spark, batches, folder, ids_per_bucket)


def publish_private_request_log(spark: SparkSession, root: str, secret: str,
                                output: str | None = None) -> DataFrame:
    """Write the request log for analysts, with pseudonyms for people, sessions and addresses.

    Runs with the same ``secret`` give the same pseudonyms; keep it as long as tables
    of different days are to be joined, and away from those who read them.
    """
    log = private_requests(requests(spark, root), table(spark, root, "server_users"), secret)
    return write_table(log, output or run_folder(spark, "private_request_log"))
