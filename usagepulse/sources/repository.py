"""Scan the repository relations.

A repository extract is a folder holding one Parquet dataset per relation,
``<root>/<relation>.parquet`` (a file or a folder of part files).  Every scan
uses the declared schema, so projections and filters written later reach the
Parquet reader as ``ReadSchema`` and ``PushedFilters``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from usagepulse.sources.schemas import SCHEMAS


def relation_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_relation(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one relation of the extract at ``root`` with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown relation {name!r}; expected one of {sorted(SCHEMAS)}")
    return spark.read.schema(SCHEMAS[name]).parquet(relation_path(root, name))


@dataclass(frozen=True)
class Repository:
    """Lazy handles on the eight relations of one extract."""

    historical_events: DataFrame
    http_requests: DataFrame
    server_users: DataFrame
    content_workbooks: DataFrame
    content_views: DataFrame
    hist_projects: DataFrame
    hist_workbooks: DataFrame
    hist_views: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Repository":
        return cls(**{name: read_relation(spark, root, name) for name in SCHEMAS})

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def register_views(spark: SparkSession, root: str) -> None:
    """Register every relation of the extract as a temporary view of its name."""
    for name in SCHEMAS:
        read_relation(spark, root, name).createOrReplaceTempView(name)
