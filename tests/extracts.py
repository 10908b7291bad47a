"""Tiny extracts built by the tests, written as Parquet folders."""

from __future__ import annotations

import tempfile

from usagepulse.sources.repository import relation_path
from usagepulse.sources.schemas import SCHEMAS


def make_extract(spark, tables: dict[str, list[dict]]) -> str:
    """Write the given rows (missing columns NULL, missing relations empty)."""
    root = tempfile.mkdtemp(prefix="tiny-extract-")
    for name, schema in SCHEMAS.items():
        rows = [tuple(row.get(f.name) for f in schema.fields) for row in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(relation_path(root, name))
    return root
