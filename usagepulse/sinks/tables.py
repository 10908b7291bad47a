"""Write a result as a Parquet table and hand back a frame over the files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                mode: str = "overwrite") -> DataFrame:
    """Write ``df`` to ``path`` and return a frame that reads the written table.

    Reading back the files (instead of reusing ``df``) cuts the lineage, so a
    lost executor later costs a re-read, not a recomputation.
    """
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path) if not partition_by else \
        df.sparkSession.read.parquet(path).select(*df.columns)
