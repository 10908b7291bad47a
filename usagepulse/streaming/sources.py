"""Stream the relations of a repository extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from usagepulse.sources.repository import relation_path
from usagepulse.sources.schemas import SCHEMAS


def stream_relation(spark: SparkSession, root: str, name: str,
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """A file stream over ``<root>/<name>.parquet`` with the declared schema.

    The relation may be one file or a folder of part files; new files are
    picked up as they land.  The path is given as a one-match glob because
    the file source only lists directories or globs.
    """
    if name not in SCHEMAS:
        raise ValueError(f"unknown relation {name!r}")
    path = relation_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def run_available(writer: DataStreamWriter, checkpoint: str) -> StreamingQuery:
    """Process everything available now, in micro-batches, then stop.

    Restarting with the same checkpoint resumes after the last committed
    batch, so files already processed are not read again.
    """
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
