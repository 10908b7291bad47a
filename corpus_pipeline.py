"""Corpus cleaning from raw documents to packed training windows.

Each stage takes ``(spark, docs, folder)`` and returns a DataFrame; ``run`` writes
it as Parquet below the cluster's shared folder and hands it, read again, to the
next stage.  All stages but the last return documents with all their columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagepulse.llm import (decontamination, jobs, near_duplicates, packing, secret_spans,
                            toxicity)
from usagepulse.session import run_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents scored as toxic go."""
    labels = jobs.read_table(spark, folder, "labels")
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels, ~jobs.held_out(2, 4)))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain a benchmark item go."""
    return decontamination.drop_leaks(docs, jobs.read_table(spark, folder, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Secrets are replaced by a mark; every document stays."""
    return secret_spans.redact_secrets(docs)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents' tokens, dealt to windows."""
    return packing.pack_documents(docs, jobs.word_tokenizer())


STAGES = [("toxicity", drop_toxic), ("near duplicates", drop_near_duplicates),
          ("decontamination", drop_benchmark_leaks), ("secrets", redact_secrets),
          ("packing", pack)]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to ``<folder>/documents.parquet``."""
    docs = jobs.read_table(spark, folder, "documents")
    output = run_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        path = f"{output}/stage-{k}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
