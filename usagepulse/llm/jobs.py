"""The operators applied to the tables of an extract folder.

Every job takes ``(spark, folder)`` and returns one DataFrame over all rows of
``<folder>/documents.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from usagepulse.llm import (decontamination, language_model, near_duplicates, packing,
                            secret_spans, sharding, source_divergence, spelling, toxicity)
from usagepulse.llm import token_counts as counting


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Sixteen contiguous shards of near-equal bytes; ``grown_shard`` is not defined for them."""
    placed = sharding.shard_by_bytes(read_table(spark, folder, "documents"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents contain which benchmark items."""
    return decontamination.find_leaks(read_table(spark, folder, "documents"),
                                      read_table(spark, folder, "benchmark"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where secrets lie in each document."""
    found = secret_spans.scan_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans",
                        "n_novel")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents' tokens in windows of 2,048; the tokenizer lies in ``$TOKENIZER_DIR``."""
    return packing.pack_documents(read_table(spark, folder, "documents"), word_tokenizer())


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates: five-word shingles, overlap of 0.8 or more."""
    return near_duplicates.near_duplicate_classes(read_table(spark, folder, "documents"))


def held_out(remainder: int, folds: int) -> Column:
    """Documents kept out of training: one fold by the checksum of their id."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How toxic each document is, learned from three quarters of the labels."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit(docs, read_table(spark, folder, "labels"), ~held_out(2, 4))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", held_out(2, 4).alias("held_out"), "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"))


def document_likelihoods(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a language model learned from four fifths of them."""
    docs = read_table(spark, folder, "documents")
    scored = language_model.score_documents(docs, ~held_out(1, 5))
    return scored.select("doc_id", held_out(1, 5).alias("held_out"), "n_tokens", "n_known",
                         "train_tokens", "base_score", "score")


def spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Words of seven letters or more, each with its frequent spelling.

    One in 31 pairs of document and word first loses a letter, so that the corpus holds
    spelling errors whose correction is known.
    """
    return spelling.spelling_variants(read_table(spark, folder, "documents"), drop_every=31)


def source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return source_divergence.source_divergences(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Byte-level tokens of each document; the tokenizer lies in ``$TOKENIZER_DIR``."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return counting.count_tokens(read_table(spark, folder, "documents"), tokenizer)
