"""Benchmark decontamination by MinHash containment search.

A test item of n distinct word shingles is contained in a document when at
least ``threshold`` of them occur there.  At most floor((1 - threshold) * n) may
then be missing, so the item's floor((1 - threshold) * n) + 1 smallest shingle
hashes always include one that the document has.  Items of each size get a
sketch of that length: long enough to miss nothing, short enough to keep the
index small.  Documents whose shingles hit a sketch are candidates, and exact
shingle containment decides.

Words are runs of letters and digits in lower case.  A text of fewer words
than a shingle is one shorter shingle, so such an item is found only in
documents that consist of it.  Null and empty texts contain nothing and are
contained in nothing; equal items each get their own rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sketch rows (a hash and an item id, under 64 bytes in a hash table) up to
# which the index is copied to every executor; a larger one is joined by shuffle.
BROADCAST_ROWS = 1_000_000


def word_shingles(text: Column, width: int) -> Column:
    """Hashes of the word shingles of a text, one per position."""
    words = F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    rolling = lambda h: F.when(F.size(h) >= width, F.transform(
        F.sequence(F.lit(0), F.size(h) - width),
        lambda i: F.xxhash64(*[F.get(h, i + k) for k in range(width)])))
    short = lambda h: F.when(F.size(h) > 0, F.array(F.xxhash64(h))).otherwise(
        F.array().cast("array<bigint>"))
    # the one-element array binds the word hashes to a name, so they are computed once
    return F.flatten(F.transform(F.array(hashes), lambda h: F.coalesce(rolling(h), short(h))))


def _documents(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text").where(F.col("text").isNotNull()).withColumn(
        "_row", F.xxhash64("doc_id", "text"))


def find_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """``doc_id``, ``item_id`` and ``containment`` for every item found in a document."""
    items = (benchmark.select("item_id", F.array_distinct(word_shingles(F.col("text"), width))
                              .alias("_item")).where(F.size("_item") > 0))
    missing = F.floor((1 - threshold) * F.size("_item") + 1e-9).cast("int")
    sketch = items.select("item_id", F.explode(
        F.slice(F.sort_array("_item"), F.lit(1), missing + 1)).alias("_shingle"))
    if sketch.count() <= BROADCAST_ROWS:
        sketch = F.broadcast(sketch)
    rows = _documents(docs)
    candidates = (rows.select("_row", F.explode(word_shingles(F.col("text"), width))
                              .alias("_shingle"))
                  .join(sketch, "_shingle").select("_row", "item_id").distinct())
    shared = F.size(F.array_intersect("_item", word_shingles(F.col("text"), width)))
    return (rows.join(candidates, "_row").join(items, "item_id")
            .select("doc_id", "item_id", (shared / F.size("_item")).alias("containment"))
            .where(F.col("containment") >= threshold).distinct())


def drop_leaks(docs: DataFrame, benchmark: DataFrame, width: int = 5,
               threshold: float = 0.8) -> DataFrame:
    """The documents, with all their columns, that contain no benchmark item."""
    leaked = find_leaks(docs, benchmark, width, threshold).select(
        F.col("doc_id").alias("_leaked")).distinct()
    return docs.join(leaked, docs["doc_id"].eqNullSafe(leaked["_leaked"]), "left_anti")
