"""Spelling variants: words one letter apart, grouped under their frequent form.

The search is PartEnum.  A word's letters, with repeats, are a binary vector: one place
for its first ``e``, one for its second, and so on.  One edit changes at most two places.
The places are dealt to ``PARTS`` parts, so two words one edit apart agree on all parts
but two; each word has one signature for every choice of the parts left out.  One edit
also leaves either the first or the last letters alone, so a signature is joined once
with each of them, which splits the large groups of words made of the same letters.
Words that share a signature are then compared exactly.

A word's form is the most frequent word near it, if it is ``ratio`` times as frequent;
following forms leads to its root.  Frequencies grow by ``ratio`` with each step, so the
number of steps is known beforehand.

Null and empty texts have no words; repeated rows count again.
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.llm.words import mix

LETTERS = "A-Za-zÀ-ÿ"
PARTS = 4


def lower_ascii(word: Column) -> Column:
    """``word`` with only A-Z in lower case."""
    return F.when(F.length(word) == F.octet_length(word), F.lower(word)).otherwise(
        F.translate(word, string.ascii_uppercase, string.ascii_lowercase))


def misspelled(doc_id: Column, word: Column, every: int) -> Column:
    """``word``, without one letter where the checksum of document and word is a multiple
    of ``every``; the checksum also chooses the letter."""
    check = F.crc32(F.concat(F.coalesce(doc_id.cast("string"), F.lit("")), F.lit(":"), word))
    place = (check % F.length(word)).cast("int")
    shorter = F.concat(F.substr(word, F.lit(1), place), F.substr(word, place + 2))
    return F.when(check % every == 0, shorter).otherwise(word)


def count_words(docs: DataFrame, min_length: int, min_count: int, drop_every: int | None
                ) -> DataFrame:
    """``word`` and ``n`` of the words of at least ``min_length`` letters."""
    run = F.regexp_extract_all("text", F.lit(f"[{LETTERS}]{{{min_length},}}"), F.lit(0))
    words = docs.select("doc_id", F.explode(run).alias("word")).select(
        "doc_id", lower_ascii(F.col("word")).alias("word"))
    if drop_every:
        words = words.select(misspelled(F.col("doc_id"), F.col("word"), drop_every).alias("word"))
    return (words.where(F.length("word") >= min_length).groupBy("word")
            .agg(F.count("*").alias("n")).where(F.col("n") >= min_count))


def signatures(words: list[str], min_length: int) -> np.ndarray:
    """One row of signatures per word; words one edit apart share one at least."""
    length = np.array([len(w) for w in words], np.int64)
    code = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).astype(np.uint64)
    row = np.repeat(np.arange(len(words)), length)
    order = np.lexsort((code, row))
    letter = code[order]
    fresh = np.flatnonzero((np.diff(letter, prepend=0) != 0) | (np.diff(row, prepend=-1) != 0))
    repeat = np.arange(len(letter)) - np.repeat(fresh, np.diff(np.append(fresh, len(letter))))
    place = mix(letter << np.uint64(32) | repeat.astype(np.uint64))
    part = (place >> np.uint64(40)) % np.uint64(PARTS)
    sums = np.zeros((len(words), PARTS), np.uint64)
    np.add.at(sums, (row, part.astype(np.int64)), mix(place, 1))
    total = sums.sum(1, dtype=np.uint64)

    first = np.cumsum(length) - length
    head, tail = min_length // 2, min_length - min_length // 2
    ends = [sum(mix(code[at + k], k + 2) for k in range(size))
            for at, size in ((first, head), (first + length - tail, tail))]
    return np.stack([mix(total - sums[:, i] - sums[:, j], 4 * i + j) + mix(end, 50 + side)
                     for i, j in combinations(range(PARTS), 2)
                     for side, end in enumerate(ends)], 1)


def near_words(words: DataFrame, min_length: int) -> DataFrame:
    """``word``, ``near`` and ``near_n``: every ordered pair of words one edit apart."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = signatures(batch["word"].to_pylist(), min_length)
                row = pa.array(np.repeat(np.arange(len(batch)), found.shape[1]))
                yield pa.record_batch([pa.array(found.ravel().view(np.int64)),
                                       batch["word"].take(row), batch["n"].take(row)],
                                      ["signature", "word", "n"])

    signed = words.mapInArrow(sign, "signature long, word string, n long")
    other = signed.toDF("signature", "near", "near_n")
    pairs = signed.join(other, "signature").where(
        (F.col("word") < F.col("near"))
        & (F.levenshtein("word", "near", 1) == 1)).drop("signature").distinct()
    return pairs.select(F.inline(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"),
                 F.col("n").alias("near_n")))))


def follow_forms(forms: DataFrame, steps: int) -> DataFrame:
    """``word`` and ``root`` from ``word`` and ``form``: the end of each chain of forms.

    Every join doubles the length of the steps taken.
    """
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(max(steps, 1)))):
        onward = roots.select(F.col("word").alias("root"), F.col("root").alias("_onward"))
        roots = roots.join(onward, "root", "left").select(
            "word", F.coalesce("_onward", "root").alias("root"))
    return roots


def spelling_variants(docs: DataFrame, min_length: int = 7, min_count: int = 2, ratio: int = 10,
                      drop_every: int | None = None) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word.

    ``min_length`` is 2 at least.  ``drop_every`` first plants spelling errors: about one
    in so many pairs of document and word loses a letter.
    """
    words = count_words(docs, min_length, min_count, drop_every).checkpoint()
    most = words.agg(F.max("n")).first()[0] or 1
    likeliest = F.min_by(F.struct(F.col("near").alias("form"), F.col("near_n").alias("form_n")),
                         F.struct(-F.col("near_n"), "near"))
    near = (near_words(words, min_length).groupBy("word")
            .agg(F.count("*").alias("n_near"), likeliest.alias("_form")))
    linked = (words.join(near, "word", "left")
              .withColumn("_form", F.when(F.col("_form.form_n") >= ratio * F.col("n"),
                                          F.col("_form")))
              .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
                      "_form.form", "_form.form_n").checkpoint())
    steps = int(math.log(max(most / min_count, 1), ratio)) + 1
    roots = follow_forms(linked.where(F.col("form").isNotNull()), steps)
    return linked.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
