"""SpotSigs fingerprints: chains of content words that follow common words.

Common words (``COMMON``) are spread over running text and rarely change, so they
anchor signatures: the hash of the ``CHAIN`` content words after each anchor.  A
text's fingerprint is its set of signatures, written as hex, eight digits each, in
order.  Where ``GAP`` words in a row hold no common word (tables, lists, other
languages), every further word is an anchor, and so is the start of a text; a text
of common words only treats them as content.  Words are runs of letters and digits
in lower case; a text without words, or null, has an empty fingerprint.

Two fingerprints are as alike as their sets' Jaccard similarity, 1 for two empty
ones.  ``similar_fingerprints`` finds the classes of similar ones: sets are
partitioned by length, since only sets of similar length can be alike, and within
these partitions meet at their rarest signatures before the sets are compared.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagepulse.llm.near_duplicates import (_blocks as task_parts, _components as connected_classes,
                                            _roots as connected_roots, overlaps)
from usagepulse.llm.words import PUNCTUATED, mix, word_slices
from usagepulse.session import ensure_checkpoint_dir

# Articles, pronouns, prepositions and auxiliaries of English, German, French, Spanish.
COMMON = """
a an and are as at be by for from has have he in is it its not of on or that the their they this
to was were will with you
auf das dem den der des die ein eine er es für ich im ist mit nicht sich sie und von zu
au ce dans de des du elle en est et il la le les ne nous par pas pour que qui sur un une
al con del el ella en es la las lo los no para pero por que se su un una y
"""
CHAIN = 3
GAP = 8
_ROW = np.uint64(32)


def _common_hashes() -> np.ndarray:
    return np.unique(next(word_slices(pa.array([COMMON]), PUNCTUATED)).hashes)


def spot_signatures(texts: pa.Array) -> np.ndarray:
    """Sorted codes of all signatures: the row number above 32 bits, a signature below."""
    common, found = _common_hashes(), [np.zeros(0, np.uint64)]
    for words in word_slices(texts, PUNCTUATED):
        hashes, count = words.hashes, np.diff(words.bounds)
        if not len(hashes):
            continue
        row, place = np.repeat(np.arange(len(count)), count), np.arange(len(hashes))
        start = words.bounds[:-1][row]
        anchor = np.isin(hashes, common)
        content = ~anchor
        content |= np.bincount(row, content, len(count))[row] == 0
        last = np.maximum(np.maximum.accumulate(np.where(anchor, place, -1)), start)
        spot = np.flatnonzero(anchor | (place - last > GAP) | (place == start))
        chain, chain_row = hashes[content], row[content]
        # the first content word after the anchor; the first word of a text is its own anchor
        after = np.cumsum(content)[spot] - (content & (place == start))[spot]
        total, whole = np.zeros(len(spot), np.uint64), np.ones(len(spot), bool)
        for k in range(CHAIN):
            at = np.minimum(after + k, len(chain) - 1)
            inside = (after + k < len(chain)) & (chain_row[at] == row[spot])
            total = mix(total + np.where(inside, chain[at], np.uint64(0)), k)
            whole &= inside
        keep = whole | (place == start)[spot]
        found.append(((row[spot][keep] + words.first).astype(np.uint64) << _ROW)
                     | (total[keep] >> _ROW))
    return np.unique(np.concatenate(found))


def likeness(left: np.ndarray, right: np.ndarray, rows: int) -> np.ndarray:
    """Jaccard similarity of two columns of signature sets, row by row."""
    count = lambda codes: np.bincount((codes >> _ROW).astype(int), minlength=rows)
    shared = count(np.intersect1d(left, right, assume_unique=True))
    either = count(left) + count(right) - shared
    return np.where(either == 0, 1.0, shared / np.maximum(either, 1))


def _written(codes: np.ndarray, rows: int) -> pa.Array:
    ends = np.searchsorted(codes, np.arange(rows + 1, dtype=np.uint64) << _ROW)
    text = codes.astype(np.uint32).astype(">u4").tobytes().hex()
    return pa.array([text[8 * a:8 * b] for a, b in zip(ends[:-1], ends[1:])], pa.string())


def fingerprint_texts(rows: DataFrame, text: str, *others: str) -> DataFrame:
    """Replace text columns by fingerprints and compare them.

    Column ``c`` becomes ``c_fingerprint``; every other text also gets
    ``near_c``, its likeness to the first.  All further columns stay.
    """
    texts, kept = (text, *others), [c for c in rows.columns if c not in (text, *others)]

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 512):
                part = batch.slice(start, 512)
                n = part.num_rows
                codes = {c: spot_signatures(part[c]) for c in texts}
                yield pa.record_batch(
                    [*[part[c] for c in kept], *[_written(codes[c], n) for c in texts],
                     *[pa.array(likeness(codes[text], codes[c], n)) for c in others]],
                    [*kept, *[f"{c}_fingerprint" for c in texts], *[f"near_{c}" for c in others]])

    schema = rows.select(*kept, *[F.lit("").alias(f"{c}_fingerprint") for c in texts],
                         *[F.lit(0.0).alias(f"near_{c}") for c in others]).schema
    return rows.mapInArrow(compute, schema)


def _link(rows: pd.DataFrame, threshold: float) -> pd.DataFrame:
    """Each fingerprint of a tile with the first one that it is connected to."""
    rows = rows.sort_values("_text")
    # each signature as a word, so that a set's overlap is that of its words
    words = rows["fingerprint"].str.replace("(.{8})", r"\1 ", regex=True)
    root = connected_roots(overlaps(pa.array(words, pa.large_string()), 1) >= threshold)
    moved, key = root != np.arange(len(rows)), rows["_text"].to_numpy()
    return pd.DataFrame({"_text": key[moved], "_leader": key[root[moved]]})


def similar_fingerprints(prints: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Every distinct ``fingerprint`` with its ``representative``, the least of its class.

    Fingerprints are of one class if a chain of pairs with a likeness of ``threshold``
    or more connects them.  Null and empty fingerprints are left out.  A set of n
    signatures can only reach the threshold with one that holds some of its
    n - ceil(threshold * n) + 1 rarest, and with one of its own or the next length class.
    A bucket of sets with such a signature is compared inside tasks, in pairs of parts
    if it is large, and hands on one link per set and not all pairs.
    """
    ensure_checkpoint_dir(prints.sparkSession)
    sets = (prints.select("fingerprint").where(F.length("fingerprint") > 0).distinct()
            .select("fingerprint", F.unhex(F.md5("fingerprint")).alias("_text"),
                    F.length("fingerprint").alias("bytes"),
                    (F.length("fingerprint") / 8).cast("int").alias("n")).checkpoint())
    each = sets.select("_text", "n", "bytes", F.explode(F.regexp_extract_all(
        "fingerprint", F.lit("(.{8})"), F.lit(1))).alias("spot"))
    # a set's own signatures, the rarest in the table first
    ranked = (each.join(each.groupBy("spot").agg(F.count("*").alias("uses")), "spot")
              .groupBy("_text", "n", "bytes")
              .agg(F.sort_array(F.collect_list(F.struct("uses", "spot"))).alias("spots")))
    length_class = F.floor(F.log("n") / -math.log(threshold) + 1e-9)
    rare = F.slice("spots", F.lit(1), F.col("n") - F.ceil(F.col("n") * threshold - 1e-9)
                   .cast("int") + 1)["spot"]
    placed = (ranked.select("_text", "bytes", length_class.alias("own"), F.explode(rare).alias("spot"))
              .select("_text", "bytes", "spot", F.explode(F.array("own", F.col("own") + 1))
                      .alias("length_class"))).checkpoint()
    # near copies share most of their rare signatures; buckets of the same sets count once
    buckets = (placed.groupBy("spot", "length_class")
               .agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"),
                    F.bit_xor(F.xxhash64("_text")).alias("_members"))
               .where("size > 1").groupBy("size", "_members")
               .agg(F.min(F.struct("spot", "length_class", "bytes")).alias("_one"))
               .select("size", "_one.*")
               .select("spot", "length_class", task_parts("size", 2).alias("parts")))
    part = F.pmod(F.xxhash64("_text"), "parts").cast("int")
    tiles = (placed.drop("bytes").join(buckets, ["spot", "length_class"])
             .select("spot", "length_class", "_text", part.alias("_part"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_other"))
             .join(sets.select("_text", "fingerprint"), "_text"))
    links = (tiles.groupBy("spot", "length_class", F.least("_part", "_other").alias("_low"),
                           F.greatest("_part", "_other").alias("_high"))
             .applyInPandas(lambda tile: _link(tile, threshold), "_text binary, _leader binary"))
    labels = connected_classes(links.distinct())
    classes = sets.join(labels, "_text", "left").select(
        "fingerprint", F.coalesce("_class", "_text").alias("_class"))
    least = classes.groupBy("_class").agg(F.min("fingerprint").alias("representative"))
    return classes.join(least, "_class").select("fingerprint", "representative")
