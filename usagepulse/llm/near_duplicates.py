"""Near-duplicate classes by BagMinHash signatures and multiset overlap.

A text is a bag of word shingles with their counts.  BagMinHash draws points in
time for every shingle: the unit weights [0, 1), [1, 2), [2, 4), [4, 8) ... are
levels with a Poisson process each, whose rate is the level's width, and a point
counts if it lies below the shingle's weight.  Each point falls on one of the
signature's components, which keeps its earliest point.  Two texts agree in a
component with the probability of their weighted Jaccard similarity.  Only the
points before the time at which all components are filled are drawn, so the work
follows the text's length and not its product with the signature's.

Equal texts are collapsed first, so copies cost one row.  Signatures are cut into
bands, and texts that share a band meet in a bucket.  A task compares all texts of a
bucket by exact multiset overlap and returns only which of them are connected, one
row per text and never all pairs.  A large bucket is dealt to blocks, differently for
each band; each block then sends on leaders that resemble all its texts, and every
two blocks of leaders are compared in the same way.  As 1 - overlap is a metric, the
leaders' overlap also tells which followers of theirs can still be alike; those are
compared too, unless their classes are connected already.  Connected texts form classes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.llm.words import PUNCTUATED, mix, shingles, word_slices
from usagepulse.session import ensure_checkpoint_dir

BANDS, ROWS = 20, 5  # 0.8 alike texts share a band with probability 0.9996
COMPONENTS = BANDS * ROWS
# Texts and bytes of one bucket compared in one task.
BLOCK, BLOCK_BYTES = 2048, 8 << 20
FOLLOW = 0.9  # overlap with a leader that speaks for a text in other blocks
COLUMNS = 4096  # shingles counted at a time
HASH_BITS = np.uint64(44)  # of a shingle's hash, below the row number
LOW = np.uint64((1 << 44) - 1)


def _sorted_bag(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, shingle) codes in order and the count of each."""
    codes = np.sort((rows.astype(np.uint64) << HASH_BITS) | (hashes & LOW))
    first = np.flatnonzero(np.concatenate([[True], codes[1:] != codes[:-1]])) if len(codes) else []
    return codes[first], np.diff(np.append(first, len(codes))) if len(codes) else codes[:0]


def bag_minhash(codes: np.ndarray, weights: np.ndarray, rows: int) -> np.ndarray:
    """Signatures (rows x COMPONENTS) of the bags; zeros for an empty bag."""
    bag = (codes >> HASH_BITS).astype(np.int64)
    total = np.bincount(bag, weights, rows)
    signature = np.zeros((rows, COMPONENTS), np.uint64)
    active, spread = total > 0, np.log(COMPONENTS) + 2
    while active.any():
        limit = np.where(active, spread / np.maximum(total, 1), 0)
        cells, times, points = [], [], []
        start, level = 0, 0
        chosen = np.flatnonzero(active[bag])
        while len(chosen):
            width = max(1, start)
            row, weight = bag[chosen], weights[chosen]
            state, clock, draw = mix(codes[chosen] & LOW, level), np.zeros(len(chosen)), 0
            while len(row):
                draw += 1
                state = mix(state, draw)
                clock = clock - np.log(((state >> np.uint64(11)) + 0.5) / 2**53) / (
                    width * COMPONENTS)
                early = clock < limit[row]
                row, weight, state, clock = row[early], weight[early], state[early], clock[early]
                point = mix(state, -1)
                place = start + (point >> np.uint64(32)) % np.uint64(width)
                below = place < weight
                cells.append((row * COMPONENTS + (point % np.uint64(COMPONENTS)).astype(int))[below])
                times.append(clock[below])
                points.append(point[below])
            start, level = max(1, 2 * start), level + 1
            chosen = chosen[weights[chosen] > start]
        cell, time, point = map(np.concatenate, (cells, times, points))
        earliest = np.full(rows * COMPONENTS, np.inf)
        np.minimum.at(earliest, cell, time)
        won = time == earliest[cell]
        signature.reshape(-1)[cell[won]] = mix(point[won], 3)
        # a bag with an empty component is drawn again over twice the time
        active = active & np.isinf(earliest).reshape(rows, COMPONENTS).any(axis=1)
        spread *= 2
    return signature


def _sign(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in word_slices(batch["text"], PUNCTUATED):
            rows = words.last - words.first
            signature = bag_minhash(*_sorted_bag(*shingles(words, width)), rows)
            banded, bands = signature.reshape(rows, BANDS, ROWS), np.zeros((rows, BANDS), np.uint64)
            for k in range(ROWS):
                bands = mix(bands ^ banded[:, :, k], k)
            bands = mix(bands + np.arange(BANDS, dtype=np.uint64), 5).view(np.int64)
            filled = signature.any(axis=1)
            part = batch.slice(words.first, rows)
            yield pa.record_batch([
                part["doc_id"], part["_text"],
                pa.array([list(b) if f else [] for b, f in zip(bands, filled)],
                         pa.list_(pa.int64())),
                pc.binary_length(part["text"]).cast(pa.int64())],
                ["doc_id", "_text", "bands", "bytes"])


def _bag_keys(texts: pa.Array, width: int) -> np.ndarray:
    """Sorted keys, one per shingle occurrence, with the row number in the high bits."""
    found = []
    for words in word_slices(texts, PUNCTUATED):
        hashes, row = shingles(words, width)
        codes, counts = _sorted_bag(hashes, row + words.first)
        code = np.repeat(codes, counts)
        nth = np.arange(len(code)) - np.repeat(np.cumsum(counts) - counts, counts)
        found.append((code & ~LOW) | (mix((code & LOW) + (nth.astype(np.uint64) << HASH_BITS)) & LOW))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def multiset_overlap(left: pa.Array, right: pa.Array, width: int = 5) -> np.ndarray:
    """Weighted Jaccard similarity of the texts' shingle bags, row by row; 0 without words."""
    count = lambda keys: np.bincount((keys >> HASH_BITS).astype(int), minlength=len(left))
    a, b = _bag_keys(left, width), _bag_keys(right, width)
    shared = count(np.intersect1d(a, b))
    return shared / np.maximum(count(a) + count(b) - shared, 1)


def overlaps(texts: pa.Array, width: int = 5) -> np.ndarray:
    """Weighted Jaccard similarity of every two texts' shingle bags."""
    keys = _bag_keys(texts, width)
    row, n = (keys >> HASH_BITS).astype(int), len(texts)
    size = np.bincount(row, minlength=n)
    _, column, spread = np.unique(keys & LOW, return_inverse=True, return_counts=True)
    place = np.cumsum(spread > 1) - 1  # shingles of one text only are never shared
    row, column = row[spread[column] > 1], place[column[spread[column] > 1]]
    order = np.argsort(column)
    row, column = row[order], column[order]
    shared = np.zeros((n, n), np.float32)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        first, last = np.searchsorted(column, [start, start + COLUMNS])
        held = np.zeros((n, column[last - 1] - start + 1), np.float32)
        held[row[first:last], column[first:last] - start] = 1
        shared += held @ held.T
    np.fill_diagonal(shared, size)
    return shared / np.maximum(size[:, None] + size - shared, 1)


def _roots(linked: np.ndarray) -> np.ndarray:
    """For each row the first row it is connected to."""
    root = np.full(len(linked), -1)
    for k in range(len(linked)):
        reached = np.array([k] if root[k] < 0 else [], int)
        while len(reached):
            root[reached] = k
            reached = np.flatnonzero(linked[reached].any(axis=0) & (root < 0))
    return root


def _connect(rows: pd.DataFrame, width: int, threshold: float) -> pd.DataFrame:
    """Each text of a block with the first text it is connected to.

    In a bucket of several blocks, ``_speaker`` is the leader that speaks for the text,
    ``apart`` its distance from it and ``reach`` the largest distance in the leader's group.
    """
    rows = rows.sort_values("_text")
    alike = overlaps(pa.array(rows["text"], pa.large_string()), width)
    root, several = _roots(alike >= threshold), rows["blocks"].iloc[0] > 1
    speaker, apart = np.full(len(rows), -1), np.zeros(len(rows))
    for k in range(len(rows)) if several else ():
        if speaker[k] < 0:
            follows = (speaker < 0) & (alike[k] >= FOLLOW)
            follows[k] = True
            speaker[follows], apart[follows] = k, 1 - alike[k][follows]
    apart[speaker == np.arange(len(rows))] = 0
    reach = np.zeros(len(rows))
    np.maximum.at(reach, speaker, apart)
    text = rows["_text"].to_numpy()
    found = pd.DataFrame({
        "band": rows["band"].to_numpy(), "_block": rows["_block"].to_numpy(), "_text": text,
        "_leader": text[root], "_speaker": text[speaker] if several else None,
        "apart": apart, "reach": reach[speaker]})
    return found if several else found[root != np.arange(len(rows))]


def _compare_leaders(rows: pd.DataFrame, width: int, threshold: float) -> pd.DataFrame:
    """Connected leaders, and with ``least`` those of which only followers can be alike.

    ``least`` and ``least_other`` are the distances from ``_text`` and ``_leader`` at which
    followers can be alike.
    """
    rows = rows.sort_values("_text")
    alike = overlaps(pa.array(rows["text"], pa.large_string()), width)
    root, text, reach = _roots(alike >= threshold), *(rows[c].to_numpy() for c in ("_text", "reach"))
    block, part = rows["_block"].to_numpy(), rows["_part"].to_numpy()
    beyond = threshold - alike - 1e-6
    open_pairs = ((beyond <= reach[:, None] + reach) & (root[:, None] != root)
                  & (block[:, None] != block))
    if rows["_low"].iloc[0] != rows["_high"].iloc[0]:
        open_pairs &= part[:, None] != part  # the others meet in their own part's task
    one, other = np.nonzero(np.triu(open_pairs))
    moved = np.flatnonzero(root != np.arange(len(rows)))
    none = np.full(len(moved), np.nan)
    return pd.DataFrame({
        "band": rows["band"].iloc[0], "_text": np.concatenate([text[moved], text[one]]),
        "_leader": np.concatenate([text[root[moved]], text[other]]),
        "least": np.concatenate([none, beyond[one, other] - reach[other]]),
        "least_other": np.concatenate([none, beyond[one, other] - reach[one]]),
        "open": np.arange(len(moved) + len(one)) >= len(moved)})


def _compare_followers(rows: pd.DataFrame, width: int, threshold: float) -> pd.DataFrame:
    """The classes of two leaders if any of their followers are alike."""
    sides = [rows["text"][rows["second"] == k].to_list() for k in (False, True)]
    step = BLOCK // 2
    for i in range(0, len(sides[0]), step):
        for j in range(0, len(sides[1]), step):
            left, right = sides[0][i:i + step], sides[1][j:j + step]
            alike = overlaps(pa.array(left + right, pa.large_string()), width)
            if (alike[:len(left), len(left):] >= threshold).any():
                return rows[["_class", "_other_class"]].iloc[:1]
    return rows[["_class", "_other_class"]].iloc[:0]


def _verify(batches: Iterator[pa.RecordBatch], width: int,
            threshold: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            part = batch.slice(start, 256)
            alike = multiset_overlap(part["text"], part["_other"], width) >= threshold
            yield part.select(["_text", "_leader"]).filter(pa.array(alike))


def _components(links: DataFrame) -> DataFrame:
    """``_text`` and ``_class`` (the smallest text key it is connected with) of linked texts."""
    both = links.union(links.select("_leader", "_text")).toDF("_text", "_other").checkpoint()
    labels = both.groupBy("_text").agg(F.least("_text", F.min("_other")).alias("_class"))
    while True:
        labels = labels.checkpoint()
        near = (both.join(labels.withColumnRenamed("_text", "_other"), "_other")
                .groupBy("_text").agg(F.min("_class").alias("_near")))
        nearer = labels.join(near, "_text").select(
            "_text", F.least("_class", "_near").alias("_new"), "_class")
        # follow the new label one step further, which halves the longest path
        step = labels.select(F.col("_text").alias("_new"), F.col("_class").alias("_next"))
        moved = nearer.join(step, "_new").select(
            "_text", F.least("_new", "_next").alias("_new"), "_class").checkpoint()
        labels = moved.select("_text", F.col("_new").alias("_class"))
        if moved.where(F.col("_new") != F.col("_class")).isEmpty():
            return labels


def _keyed(docs: DataFrame, name: str = "_text") -> DataFrame:
    return docs.withColumn(name, F.unhex(F.md5(F.coalesce(F.col("text"), F.lit("")))))


def _blocks(size: str, share: int = 1) -> Column:
    """Blocks for ``size`` texts of ``bytes`` in all, each a ``share``-th of a task's load."""
    return F.greatest(F.ceil(F.col(size) * share / BLOCK),
                      F.ceil(F.col("bytes") * share / BLOCK_BYTES)).cast("int")


def _connected(texts: DataFrame, docs: DataFrame, width: int, threshold: float) -> DataFrame:
    """``_text`` and ``_class`` of linked texts: the components of all similar pairs that met."""
    banded = texts.select("_text", "bytes", F.explode("bands").alias("band"))
    # a group of copies shares most of its bands; buckets of the same texts count once
    shared = (banded.groupBy("band")
              .agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes"),
                   F.bit_xor(F.xxhash64("_text")).alias("_members"),
                   F.min("_text").alias("_text"), F.max("_text").alias("_leader"))
              .where("size > 1").groupBy("size", "_members")
              .agg(F.min(F.struct("band", "bytes", "_text", "_leader")).alias("_one"))
              .select("size", "_one.*").checkpoint())
    two = shared.where("size = 2").select("_text", "_leader")
    met = (banded.select("_text", "band")
           .join(shared.where("size > 2").select("band", _blocks("size").alias("blocks")), "band")
           .checkpoint())
    wanted = (two.select("_text").union(two.select("_leader")).union(met.select("_text")).distinct()
              .join(texts.select("_text", "first_id"), "_text"))
    rows = _keyed(docs.select("doc_id", "text"))
    contents = (rows.join(wanted.withColumnRenamed("_text", "_key"),
                          (F.col("_text") == F.col("_key"))
                          & F.col("doc_id").eqNullSafe(F.col("first_id")), "left_semi")
                .groupBy("_text").agg(F.first("text").alias("text"))).checkpoint()

    first = (met.join(contents, "_text")
             .withColumn("_block", F.pmod(F.xxhash64("_text", "band"), "blocks"))
             .groupBy("band", "_block")
             .applyInPandas(lambda block: _connect(block, width, threshold),
                            "band long, _block long, _text binary, _leader binary, "
                            "_speaker binary, apart double, reach double").checkpoint())
    # leaders of a bucket's blocks: every two parts of them meet in one task
    heads = first.where("_speaker = _text").select("band", "_block", "_text", "reach").join(
        texts.select("_text", "bytes"), "_text")
    parts = heads.groupBy("band").agg(F.count("*").alias("size"), F.sum("bytes").alias("bytes")
                                      ).select("band", _blocks("size", 2).alias("parts"))
    part = F.pmod(F.xxhash64("_text"), "parts").cast("int")
    tiles = (heads.drop("bytes").join(parts, "band")
             .select("band", "_block", "_text", "reach", part.alias("_part"),
                     F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("_other"))
             .withColumn("_low", F.least("_part", "_other"))
             .withColumn("_high", F.greatest("_part", "_other")))
    second = (tiles.join(contents, "_text").groupBy("band", "_low", "_high")
              .applyInPandas(lambda tile: _compare_leaders(tile, width, threshold),
                             "band long, _text binary, _leader binary, least double, "
                             "least_other double, open boolean").checkpoint())

    other = contents.select(F.col("_text").alias("_leader"), F.col("text").alias("_other"))
    pairs = (two.join(contents, "_text").join(other, "_leader")
             .select("_text", "_leader", "text", "_other")
             .mapInArrow(lambda b: _verify(b, width, threshold), "_text binary, _leader binary"))
    near = first.select("_text", "_leader").union(
        second.where("not open").select("_text", "_leader"))
    labels = _components(near.where(F.col("_text") != F.col("_leader")).distinct().union(pairs))

    # followers of leaders whose classes are still apart
    label = lambda name, to: labels.select(F.col("_text").alias(name), F.col("_class").alias(to))
    apart = (second.where("open").join(label("_text", "_class"), "_text", "left")
             .join(label("_leader", "_other_class"), "_leader", "left")
             .withColumn("_class", F.coalesce("_class", "_text"))
             .withColumn("_other_class", F.coalesce("_other_class", "_leader"))
             .where(F.col("_class") != F.col("_other_class")).checkpoint())
    if apart.isEmpty():
        return labels
    side = lambda leader, least, second: F.struct(
        F.col(leader).alias("_speaker"), F.col(least).alias("least"), F.lit(second).alias("second"))
    groups = apart.select("band", F.col("_text").alias("_one"), F.col("_leader").alias("_two"),
                          "_class", "_other_class", F.inline(F.array(
                              side("_text", "least", False), side("_leader", "least_other", True))))
    merged = _components(
        groups.join(first.select("band", "_speaker", "_text", F.col("apart").alias("_apart")),
                    ["band", "_speaker"]).where("_apart >= least")
        .join(contents, "_text").groupBy("band", "_one", "_two")
        .applyInPandas(lambda pair: _compare_followers(pair, width, threshold),
                       "_class binary, _other_class binary")
        .distinct().toDF("_text", "_leader"))
    # a leader may have had no link so far, and so no label
    merged = merged.toDF("_class", "_merged")
    known = labels.union(merged.select("_class", "_class")).distinct()
    return known.join(merged, "_class", "left").select(
        "_text", F.coalesce("_merged", "_class").alias("_class"))


def _classes(docs: DataFrame, width: int, threshold: float) -> tuple[DataFrame, DataFrame]:
    """The rows as (doc_id, _text), and per distinct text its class and representative."""
    ensure_checkpoint_dir(docs.sparkSession)
    signed = (_keyed(docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")))
              .mapInArrow(lambda b: _sign(b, width),
                          docs.select("doc_id").schema.simpleString()[7:-1].replace(":", " ")
                          + ", _text binary, bands array<long>, bytes long").checkpoint())
    texts = signed.groupBy("_text").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies"),
        F.first("bands").alias("bands"), F.first("bytes").alias("bytes")).checkpoint()
    labels = _connected(texts, docs, width, threshold)
    labelled = texts.select("_text", "first_id", "copies").join(labels, "_text", "left").withColumn(
        "_class", F.coalesce("_class", "_text"))
    kept = labelled.groupBy("_class").agg(
        F.min(F.struct(F.col("first_id").isNull(), "first_id", "_text")).alias("_kept"),
        F.sum("copies").alias("class_size"))
    return signed.select("doc_id", "_text"), labelled.join(kept, "_class")


def near_duplicate_classes(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``class_size``.

    ``class_id`` is the smallest document id of the class (null if none has an id).
    Null texts count as empty; empty texts, and texts without words, are alike
    only if they are equal.  Texts of fewer than ``width`` words are one shingle.
    """
    rows, classes = _classes(docs, width, threshold)
    return rows.join(classes.select("_text", F.col("_kept.first_id").alias("class_id"),
                                    "class_size"), "_text").drop("_text")


def drop_near_duplicates(docs: DataFrame, width: int = 5, threshold: float = 0.8) -> DataFrame:
    """One document of each class, with all its columns: the one with the smallest id."""
    _, classes = _classes(docs, width, threshold)
    kept = classes.select(F.col("_kept._text").alias("_key"),
                          F.col("_kept.first_id").alias("_id")).distinct()
    name = "_text" + "_" * max(map(len, docs.columns))  # longer than any column's name
    rows = _keyed(docs, name)
    return (rows.join(kept, (rows[name] == kept["_key"]) & rows["doc_id"].eqNullSafe(kept["_id"]),
                      "left_semi").dropDuplicates(["doc_id", name]).drop(name))
