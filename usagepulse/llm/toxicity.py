"""Toxicity scores from class-conditional Kneser-Ney models.

Two bigram models, one of toxic and one of ordinary texts, are counted from
labelled documents.  Each discounts its own counts and gives the freed mass to a
lower order: bigrams back off to words, words to a continuation distribution (in
how many contexts a word occurs) that both classes share.  An expression whose class
counts could well be chance (a likelihood-ratio test below ``SURE``) takes the
shared counts in both models, so rare expressions do not sway the result.  A text's
evidence is the difference of its two log-likelihoods per word, and a logistic
curve, fitted on labelled documents that were not counted, turns it into a score.

The models are fitted on at most ``sample_rows`` labelled documents, drawn by a
hash of their id, equal texts once; every document is scored.  Words are runs of letters and digits
in lower case.  Null and empty texts have no evidence and get the curve's value at
zero.  A document labelled both ways counts as toxic; rows without id or label are
not learned from.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.llm.words import PUNCTUATED, Words, mix, word_slices

DISCOUNT = 0.75
MIN_COUNT = 4  # words and bigrams seen less often only count towards the backoff
SURE = 15.0  # G statistic, about one chance in 10,000


def _pairs(words: Words) -> np.ndarray:
    """Hash of each word with the one before it in its text (0 before the first)."""
    before = np.concatenate([np.zeros(1, np.uint64), words.hashes[:-1]])[:len(words.hashes)]
    heads = words.bounds[:-1][np.diff(words.bounds) > 0]
    before[heads] = 0
    return mix(before, 1) ^ words.hashes


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of a class each bigram occurs; a bigram also names its word."""
    for batch in batches:
        toxic = np.asarray(batch["toxic"])
        for words in word_slices(batch["text"], PUNCTUATED):
            row = np.repeat(np.arange(words.first, words.last), np.diff(words.bounds))
            pairs = _pairs(words)
            # a phrase that one text repeats counts once
            once = np.unique(mix(pairs, 2) + row.astype(np.uint64), return_index=True)[1]
            label, names = toxic[row[once]].astype(bool), words.hashes[once]
            pair, at, seen = np.unique(pairs[once], return_index=True, return_inverse=True)
            yield pa.record_batch([
                pa.array(pair.view(np.int64)), pa.array(names[at].view(np.int64)),
                pa.array(np.bincount(seen[label], minlength=len(pair))),
                pa.array(np.bincount(seen[~label], minlength=len(pair)))],
                ["pair", "word", "toxic", "ordinary"])


class ToxicityModel:
    """Log-likelihood ratios of frequent words and bigrams, and the logistic curve."""

    def __init__(self, pairs: DataFrame):
        counts = [F.sum("toxic").alias("toxic"), F.sum("ordinary").alias("ordinary")]
        words = pairs.groupBy("word").agg(F.count("*").alias("contexts"), *counts)
        frequent = F.col("toxic") + F.col("ordinary") >= MIN_COUNT
        # both tables are bounded by the sample's words divided by MIN_COUNT
        word = words.where(frequent).orderBy("word").toPandas()
        pair = (pairs.where(frequent).toPandas().merge(word, on="word", suffixes=("", "_word"))
                .sort_values("pair"))
        total = words.agg(F.sum("contexts"), F.sum("toxic"), F.sum("ordinary"),
                          F.sum((F.col("toxic") > 0).cast("int")).alias("toxic_types"),
                          F.sum((F.col("ordinary") > 0).cast("int")).alias("ordinary_types")).first()
        contexts, tokens = total[0] or 1, {"toxic": total[1] or 1, "ordinary": total[2] or 1}
        types = {"toxic": total[3] or 0, "ordinary": total[4] or 0}
        kept = lambda n: np.maximum(n - DISCOUNT, 0)
        chance = {c: kept(word[c]) / n + DISCOUNT * types[c] / n * word["contexts"] / contexts
                  for c, n in tokens.items()}
        self.words, self.word_ratio = self._table(word, "word", chance, tokens)
        # joint bigram chances: a class's own count, else its word's share of the pooled mass
        place = np.searchsorted(word["word"], pair["word"])
        share = (pair["toxic"] + pair["ordinary"]) / (pair["toxic_word"] + pair["ordinary_word"])
        joint = {c: kept(pair[c]) / n + DISCOUNT * share * chance[c].to_numpy()[place]
                 for c, n in tokens.items()}
        self.pairs, self.pair_ratio = self._table(pair, "pair", joint, tokens)
        self.curve = np.zeros(3)

    @staticmethod
    def _table(counts, key: str, chance: dict, tokens: dict) -> tuple[np.ndarray, np.ndarray]:
        """Keys, in order, and log ratios of the expressions whose classes surely differ."""
        both = counts["toxic"] + counts["ordinary"]
        test = sum(2 * counts[c] * np.log(np.maximum(counts[c], 1e-9)
                                          / (both * n / sum(tokens.values())))
                   for c, n in tokens.items())
        sure = (test >= SURE).to_numpy()
        ratio = np.log(chance["toxic"] / chance["ordinary"])
        return counts[key].to_numpy()[sure], ratio.to_numpy()[sure]

    def _look_up(self, keys: np.ndarray, table: np.ndarray, values: np.ndarray,
                 default) -> np.ndarray:
        if not len(table):
            return np.zeros(len(keys)) + default
        at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
        return np.where(table[at] == keys, values[at], default)

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Per text: the ratio per word, and per square root of the word count."""
        found = np.zeros((len(texts), 2))
        for words in word_slices(texts, PUNCTUATED):
            ratio = self._look_up(words.hashes.view(np.int64), self.words, self.word_ratio, 0.0)
            ratio = self._look_up(_pairs(words).view(np.int64), self.pairs, self.pair_ratio, ratio)
            count = np.diff(words.bounds)
            total = np.diff(np.concatenate([[0.0], np.cumsum(ratio)])[words.bounds])
            found[words.first:words.last] = np.stack(
                [total / np.maximum(count, 1), total / np.sqrt(np.maximum(count, 1))], 1)
        return found

    def fit_curve(self, evidence: np.ndarray, toxic: np.ndarray) -> None:
        """Logistic regression by Newton steps with a small ridge."""
        x = np.column_stack([np.ones(len(evidence)), evidence])
        for _ in range(50):
            p = self._logistic(x @ self.curve)
            slope = x.T @ (toxic - p) - 1e-2 * self.curve
            bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(3)
            self.curve = self.curve + np.clip(np.linalg.solve(bend, slope), -5, 5)

    @staticmethod
    def _logistic(x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(x, -30, 30)))

    def score(self, texts: pa.Array) -> np.ndarray:
        return self._logistic(self.curve[0] + self.evidence(texts) @ self.curve[1:])


def fit(docs: DataFrame, labels: DataFrame, learned: Column, sample_rows: int = 20_000
        ) -> ToxicityModel:
    """Fit on the labelled documents for which ``learned``, a condition on ``doc_id``, holds."""
    order = F.xxhash64("doc_id")
    sample = (labels.where(learned & F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
              .groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
              .orderBy(order, "doc_id").limit(sample_rows))
    rows = (docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
            .groupBy("text").agg(F.max("toxic").alias("toxic"), F.min("doc_id").alias("doc_id"))
            .withColumn("_fold", F.pmod(order, F.lit(4))))
    counted = rows.where("_fold > 0").select("text", "toxic").mapInArrow(
        _count, "pair long, word long, toxic long, ordinary long")
    pairs = counted.groupBy("pair").agg(
        F.first("word").alias("word"), F.sum("toxic").alias("toxic"),
        F.sum("ordinary").alias("ordinary")).persist()
    model = ToxicityModel(pairs)
    pairs.unpersist()

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = model.evidence(batch["text"]).T
            yield pa.record_batch([pa.array(a), pa.array(b), batch["toxic"]], ["a", "b", "toxic"])

    held = rows.where("_fold = 0").select("text", "toxic").mapInArrow(
        weigh, "a double, b double, toxic int").toPandas()
    model.fit_curve(held[["a", "b"]].to_numpy(), held["toxic"].to_numpy())
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([batch["doc_id"], pa.array(model.score(batch["text"]))],
                                  ["doc_id", "score"])
    return docs.select("doc_id", "text").mapInArrow(scored, "doc_id long, score double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = 0.3) -> DataFrame:
    """The documents, with all their columns, that score below ``threshold``."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(model.score(batch["text"]) < threshold))

    return docs.mapInArrow(keep, docs.schema)
