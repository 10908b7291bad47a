"""Log-likelihood of whole documents under a gated recurrent language model.

The softmax is factored by class: a word's probability is that of its class, given
all words before it, times its share of the class.  The ``FREQUENT`` most common
words have classes found by k-means over the words that precede them; all others
share one class, and the end of a text is a class of its own.  A gated recurrent
unit reads the classes and predicts the next one.  It is trained in numpy by
truncated backpropagation: its state is carried from window to window while
gradients stop at the window's edge.

Everything is learned from every training document.  Frequent words are looked up in
a bounded table inside the tasks, all others are joined by shuffle.  The words that
precede each frequent word are counted by a Spark aggregation.  The recurrent unit is
trained in ``ROUNDS``: in each, every task goes on from the same weights over its own
share of the documents, and the weights are averaged by the tokens read.  Documents are scored whole, many side by side, each from its first word
to its end with its state carried along.

Words are what stands between ASCII white space, A-Z in lower case.  Null texts count
as empty: one token, the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from usagepulse.llm.words import word_slices
from usagepulse.session import ensure_checkpoint_dir

FREQUENT = 1 << 16
CLASSES = 96  # of frequent words; the rest and the end come on top
REST, END = CLASSES, CLASSES + 1
HIDDEN = 32
CONTEXTS = 48  # most frequent words that are told apart before a word
WINDOW, STREAMS, MOST_STREAMS = 24, 64, 256
ROUNDS = 4
LEAST_STEPS = 75  # in a round; few documents are read more often
TASK_TOKENS = 1 << 18  # fewer than this do not get a training task of their own
END_HASH = np.uint64(0x5D1F_0E2A_77C3_91B5)


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens, each text closed by ``END_HASH``, and where each text begins."""
    found, counts = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for words in word_slices(texts):
        found.append(np.insert(words.hashes, words.bounds[1:], END_HASH))
        counts.append(np.diff(words.bounds) + 1)
    return np.concatenate(found), np.cumsum(np.concatenate(counts))


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        word, n = np.unique(_tokens(batch["text"])[0], return_counts=True)
        yield pa.record_batch([pa.array(word.view(np.int64)), pa.array(n)], ["word", "n"])


class Vocabulary:
    """Frequent words in hash order, their counts and classes, and the corpus totals."""

    def __init__(self, counts: DataFrame):
        self.tokens, self.distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)),
                                                F.count("*")).first()
        top = counts.orderBy(F.desc("n"), "word").limit(FREQUENT).toPandas().sort_values("word")
        self.words, self.counts = top["word"].to_numpy(np.int64), top["n"].to_numpy(np.int64)
        self.classes = np.zeros(len(top), np.int16)

    def place(self, hashes: np.ndarray) -> np.ndarray:
        """Index of each word in the table, -1 for words outside it."""
        if not len(self.words):
            return np.full(len(hashes), -1)
        keys = hashes.view(np.int64)
        at = np.minimum(np.searchsorted(self.words, keys), len(self.words) - 1)
        return np.where(self.words[at] == keys, at, -1)

    def contexts(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """How often each of the most frequent words, or any other, precedes each word."""
        leading = np.full(len(self.words) + 1, CONTEXTS)
        leading[np.argsort(-self.counts)[:CONTEXTS]] = np.arange(len(self.words))[:CONTEXTS]
        found = np.zeros(len(self.words) * (CONTEXTS + 1), np.int64)
        for batch in batches:
            at = self.place(_tokens(batch["text"])[0])
            for step in (1, 2, 3):
                now, before = at[step:], at[:-step]
                cell = now * (CONTEXTS + 1) + leading[before]
                cells, n = np.unique(cell[now >= 0], return_counts=True)
                found[cells] += n
        cells = np.flatnonzero(found)
        yield pa.record_batch([pa.array(cells, pa.int32()), pa.array(found[cells])], ["cell", "n"])

    def group(self, training: DataFrame, rounds: int = 12) -> None:
        """Classes by k-means over the most frequent words that precede each word."""
        counted = (training.mapInArrow(self.contexts, "cell int, n long")
                   .groupBy("cell").agg(F.sum("n").alias("n")).orderBy("cell").toArrow())
        profile = np.zeros((len(self.words), CONTEXTS + 1), np.float32)
        profile.reshape(-1)[counted["cell"].to_numpy()] = counted["n"].to_numpy()
        profile = np.sqrt(profile / np.maximum(profile.sum(1, keepdims=True), 1))
        profile *= np.sqrt(1 - 1 / (1 + profile.sum(1, keepdims=True)))
        order = np.argsort(-self.counts)
        single = order[:CLASSES // 2]  # the most frequent words are classes of their own
        others = order[CLASSES // 2:]
        self.classes[single] = np.arange(len(single))
        if len(others):
            seeds = others[:CLASSES - CLASSES // 2]
            centres = profile[seeds].copy()
            for _ in range(rounds):
                near = (profile[others] @ centres.T - (centres**2).sum(1) / 2).argmax(1)
                size = np.bincount(near, minlength=len(centres))
                total = np.zeros_like(centres)
                np.add.at(total, near, profile[others])
                centres = np.where(size[:, None] > 0, total / np.maximum(size, 1)[:, None], centres)
            self.classes[others] = CLASSES // 2 + near
        end = self.place(np.array([END_HASH]))[0]
        if end >= 0:
            self.classes[end] = END

    def class_of(self, at: np.ndarray) -> np.ndarray:
        return np.where(at >= 0, np.append(self.classes, REST)[at], REST)

    def shares(self) -> tuple[np.ndarray, float]:
        """log10 share of each frequent word in its class; log10 total of the class of the rest."""
        smoothed = self.counts + 0.5
        total = np.bincount(self.classes, smoothed, CLASSES + 2)
        rest = self.tokens - self.counts.sum() + 0.5 * (self.distinct - len(self.words) + 1)
        return np.log10(smoothed / total[self.classes]), math.log10(rest)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


class RecurrentUnit:
    """A gated recurrent unit over classes with a softmax over the next class."""

    def __init__(self, seed: int = 1):
        draw, n = np.random.default_rng(seed), CLASSES + 2
        normal = lambda *shape: (draw.standard_normal(shape) * 0.1).astype(np.float32)
        self.weights = {"read": normal(n, 3 * HIDDEN), "state": normal(HIDDEN, 3 * HIDDEN),
                        "out": normal(HIDDEN, n), "bias": np.zeros(n, np.float32)}

    def step(self, seen: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        read, old = self.weights["read"][seen], state @ self.weights["state"]
        gates = _sigmoid(read[:, :2 * HIDDEN] + old[:, :2 * HIDDEN])
        keep, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
        new = np.tanh(read[:, 2 * HIDDEN:] + reset * old[:, 2 * HIDDEN:])
        return new + keep * (state - new), (seen, state, old, keep, reset, new)

    def log_chances(self, state: np.ndarray) -> np.ndarray:
        logits = state @ self.weights["out"] + self.weights["bias"]
        logits -= logits.max(1, keepdims=True)
        return logits - np.log(np.exp(logits).sum(1, keepdims=True))

    def _window(self, classes: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients over one window; classes[:, t] predicts classes[:, t + 1]."""
        grads, steps = {k: np.zeros_like(w) for k, w in self.weights.items()}, []
        read = []
        for t in range(classes.shape[1] - 1):
            # after the end of a text the state starts anew
            state = state * (classes[:, t] != END)[:, None]
            state, made = self.step(classes[:, t], state)
            error = np.exp(self.log_chances(state))
            error[np.arange(len(error)), classes[:, t + 1]] -= 1
            steps.append((made, state, error / error.shape[0]))
        back = np.zeros_like(state)
        for (seen, before, old, keep, reset, new), after, error in reversed(steps):
            grads["out"] += after.T @ error
            grads["bias"] += error.sum(0)
            back = back + error @ self.weights["out"].T
            to_new = back * (1 - keep) * (1 - new**2)
            to_keep = back * (before - new) * keep * (1 - keep)
            to_reset = to_new * old[:, 2 * HIDDEN:] * reset * (1 - reset)
            read.append((seen, np.concatenate([to_keep, to_reset, to_new], 1)))
            to_old = np.concatenate([to_keep, to_reset, to_new * reset], 1)
            grads["state"] += before.T @ to_old
            back = (back * keep + to_old @ self.weights["state"].T) * (seen != END)[:, None]
        seen, errors = map(np.concatenate, zip(*read))
        grads["read"] = (np.arange(CLASSES + 2)[:, None] == seen).astype(np.float32) @ errors
        return grads, state

    def train(self, classes: np.ndarray, turn: int, rate: float = 0.005) -> None:
        """Adam over parallel streams of one long class sequence, in round ``turn``."""
        count = min(max(STREAMS, len(classes) // (WINDOW * LEAST_STEPS)), MOST_STREAMS)
        length = (len(classes) - 1) // count
        if length < 1:
            return
        streams = np.stack([classes[k * length:(k + 1) * length + 1] for k in range(count)])
        moments = {k: (np.zeros_like(w), np.zeros_like(w)) for k, w in self.weights.items()}
        starts, count = range(0, length, WINDOW), 0
        passes = max(1, LEAST_STEPS // len(starts))
        for _ in range(passes):
            state = np.zeros((len(streams), HIDDEN), np.float32)
            for start in starts:
                count += 1
                grads, state = self._window(streams[:, start:start + WINDOW + 1], state)
                speed = rate * (1 - (turn + count / (passes * len(starts) + 1)) / ROUNDS)
                for name, grad in grads.items():
                    grad = np.clip(grad, -1, 1)
                    mean, square = moments[name]
                    mean += 0.1 * (grad - mean)
                    square += 0.01 * (grad**2 - square)
                    self.weights[name] -= speed * (mean / (1 - 0.9**count)) / (
                        np.sqrt(square / (1 - 0.99**count)) + 1e-6)

    def score(self, classes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """log10 probability of every text's class sequence, all texts side by side."""
        lengths = np.diff(bounds)
        order = np.argsort(-lengths, kind="stable")
        first, total = bounds[:-1][order], np.zeros(len(order))
        running = np.searchsorted(-lengths[order], -np.arange(lengths.max(initial=0)), "left")
        state = np.zeros((len(order), HIDDEN), np.float32)
        seen = np.full(len(order), END)
        for t, n in enumerate(running):
            state, _ = self.step(seen[:n], state[:n])
            seen = classes[first[:n] + t]
            total[:n] += self.log_chances(state)[np.arange(n), seen]
        result = np.zeros(len(order))
        result[order] = total / math.log(10)
        return result


def _average(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for all: the tokens read and the weights averaged by them."""
    tokens, total = 0, 0.0
    for batch in batches:
        for n, weights in zip(batch["tokens"].to_pylist(), batch["weights"].to_pylist()):
            tokens, total = tokens + n, total + n * np.frombuffer(weights, np.float64)
    if tokens:
        yield pa.record_batch([pa.array([tokens]), pa.array([(total / tokens).tobytes()])],
                              ["tokens", "weights"])


def train_unit(training: DataFrame, vocabulary: Vocabulary) -> RecurrentUnit:
    """A recurrent unit trained on every document, each in one of the rounds."""
    unit = RecurrentUnit()
    tasks = max(1, vocabulary.tokens // TASK_TOKENS)
    for turn in range(ROUNDS):
        def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            classes = np.concatenate([np.zeros(0, np.int16), *(
                vocabulary.class_of(vocabulary.place(_tokens(b["text"])[0])).astype(np.int16)
                for b in batches)])
            unit.train(classes, turn)
            flat = np.concatenate([w.ravel() for w in unit.weights.values()]).astype(np.float64)
            yield pa.record_batch([pa.array([len(classes)]), pa.array([flat.tobytes()])],
                                  ["tokens", "weights"])

        schema = "tokens long, weights binary"
        share = training.where(F.pmod(F.xxhash64("doc_id"), F.lit(ROUNDS)) == turn).select("text")
        learned = (share.coalesce(tasks).mapInArrow(learn, schema)
                   .repartition(16).mapInArrow(_average, schema).toArrow())
        for batch in _average(learned.to_batches()):
            flat, start = np.frombuffer(batch["weights"][0].as_py(), np.float64), 0
            for name, old in unit.weights.items():
                unit.weights[name] = flat[start:start + old.size].reshape(old.shape).astype(np.float32)
                start += old.size
    return unit


def score_documents(docs: DataFrame, learned: Column) -> DataFrame:
    """Per document: token counts, a unigram base score and the model's log10 probability.

    ``learned``, a condition on ``doc_id``, selects the training documents.  The base
    score adds 0.5 to every count and leaves room for one unseen word.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    rows = docs.select("doc_id", "text")
    training = rows.where(learned)
    counts = (training.select("text").mapInArrow(_count, "word long, n long")
              .groupBy("word").agg(F.sum("n").alias("n")).checkpoint())
    vocabulary = Vocabulary(counts)
    vocabulary.group(training.select("text"))
    unit = train_unit(training, vocabulary)
    shares, rest = vocabulary.shares()
    known = np.log10(vocabulary.counts + 0.5)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hashes, bounds = _tokens(batch["text"])
            at = vocabulary.place(hashes)
            outside = at < 0
            # every text has a token, so no range is empty
            total = lambda values: np.add.reduceat(values, bounds[:-1], dtype=values.dtype
                                                   if values.dtype != bool else np.int64)
            others = np.concatenate([[0], np.cumsum(outside)])[bounds]
            yield pa.record_batch([
                batch["doc_id"], pa.array(np.diff(bounds)), pa.array(total(~outside)),
                pa.array(total(np.where(outside, 0, np.append(known, 0)[at]))),
                pa.array(unit.score(vocabulary.class_of(at), bounds)
                         + total(np.where(outside, -rest, np.append(shares, 0)[at]))),
                pa.ListArray.from_arrays(pa.array(others, pa.int32()),
                                         pa.array(hashes[outside].view(np.int64)))],
                ["doc_id", "n_tokens", "n_known", "logs", "score", "others"])

    scored = rows.mapInArrow(
        score, "doc_id long, n_tokens long, n_known long, logs double, score double, "
               "others array<long>").withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    joined = (scored.select("_row", F.explode("others").alias("word")).join(counts, "word", "left")
              .groupBy("_row").agg(F.count("n").alias("_known"),
                                   F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("_logs")))
    room = math.log10(vocabulary.tokens + 0.5 * (vocabulary.distinct + 1))
    more = F.coalesce("_logs", F.lit(0.0))
    return scored.join(joined, "_row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + F.coalesce("_known", F.lit(0))).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + more - F.col("n_tokens") * room).alias("base_score"),
        (F.col("score") + more).alias("score"))
