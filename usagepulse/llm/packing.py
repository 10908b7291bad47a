"""Sum-of-squares packing of token sequences into fixed windows.

Each document becomes token ids with an end mark.  Full windows are cut off
long documents; the remaining piece is placed online.  A level array counts the
partly filled windows at each fill; a piece goes to the fill that leaves the
smallest sum of squared counts, which keeps a few windows open at many different
fills, so that most pieces find an exact fit.  When a partition's rows end, the
windows still open are joined end to end and cut anew, so at most one window of
a partition is padded.

Every partition packs its own rows in their order: there is no shuffle, the
state is a few windows, and a repeated task gives the same windows.  Null texts
count as empty (the end mark alone), and repeated rows are packed repeatedly.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame

CACHED = 400_000
LATIN = re.compile("[!-~\u00a1-\u00ff]+")
# characters that str.split() takes for white space and the tokenizer does not
SPLIT_ONLY = "\x1c\x1d\x1e\x1f"
SCHEMA = ("doc_id long, start long, length long, ids_crc32 long, doc_tokens long, "
          "sequence_id long, offset long")


class WordTokenizer:
    """Ids as little-endian 32-bit bytes from a tokenizer that drops white space.

    Such a tokenizer never joins characters across white space, so a text's ids are
    those of its words in a row.  Ids are kept for the first ``CACHED`` words and for
    as many of the pieces into which the tokenizer's own pattern splits lower-case
    words; the frequent ones soon come, and rare words are encoded each time.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            steps = json.load(file)["pre_tokenizer"]["pretokenizers"]
        self.pattern = regex.compile(steps[0]["pattern"]["Regex"])
        self.words: dict[str, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.asarray(e.ids, "<u4").tobytes()
                for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, known: dict[str, bytes], texts: list[str], ids: list[bytes]) -> dict:
        """The ids by text, also kept in ``known`` as long as it has room."""
        new = dict(zip(texts, ids))
        if len(known) < CACHED:
            known.update(new)
        return new

    def _new_words(self, words: list[str]) -> list[bytes]:
        # outside Latin-1 the tokenizer's normalisation can differ from lower()
        plain = [LATIN.fullmatch(w) is not None and "<|" not in w for w in words]
        split = [self.pattern.findall(w.lower()) if p else [w] for w, p in zip(words, plain)]
        missing = list({piece for pieces in split for piece in pieces}.difference(self.pieces))
        new = self._learn(self.pieces, missing, self._encode(missing))
        return [b"".join([new.get(x) or self.pieces[x] for x in pieces]) for pieces in split]

    def ids(self, text: str) -> bytes:
        if any(c in text for c in SPLIT_ONLY):
            return self._encode([text])[0]
        words = text.split()
        ids = list(map(self.words.get, words))
        if None in ids:
            missing = list({w for w, found in zip(words, ids) if found is None})
            new = self._learn(self.words, missing, self._new_words(missing))
            ids = [new[w] if found is None else found for w, found in zip(words, ids)]
        return b"".join(ids)


@lru_cache(maxsize=1)
def _tokenizer(path: str) -> WordTokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return WordTokenizer(path)


class SquareSumPacker:
    """Open windows by fill, and the choice of the fill for the next piece."""

    def __init__(self, window: int):
        self.window = window
        self.levels = np.zeros(window + 1, np.int64)  # open windows at each fill
        self.open: dict[int, list[list]] = defaultdict(list)

    def place(self, piece, size: int) -> list | None:
        """Put a piece of ``size`` below the window into one; return a window that is full."""
        fills = self.levels[:self.window - size + 1]
        # change of the sum of squares when a window moves from fill f to f + size;
        # a full window leaves the array, and fill 0 stands for a new window
        change = 1 - 2 * fills
        change[0] = 0
        after = self.levels[size:self.window + 1]
        change[:self.window - size] += 1 + 2 * after[:-1]
        change[1:][fills[1:] == 0] = np.iinfo(np.int64).max
        fill = int(change.argmin())
        content = self.open[fill].pop() if fill else []
        self.levels[fill] -= fill > 0
        content.append(piece)
        if fill + size == self.window:
            return content
        self.levels[fill + size] += 1
        self.open[fill + size].append(content)
        return None

    def rest(self) -> Iterator:
        """The pieces of all open windows, fullest first."""
        for fill in sorted(self.open, reverse=True):
            for content in self.open[fill]:
                yield from content


def _pack(batches: Iterator[pa.RecordBatch], path: str, window: int,
          end: int) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(path), SquareSumPacker(window)
    mark = np.asarray([end], "<u4").tobytes()
    sequence = TaskContext.get().partitionId() << 33
    rows: list[tuple] = []

    def close(pieces: list) -> None:
        nonlocal sequence
        offset = 0
        for doc, start, ids, tokens in pieces:
            length = len(ids) // 4
            rows.append((doc, start, length, zlib.crc32(ids), tokens, sequence, offset))
            offset += length
        sequence += 1

    def flush() -> pa.RecordBatch:
        columns = zip(*rows) if rows else [[]] * 7
        batch = pa.record_batch([pa.array(c, pa.int64()) for c in columns],
                                [f.split()[0] for f in SCHEMA.split(", ")])
        rows.clear()
        return batch

    for batch in batches:
        for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
            ids = tokenizer.ids(text.as_py() or "") + mark
            tokens, full = len(ids) // 4, len(ids) // 4 // window * window
            for start in range(0, full, window):
                close([(doc, start, ids[4 * start:4 * (start + window)], tokens)])
            if full < tokens:
                done = packer.place((doc, full, ids[4 * full:], tokens), tokens - full)
                if done:
                    close(done)
        yield flush()
    current, room = [], window
    for doc, start, ids, tokens in packer.rest():
        while ids:
            taken = ids[:4 * room]
            current.append((doc, start, taken, tokens))
            ids, start, room = ids[4 * room:], start + len(taken) // 4, room - len(taken) // 4
            if not room:
                close(current)
                current, room = [], window
    if current:
        close(current)
    yield flush()


def pack_documents(docs: DataFrame, tokenizer_file: str, window: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """One row per piece: which ids of which document lie where in which window.

    ``tokenizer_file`` is a word-based tokenizer that drops white space; ``end_id``
    closes every document.  ``start`` counts the document's ids before the piece,
    ``doc_tokens`` all of them, ``ids_crc32`` covers the ids as little-endian 32-bit
    numbers.  Windows are padded up to ``window``.
    """
    return docs.select("doc_id", "text").mapInArrow(
        lambda batches: _pack(batches, tokenizer_file, window, end_id), SCHEMA)
