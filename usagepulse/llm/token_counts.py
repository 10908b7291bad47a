"""Exact token counts of whole texts, however long.

A huge text is encoded in overlapping chunks, with offsets.  Two encodings that
both begin a word (a piece from which the tokenizer builds tokens) at the same
character agree from there on, because how a text is split depends only on what
follows.  So the counts are spliced at such a common boundary inside the overlap;
boundaries close to the earlier chunk's end are left out, since the cut may have
made them.  Where no boundary agrees, the overlap is doubled, and in the end the
chunk itself: a text without any boundary is encoded in one piece.

Other texts are counted by their words with the white space before them: white space
after another character always begins a new word.  The counts of the first ``CACHED``
words are kept; a word that ends in unusual white space sends its text to the
tokenizer as a whole.

Null and empty texts have no tokens; repeated rows are counted repeatedly.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHUNK = 1 << 15  # characters of a chunk; longer texts are spliced
OVERLAP = 1 << 8
# characters before a chunk's end where the cut can still show: more than the
# longest special token, and more than a split pattern looks ahead
UNSETTLED = 64
CACHED = 400_000
WORD = re.compile(r"[ \t\r\n]*[^ \t\r\n]+|[ \t\r\n]+")


class TokenCounter:
    """Counts tokens as ``tokenizer`` gives them, without added special tokens.

    The tokenizer must split texts by a pattern that does not look back, as
    byte-level tokenizers do.  Special strings inside a text are handled as the
    tokenizer's settings say.
    """

    def __init__(self, tokenizer, chunk: int = CHUNK, overlap: int = OVERLAP):
        self.tokenizer, self.chunk, self.overlap = tokenizer, chunk, overlap
        self.known: dict[str, int] = {}

    def _lengths(self, texts: list[str]) -> list[int]:
        return list(map(len, self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)))

    def _word_starts(self, text: str, first: int, last: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Where words start in ``text[first:last]``: character, tokens before it, all tokens."""
        encoded = self.tokenizer.encode(text[first:last], add_special_tokens=False)
        word = np.array(encoded.word_ids, np.int64)
        place = np.flatnonzero(np.diff(word, prepend=-1))
        offsets = encoded.offsets
        return first + np.array([offsets[k][0] for k in place], np.int64), place, len(word)

    def spliced(self, text: str) -> int:
        """Tokens of a text of any length, from overlapping chunks."""
        size, overlap = self.chunk, self.overlap
        first, last = 0, min(size, len(text))
        starts, before, tokens = self._word_starts(text, first, last)
        total = counted = 0  # tokens so far, and those of this chunk that lie before them
        while last < len(text):
            if overlap >= last - first:  # nothing in this chunk agrees: take a longer one
                size, overlap = 2 * size, self.overlap
                last = min(first + size, len(text))
                starts, before, tokens = self._word_starts(text, first, last)
                continue
            begin, end = last - overlap, min(last - overlap + size, len(text))
            next_starts, next_before, next_tokens = self._word_starts(text, begin, end)
            settled = starts[(starts > begin) & (starts <= last - UNSETTLED)]
            common = np.intersect1d(settled, next_starts)
            if not len(common):
                overlap *= 2
                continue
            total += int(before[np.searchsorted(starts, common[0])]) - counted
            counted = int(next_before[np.searchsorted(next_starts, common[0])])
            first, last, size, overlap = begin, end, self.chunk, self.overlap
            starts, before, tokens = next_starts, next_before, next_tokens
        return total + tokens - counted

    def counts(self, texts: list[str]) -> list[int]:
        """Tokens of every text."""
        words = [WORD.findall(text) if len(text) <= self.chunk else None for text in texts]
        new = list({w for found in words if found for w in found if w not in self.known})
        sizes = dict(zip(new, self._lengths(new)))
        for word in new:
            # such white space may belong to the white space that follows
            if word[-1] not in " \t\r\n" and (word[-1].isspace() or word[-1] == "\u180e"):
                sizes[word] = None
        if len(self.known) < CACHED:
            self.known.update(sizes)
        totals = []
        for text, found in zip(texts, words):
            if found is None:
                totals.append(self.spliced(text))
                continue
            each = [sizes[w] if w in sizes else self.known[w] for w in found]
            totals.append(self._lengths([text])[0] if None in each else sum(each))
        return totals


@lru_cache(maxsize=1)
def _counter(path: str) -> TokenCounter:
    from tokenizers import Tokenizer
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one worker per core
    return TokenCounter(Tokenizer.from_file(path))


def _count(batches: Iterator[pa.RecordBatch], path: str, rows: int = 256
           ) -> Iterator[pa.RecordBatch]:
    counter = _counter(path)
    for batch in batches:
        texts = pc.fill_null(batch["text"], "")
        totals = [n for k in range(0, len(texts), rows)
                  for n in counter.counts(texts.slice(k, rows).to_pylist())]
        yield pa.record_batch([batch["doc_id"], batch["n_bytes"], pa.array(totals, pa.int64())],
                              ["doc_id", "n_bytes", "n_tokens"])
    counter.known.clear()  # Spark keeps the worker for later stages


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` and whether they are over ``limit``."""
    sized = docs.select("doc_id", "text", F.coalesce(F.octet_length("text"), F.lit(0))
                        .cast("long").alias("n_bytes"))
    counted = sized.mapInArrow(lambda batches: _count(batches, tokenizer_file),
                               "doc_id long, n_bytes long, n_tokens long")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
