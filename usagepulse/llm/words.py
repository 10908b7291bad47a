"""Word hashes of whole columns of text, computed from Arrow's string buffers.

Words are runs of bytes that are not separators; ASCII letters are compared in
lower case.  A word's hash is a polynomial over its bytes modulo 2**64, taken
from one running sum over the buffer, so no Python object is made per word.
Texts are handled in slices of about ``SLICE`` bytes (one text at least), which
bounds the working memory.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE = 1 << 20
WHITE_SPACE = bytes([0x20, *range(0x09, 0x0E)])
# ASCII characters that are neither letters nor digits
PUNCTUATED = bytes(b for b in range(128) if not chr(b).isalnum())
_BASE = 0x9E3779B97F4A7C15 | 1


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """A well-mixed 64-bit hash of 64-bit values."""
    with np.errstate(over="ignore"):
        x = values + np.uint64((seed * 0x9E3779B97F4A7C15 + 0x632BE59BD9B4E019) % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


@lru_cache(maxsize=2)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    base, inverse = np.uint64(_BASE), np.uint64(pow(_BASE, -1, 2**64))
    with np.errstate(over="ignore"):
        return tuple(np.multiply.accumulate(np.concatenate(
            [np.ones(1, np.uint64), np.full(size, b, np.uint64)])) for b in (base, inverse))


@lru_cache(maxsize=4)
def _tables(separators: bytes) -> tuple[np.ndarray, np.ndarray]:
    value = mix(np.arange(256, dtype=np.uint64), 7)
    value[ord("A"):ord("Z") + 1] = value[ord("a"):ord("z") + 1]
    inside = np.ones(256, bool)
    inside[list(separators)] = False
    return value, inside


class Words(NamedTuple):
    """The words of rows ``first`` to ``last`` (exclusive) of a column."""

    first: int
    last: int
    hashes: np.ndarray  # one per word, row after row
    bounds: np.ndarray  # where each row's words begin in hashes, and the end


def word_slices(texts: pa.Array, separators: bytes = WHITE_SPACE) -> Iterator[Words]:
    """The words of every text, slice by slice; null texts have none."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    value, inside = _tables(separators)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + SLICE, "right")) - 1)
        part = data[offsets[first]:offsets[last]]
        rows = offsets[first:last + 1] - offsets[first]
        filled = inside[part]
        starts = filled.copy()
        starts[1:] &= ~filled[:-1]
        heads = rows[:-1][rows[:-1] < rows[1:]]
        starts[heads] = filled[heads]
        ends = filled
        ends[:-1] &= ~filled[1:] | starts[1:]
        begin, end = np.flatnonzero(starts), np.flatnonzero(ends)
        powers, inverse = _powers(max(SLICE, 1 << int(len(part)).bit_length()))
        with np.errstate(over="ignore"):
            total = np.cumsum(value[part] * powers[:len(part)], dtype=np.uint64)
            before = np.where(begin > 0, total[begin - 1], np.uint64(0)) if len(begin) else total[:0]
            hashes = mix((total[end] - before) * inverse[begin])
        yield Words(first, last, hashes, np.searchsorted(begin, rows))
        first = last


def shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row (from ``words.first``) of every run of ``width`` words.

    A row of fewer words gives one shorter shingle, a row without words none.
    """
    counts = np.diff(words.bounds)
    row = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words.hashes)) - words.bounds[:-1][row]
    weights = mix(np.arange(width, dtype=np.uint64), 11) | np.uint64(1)
    n = len(words.hashes)
    total = np.zeros(n, np.uint64)
    left = counts[row] - place
    with np.errstate(over="ignore"):
        for k in range(min(width, n)):
            part = words.hashes[k:] * weights[k]
            part[left[:n - k] <= k] = 0
            total[:n - k] += part
    keep = (left >= width) | (place == 0)
    return mix(total[keep]), row[keep]
