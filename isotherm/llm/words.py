"""Vectorised word tables over the UTF-8 buffers of Arrow string columns.

Words are maximal runs of bytes other than the ASCII white space 0x20 and 0x09 to 0x0D. All
functions work on whole column slices at once, so the cost per document is a few array
operations instead of a Python loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = np.zeros(256, dtype=bool)
SPACES[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Text bytes hashed at once; its 64-bit work arrays stay within a core's cache share.
HASH_BLOCK = 1 << 18


def with_document(docs: DataFrame, *columns: Column) -> DataFrame:
    """The input row as one struct column named ``document``, followed by ``columns``."""
    return docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("document"), *columns)


def join_documents(docs: DataFrame, key: Column, results: DataFrame, *columns: Column) -> DataFrame:
    """``document``, ``columns`` of the input row and the columns of the row of ``results`` with its ``key``, if any.

    The struct is built after the join, so that columns nobody selects from it are not shuffled.
    """
    names = [f"_{i}" for i in range(len(docs.columns))]
    flat = docs.select(*[docs[c].alias(n) for c, n in zip(docs.columns, names, strict=True)], key.alias("key"), *columns)
    joined = flat.join(results, "key", "left")
    document = F.struct(*[F.col(n).alias(c) for c, n in zip(docs.columns, names, strict=True)])
    return joined.select(document.alias("document"), *joined.columns[len(names) + 1 :])


def count_words(text: Column) -> Column:
    """Number of words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD_PATTERN)), F.lit(0)).cast("long")


def mix64(x: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers (a multiply and xor-shift finaliser), in place."""
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def text_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of a string or binary column; null counts as empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64, count=len(texts) + 1, offset=8 * texts.offset)
    if data is None or not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_slices(offsets: np.ndarray, most_bytes: int) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most_bytes`` of text each, one row at least."""
    row, n = 0, len(offsets) - 1
    while row < n:
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + most_bytes, side="right")) - 1)
        yield row, end
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(first byte of each word, byte after each word, index of each row's first word and the total)."""
    if not len(data):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(len(offsets), dtype=np.int64)
    inside = ~SPACES[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    edges = np.unique(offsets)
    begins[edges[edges < len(data)]] = inside[edges[edges < len(data)]]
    ends[edges[edges > 0] - 1] = inside[edges[edges > 0] - 1]
    starts = np.flatnonzero(begins)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word: the sum of scrambled (byte, place in the word) pairs, scrambled again."""
    out = np.empty(len(starts), dtype=np.uint64)
    word = 0
    while word < len(starts):
        base = starts[word]
        last = max(word + 1, int(np.searchsorted(ends, base + HASH_BLOCK, side="right")))
        size = int(ends[last - 1] - base)
        length = ends[word:last] - starts[word:last]
        inside = ~SPACES[data[base : base + size]]
        place = np.arange(length.sum(), dtype=np.int64) - np.repeat(np.cumsum(length) - length, length)
        pairs = (place.astype(np.uint64) << np.uint64(8)) + data[base : base + size][inside] + np.uint64(1)
        pairs *= np.uint64(0x9E3779B97F4A7C15)
        pairs ^= pairs >> np.uint64(29)
        pairs *= np.uint64(0xBF58476D1CE4E5B9)
        pairs ^= pairs >> np.uint64(32)
        out[word:last] = np.add.reduceat(pairs, np.cumsum(length) - length)
        word = last
    return mix64(out)
