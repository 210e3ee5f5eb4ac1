"""Search terms of texts, as numbers of a bounded vocabulary.

Terms are maximal runs of letters A to Z, digits and characters beyond ASCII; only A to Z are
lower-cased. Query texts (benchmark items, search phrases) are taken in blocks of bounded size, so
that the vocabulary of a block fits every task whatever the number of queries.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.words import text_buffer

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

#: Text bytes split into terms at once; longer texts are taken in parts.
PART_BYTES = 1 << 20

#: Text bytes of the queries that are searched for together.
QUERY_BYTES = 4 << 20


def _term_byte(code: int) -> int:
    char = chr(code)
    return ord(char.lower()) if code >= 0x80 or char.isalnum() else ord(" ")


#: Every byte of UTF-8 text as it appears in a term, or a space where it ends one.
TERM_BYTES = bytes(code if code >= 0x80 else _term_byte(code) for code in range(256))


def count_terms(text: Column) -> Column:
    """Number of terms of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(TERM_PATTERN)), F.lit(0)).cast("long")


def text_terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of one UTF-8 text in order, those of about ``PART_BYTES`` at a time."""
    text = text.translate(TERM_BYTES)
    at = 0
    while at < len(text):
        end = text.find(b" ", at + PART_BYTES)
        end = len(text) if end < 0 else end
        yield text[at:end].split()
        at = end


def numbered_terms(texts: pa.Array, vocabulary: dict[bytes, int]) -> Iterator[tuple[int, np.ndarray]]:
    """(row, numbers of its next terms, -1 for those outside the vocabulary) for all texts that hold terms."""
    data, offsets = text_buffer(texts)
    for row in range(len(texts)):
        for terms in text_terms(data[offsets[row] : offsets[row + 1]].tobytes()):
            if terms:
                yield row, np.fromiter(map(vocabulary.get, terms, repeat(-1)), np.int32, len(terms))


def query_blocks(queries: DataFrame, key: str) -> Iterator[pa.Table]:
    """The rows (``key``, ``text``) in blocks of about ``QUERY_BYTES`` of text; rows of one key share a block."""
    queries = queries.select(key, "text").filter(F.col("text").isNotNull())
    total = queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // QUERY_BYTES)
    for block in range(blocks):
        yield queries.filter(F.pmod(F.xxhash64(key), F.lit(blocks)) == block).toArrow()


def query_terms(block: pa.Table, key: str) -> tuple[pa.Array, list[list[list[bytes]]]]:
    """(distinct keys of a block, each one's texts as lists of terms); texts without terms are left out."""
    keys = block.column(key).combine_chunks().dictionary_encode()
    texts: list[list[list[bytes]]] = [[] for _ in keys.dictionary]
    for number, text in zip(keys.indices.to_pylist(), block.column("text").to_pylist(), strict=True):
        terms = [term for part in text_terms(text.encode()) for term in part]
        if terms and number is not None:
            texts[number].append(terms)
    return keys.dictionary, texts
