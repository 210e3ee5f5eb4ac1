"""Removal of passages that repeat within and across documents (substring deduplication).

Every window of ``window`` consecutive words is compared with every other window of the corpus.
Consecutive windows of a document that share a minimiser (the smallest hash of their short word
sequences) travel as one packed string, so a word crosses the network about three times instead
of ``window`` times. Equal windows have equal minimisers and meet in one bucket, where sorting
finds each window's first occurrence. All later occurrences are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.llm.words import (
    hash_words,
    mix64,
    row_slices,
    split_words,
    text_buffer,
    with_document,
)
from isotherm.session import ship_package

#: Words of the sequences whose smallest hash names a window's bucket.
MINIMISER_WORDS = 3

#: Text bytes whose packed strings are combined before they are sent.
PACK_BYTES = 8 << 20

#: Buckets for each shuffle partition, so that their sizes even out.
BUCKETS_PER_PARTITION = 4

#: A document is named by its id and a hash of its text, so rows that share an id stay apart.
RUN = np.dtype([("doc_id", "<i8"), ("text_key", "<i4"), ("start", "<i4"), ("size", "<i4")])

PACKED_SCHEMA = "bucket int, runs binary, strings binary, covered binary"
COVERED_SCHEMA = "doc_id long, text_key int, first_word int, end_word int"


def _columns(table: np.ndarray) -> bytes:
    """Bytes of a structured array, field by field, which compresses far better than row by row."""
    return b"".join(np.ascontiguousarray(table[name]).tobytes() for name in table.dtype.names)


def _rows(data: bytes, dtype: np.dtype) -> np.ndarray:
    table, at = np.empty(len(data) // dtype.itemsize, dtype=dtype), 0
    for name in dtype.names:
        table[name] = np.frombuffer(data, dtype=dtype[name], count=len(table), offset=at)
        at += len(table) * dtype[name].itemsize
    return table


def _window_runs(data, offsets, window):
    """Runs of windows that share a minimiser: (row, first word in the row, windows, bytes from, to, minimiser)."""
    starts, ends, first = split_words(data, offsets)
    counts = np.diff(first)
    rows = np.repeat(np.arange(len(counts)), counts)
    n = len(starts) - window + 1
    if n < 1:
        return None
    hashes = hash_words(data, starts, ends)
    smallest = hashes[: len(hashes) - MINIMISER_WORDS + 1].copy()
    for k in range(1, MINIMISER_WORDS):
        smallest *= np.uint64(0x9E3779B97F4A7C15)
        smallest += hashes[k : len(hashes) - MINIMISER_WORDS + 1 + k]
    mix64(smallest)
    left, span = window - MINIMISER_WORDS + 1, 1
    while span < left:  # smallest[i] covers `span` sequences; overlapping halves double that
        step = min(span, left - span)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        span += step
    whole = np.flatnonzero(rows[:n] == rows[window - 1 :])  # windows within one document
    if not len(whole):
        return None
    value = smallest[whole]
    new = np.ones(len(whole), dtype=bool)
    new[1:] = (value[1:] != value[:-1]) | (whole[1:] != whole[:-1] + 1)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(whole)))
    begin = whole[at]
    row = rows[begin]
    return row, begin - first[row], length, starts[begin], ends[begin + length + window - 2], value[at]


def _pack(window: int, buckets: int):
    """Arrow batches of (doc_id, text_key, text) to packed strings per bucket and repeats found on the way."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            if not batch.num_rows:
                continue
            batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending"), ("text_key", "ascending")]))
            whole, offsets = text_buffer(batch.column("text"))
            ids, keys = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("doc_id", "text_key"))
            for lo, hi in row_slices(offsets, PACK_BYTES):
                data = whole[offsets[lo] : offsets[hi]]
                runs = _window_runs(data, offsets[lo : hi + 1] - offsets[lo], window)
                if runs is None:
                    continue
                row, start, length, begin, end, value = runs
                text, seen, kept, strings, repeats = data.tobytes(), {}, [], [], []
                for i, (a, b) in enumerate(zip(begin.tolist(), end.tolist(), strict=True)):
                    string = text[a:b]
                    earlier = seen.setdefault(string, i)
                    if earlier == i:
                        kept.append(i)
                        strings.append(string)
                    else:
                        repeats.append((i, earlier))
                table = np.empty(len(row), dtype=RUN)
                table["doc_id"], table["text_key"] = ids[lo + row], keys[lo + row]
                table["start"], table["size"] = start, end - begin
                covered = np.zeros(0, dtype=RUN)
                if repeats:
                    later, earlier = np.array(repeats).T
                    place = table[["doc_id", "text_key", "start"]]
                    later = later[place[later] != place[earlier]]  # a repeated row is the same place
                    covered = table[later]
                    covered["size"] = length[later] + window - 1
                kept = np.array(kept)
                bucket = (mix64(value[kept].copy()) % np.uint64(buckets)).astype(np.int32)
                order = np.argsort(bucket, kind="stable")
                cuts = np.flatnonzero(np.diff(bucket[order], prepend=-1, append=buckets))
                groups = [order[a:b] for a, b in zip(cuts[:-1], cuts[1:], strict=True)]
                names = [int(bucket[g[0]]) for g in groups]
                found = [compress(_columns(c)) for c in np.array_split(covered, len(groups))]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(names, pa.int32()),
                        pa.array([compress(_columns(table[kept[g]])) for g in groups], pa.binary()),
                        pa.array([compress(b"".join([strings[i] for i in g])) for g in groups], pa.binary()),
                        pa.array(found, pa.binary()),
                    ],
                    names=["bucket", "runs", "strings", "covered"],
                )

    return pack


def _repeats(window: int):
    """One bucket's packed strings to the word ranges whose windows occur earlier in the corpus."""

    def repeats(table: pa.Table) -> pa.Table:
        expand = zstandard.ZstdDecompressor().decompress
        columns = {c: [expand(x) for x in table.column(c).to_pylist()] for c in ("runs", "strings", "covered")}
        known = np.concatenate([_rows(x, RUN) for x in columns["covered"]])
        runs = np.concatenate([_rows(x, RUN) for x in columns["runs"]])
        data = np.frombuffer(b"".join(columns.pop("strings")), dtype=np.uint8)
        offsets = np.append(0, np.cumsum(runs["size"], dtype=np.int64))
        starts, ends, first = split_words(data, offsets)
        hashes = hash_words(data, starts, ends)
        n = np.diff(first) - window + 1  # windows of each run
        run = np.repeat(np.arange(len(runs)), n)
        within = np.arange(len(run)) - np.repeat(np.cumsum(n) - n, n)
        at = first[run] + within
        key, check = np.zeros(len(at), dtype=np.uint64), np.zeros(len(at), dtype=np.uint64)
        for k in range(window):  # two independent hashes: 128 bits name a window
            word = hashes[at + k]
            key = key * np.uint64(0x9E3779B97F4A7C15) + word
            check = (check ^ word) * np.uint64(0xC2B2AE3D27D4EB4F)
            check ^= check >> np.uint64(31)
        order = np.argsort(key)
        same = key[order[1:]] == key[order[:-1]]
        shared = np.zeros(len(at), dtype=bool)
        shared[order[1:][same]] = True
        shared[order[:-1][same]] = True
        pick = np.flatnonzero(shared)
        doc, text, start = (runs[c][run[pick]] for c in ("doc_id", "text_key", "start"))
        start = start + within[pick]
        order = np.lexsort((start, text, doc, check[pick], key[pick]))
        pick, doc, text, start = pick[order], doc[order], text[order], start[order]
        new = np.ones(len(pick), dtype=bool)
        new[1:] = (key[pick[1:]] != key[pick[:-1]]) | (check[pick[1:]] != check[pick[:-1]])
        head = np.flatnonzero(new)[np.cumsum(new) - 1]
        later = (doc != doc[head]) | (text != text[head]) | (start != start[head])
        late = np.sort(pick[later])  # in the order of runs, so neighbours join into ranges
        joined = np.ones(len(late), dtype=bool)
        joined[1:] = (late[1:] != late[:-1] + 1) | (run[late[1:]] != run[late[:-1]])
        begin = late[joined]
        count = np.diff(np.append(np.flatnonzero(joined), len(late)))
        owner = runs[run[begin]]
        first_word = np.concatenate([known["start"], owner["start"] + within[begin]])
        length = np.concatenate([known["size"], count + window - 1])
        return pa.table(
            {
                "doc_id": np.concatenate([known["doc_id"], owner["doc_id"]]),
                "text_key": np.concatenate([known["text_key"], owner["text_key"]]),
                "first_word": first_word.astype(np.int32),
                "end_word": (first_word + length).astype(np.int32),
            }
        )

    return repeats


LEFT_OVER = (
    T.StructType().add("text", T.StringType()).add("n_words", T.LongType()).add("n_removed", T.LongType())
)


@F.pandas_udf(LEFT_OVER)
def _without(texts: pd.Series, firsts: pd.Series, ends: pd.Series) -> pd.DataFrame:
    """Texts without the words of the given ranges."""
    rows = []
    for text, begin, end in zip(texts, firsts, ends, strict=True):
        words = text.encode().split() if text else []
        kept, at = [], 0
        if begin is not None:
            for a, b in sorted(zip(begin, end, strict=True)):
                if a > at:
                    kept += words[at:a]
                at = max(at, b)
        kept = kept + words[at:] if at else words
        rows.append((b" ".join(kept).decode(), len(words), len(words) - len(kept)))
    return pd.DataFrame(rows, columns=["text", "n_words", "n_removed"])


def repeated_ranges(docs: DataFrame, window: int = 20) -> DataFrame:
    """Word ranges of documents (doc_id, text_key, first_word, end_word) whose windows also start earlier."""
    spark = docs.sparkSession
    ship_package(spark)
    buckets = BUCKETS_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    packed = docs.select(_order_id(), _text_key(), "text").mapInArrow(_pack(window, buckets), PACKED_SCHEMA)
    return packed.groupBy("bucket").applyInArrow(_repeats(window), COVERED_SCHEMA)


def _order_id():
    return F.coalesce(F.col("doc_id"), F.lit(2**63 - 1)).cast("long").alias("doc_id")


def _text_key():
    return F.hash("text").alias("text_key")


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove each word covered by a window of ``window`` words that also starts earlier in the corpus.

    "Earlier" means in a document with a smaller ``doc_id``, or further up in the same document.
    Windows are judged on the input, not on what is left of it. Returns ``document``,
    ``kept_text`` (the remaining words joined by single spaces), ``n_words`` and ``n_removed``.

    Null, empty and shorter texts lose nothing; a null text gives an empty ``kept_text``. Rows
    without an id come last in the order and count as one document. A row that occurs twice is
    one document and is not a repeat of itself. Of rows that share an id but not the text, each
    is judged on its own.
    """
    ranges = (
        repeated_ranges(docs, window)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_list("first_word").alias("firsts"), F.collect_list("end_word").alias("ends"))
        .select(F.struct("doc_id", "text_key").alias("key"), "firsts", "ends")
    )
    keyed = with_document(docs, F.struct(_order_id(), _text_key()).alias("key"))
    return (
        keyed.join(ranges, "key", "left")
        .select("document", _without("document.text", "firsts", "ends").alias("left_over"))
        .select(
            "document",
            F.col("left_over.text").alias("kept_text"),
            F.col("left_over.n_words").alias("n_words"),
            F.col("left_over.n_removed").alias("n_removed"),
        )
    )
