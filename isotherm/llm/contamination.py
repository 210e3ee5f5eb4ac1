"""Benchmark passages in a corpus, found in a distributed positional inverted index.

The corpus is indexed in segments of about a million terms. A segment lists, for each term that
occurs in a benchmark item, its positions in the segment's documents. Every window of consecutive
item terms is looked up from its rarest term on: the positions of a term, less its place in the
window, are the starts at which the window may occur, and the lists of the other terms are
intersected with them in order of rarity. With a tolerance, terms may be some places off theirs.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from isotherm.llm.terms import count_terms, numbered_terms, query_blocks, query_terms
from isotherm.llm.words import join_documents
from isotherm.session import materialize, ship_package

#: Terms of a segment, about.
SEGMENT_TERMS = 1 << 20

#: Possible occurrences that are checked at once.
STARTS = 1 << 20

SEGMENT_SCHEMA = (
    "doc_ids array<long>, text_keys array<int>, first_terms array<long>, begins array<int>, "
    "terms array<int>, counts array<int>, positions array<int>"
)
FOUND_SCHEMA = "doc_id long, text_key int, item {item}, first_term long, end_term long, phrase boolean"


class Windows(NamedTuple):
    """Distinct windows, a row each: terms and their places, rarest first, and the items that contain the window.

    Shorter windows repeat their rarest term. ``owners[first_owner[i] : first_owner[i + 1]]`` are the items of window i.
    """

    terms: np.ndarray
    places: np.ndarray
    first_owner: np.ndarray
    owners: np.ndarray


def item_windows(texts: list[list[np.ndarray]], window: int, frequency: np.ndarray) -> Windows:
    """All windows of the items' texts; a text of fewer terms is one window."""
    rows, owners = [], []
    for item, numbered in enumerate(texts):
        for terms in numbered:
            size = min(window, len(terms))
            found = np.full((len(terms) - size + 1, window), -1)
            found[:, :size] = np.lib.stride_tricks.sliding_window_view(terms, size)
            rows.append(found)
            owners.append(np.full(len(found), item))
    rows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    pairs = np.unique(np.stack([which.ravel(), np.concatenate(owners)]), axis=1)
    rarity = np.where(rows < 0, np.iinfo(np.int64).max, frequency[rows])
    places = np.argsort(rarity, axis=1, kind="stable")
    terms = np.take_along_axis(rows, places, axis=1)
    spare = terms < 0
    terms, places = np.where(spare, terms[:, :1], terms), np.where(spare, places[:, :1], places)
    return Windows(terms, places, np.searchsorted(pairs[0], np.arange(len(rows) + 1)), pairs[1])


def _index(vocabulary: dict[bytes, int], overlap: int, gap: int):
    """Documents to segments of the index. Parts of a long text share ``overlap`` terms; ``gap`` places divide texts."""

    def segment(parts: list[tuple[int, int, int, np.ndarray]]) -> pa.RecordBatch:
        doc_ids, text_keys, first_terms, numbers = zip(*parts, strict=True)
        sizes = np.array([len(x) for x in numbers])
        begins = gap + np.cumsum(sizes + gap) - sizes - gap
        terms = np.concatenate(numbers)
        positions = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(len(terms))
        positions = positions[terms >= 0]
        terms = terms[terms >= 0]
        order = np.argsort(terms, kind="stable")
        listed, counts = np.unique(terms, return_counts=True)
        values = [doc_ids, text_keys, first_terms, begins, listed, counts, positions[order]]
        types = [pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]
        names = ["doc_ids", "text_keys", "first_terms", "begins", "terms", "counts", "positions"]
        lists = [pa.ListArray.from_arrays([0, len(v)], pa.array(v, t)) for v, t in zip(values, types, strict=True)]
        return pa.RecordBatch.from_arrays(lists, names=names)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, held = [], 0
        for batch in batches:
            ids, keys = batch.column("doc_id").to_pylist(), batch.column("text_key").to_pylist()
            last, end, tail = -1, 0, np.zeros(0, np.int32)
            for row, numbers in numbered_terms(batch.column("text"), vocabulary):
                if row != last:
                    last, end, tail = row, 0, tail[:0]
                end += len(numbers)
                numbers = np.concatenate([tail, numbers])
                parts.append((ids[row], keys[row], end - len(numbers), numbers))
                tail = numbers[max(0, len(numbers) - overlap) :]
                held += len(numbers)
                if held >= SEGMENT_TERMS:
                    yield segment(parts)
                    parts, held = [], 0
        if parts:
            yield segment(parts)

    return index


def find_windows(index: np.ndarray, windows: Windows, tolerance: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(window, first position, last position, whether each term is in its place) of all occurrences.

    ``index`` holds the postings in order, term * 2**32 + position.
    """
    lows = np.searchsorted(index, windows.terms[:, 0] << 32)
    sizes = np.searchsorted(index, (windows.terms[:, 0] + 1) << 32) - lows
    present = np.flatnonzero(sizes)
    groups = np.flatnonzero(np.diff(np.cumsum(sizes[present]) // STARTS, prepend=-1))
    for some in np.split(present, groups[1:]) if len(present) else []:
        n = sizes[some]
        at = np.repeat(lows[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
        window = np.repeat(some, n)
        low = index[at] & 0xFFFFFFFF
        start = low - windows.places[window, 0]
        high, phrase = low, np.ones(len(start), dtype=bool)
        for k in range(1, windows.terms.shape[1]):
            wanted = (windows.terms[window, k] << 32) + start + windows.places[window, k]
            near = np.minimum(np.searchsorted(index, wanted), len(index) - 1)
            exact = index[near] == wanted
            if tolerance:  # else the nearest place before or after
                after, before = index[near], index[np.maximum(near - 1, 0)]
                near = np.where(np.abs(wanted - before) < np.abs(after - wanted), before, after)
                held = np.abs(near - wanted) <= tolerance
            else:
                near, held = wanted, exact
            window, start, phrase = window[held], start[held], (phrase & exact)[held]
            place = near[held] & 0xFFFFFFFF
            low, high = np.minimum(low[held], place), np.maximum(high[held], place)
        yield window, low, high, phrase


def _search(windows: Windows, items: pa.Array, tolerance: int):
    """Ranges of terms of a segment's documents that are occurrences of an item's windows, joined where they meet."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = {name: batch.column(name)[at].values for name in batch.schema.names}
                terms, counts = (row[c].to_numpy().astype(np.int64) for c in ("terms", "counts"))
                index = np.repeat(terms << 32, counts) + row["positions"].to_numpy()
                begins = row["begins"].to_numpy()
                for window, low, high, phrase in find_windows(index, windows, tolerance):
                    n = np.diff(windows.first_owner)[window]
                    owner = np.repeat(windows.first_owner[window] - np.cumsum(n) + n, n) + np.arange(n.sum())
                    item, low, high, phrase = windows.owners[owner], *(np.repeat(x, n) for x in (low, high, phrase))
                    order = np.lexsort((high, low, phrase, item))
                    item, low, high, phrase = item[order], low[order], high[order], phrase[order]
                    # Both ends of sorted windows of one kind ascend, but where terms are out of place.
                    apart = np.ones(len(low), dtype=bool)
                    apart[1:] = (low[1:] > high[:-1] + 1) | (item[1:] != item[:-1]) | (phrase[1:] != phrase[:-1])
                    heads = np.flatnonzero(apart)
                    if not len(heads):
                        continue
                    part = np.searchsorted(begins, low[heads], side="right") - 1
                    shift = row["first_terms"].to_numpy()[part] - begins[part]
                    yield pa.RecordBatch.from_arrays(
                        [
                            row["doc_ids"].take(pa.array(part)),
                            row["text_keys"].take(pa.array(part)),
                            items.take(pa.array(item[heads])),
                            pa.array(low[heads] + shift),
                            pa.array(np.maximum.reduceat(high, heads) + shift + 1),
                            pa.array(phrase[heads]),
                        ],
                        names=["doc_id", "text_key", "item", "first_term", "end_term", "phrase"],
                    )

    return search


def find_passages(docs: DataFrame, items: DataFrame, window: int = 10, tolerance: int = 0) -> DataFrame:
    """Ranges of document terms that occur in an item (``item_id``, ``text``), ``window`` terms at least.

    An item of fewer terms is looked for as a whole. Returns ``doc_id``, ``text_key`` (a hash of the
    text, which tells texts of one id apart), ``item``, ``first_term``, ``end_term`` (exclusive) and
    ``phrase``: whether all terms are in their places. With a ``tolerance``, each term may be that
    many places off its place, seen from the rarest term of the window.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    schema = FOUND_SCHEMA.format(item=items.schema["item_id"].dataType.simpleString())
    found = spark.createDataFrame([], schema)
    for block in query_blocks(items, "item_id"):
        keys, texts = query_terms(block, "item_id")
        vocabulary = {t: i for i, t in enumerate(sorted({t for item in texts for terms in item for t in terms}))}
        if not vocabulary:
            continue
        index = _index(vocabulary, window + 2 * tolerance, 2 * tolerance + 2)
        segments = materialize(docs.mapInArrow(index, SEGMENT_SCHEMA))
        postings = segments.select(F.inline(F.arrays_zip("terms", "counts"))).groupBy("terms").agg(F.sum("counts").alias("n"))
        postings = postings.toArrow()
        frequency = np.zeros(len(vocabulary), dtype=np.int64)
        frequency[postings.column("terms").to_numpy()] = postings.column("n").to_numpy()
        numbered = [[np.array([vocabulary[t] for t in terms]) for terms in item] for item in texts]
        windows = item_windows(numbered, window, frequency)
        found = found.union(segments.mapInArrow(_search(windows, keys, tolerance), schema))
    return found


def covered_terms(ranges: Column) -> Column:
    """How many terms lie in any of the ranges, structs of ``first_term`` and ``end_term`` (exclusive)."""

    def add(seen: Column, part: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), part["end_term"] - F.greatest(part["first_term"], seen["end"]))
        return F.struct((seen["n"] + new).alias("n"), F.greatest(seen["end"], part["end_term"]).alias("end"))

    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(F.array_sort(ranges), start, add, lambda seen: seen["n"])


def mark_contaminated(docs: DataFrame, items: DataFrame, window: int = 10, tolerance: int = 0) -> DataFrame:
    """Which items' passages each document contains, and how many of its terms they cover.

    Returns ``document``, ``n_words`` (its terms), ``n_hit`` (those inside an occurrence of ``window``
    consecutive item terms, or of a whole shorter item), ``n_near`` (those inside an occurrence that
    needs the ``tolerance``) and ``items`` (ids of the items with phrases in it, as sorted strings).

    Null and empty texts contain nothing, and such items occur nowhere; items without an id are left
    out. Rows that share an item's id are one item with several texts. Repeated documents get equal
    results. Rows that share an id but not the text are judged each on its own.
    """
    ranges = find_passages(docs, items, window, tolerance).withColumn("range", F.struct("first_term", "end_term"))
    phrase = F.col("phrase")
    hits = ranges.groupBy(F.struct("doc_id", "text_key").alias("key")).agg(
        covered_terms(F.collect_set(F.when(phrase, F.col("range")))).alias("n_hit"),
        covered_terms(F.collect_set(F.when(~phrase, F.col("range")))).alias("n_near"),
        F.array_sort(F.collect_set(F.when(phrase, F.col("item").cast("string")))).alias("items"),
    )
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"))
    none = F.lit(0).cast("long")
    return join_documents(docs, key, hits, count_terms(F.col("text")).alias("n_words")).select(
        "document",
        "n_words",
        F.coalesce("n_hit", none).alias("n_hit"),
        F.coalesce("n_near", none).alias("n_near"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
