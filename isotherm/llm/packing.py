"""Packing tokenised documents into sequences of fixed length by fitted patterns.

Documents longer than a sequence are cut into full pieces and one shorter first piece. The lengths
of all pieces form a histogram with at most as many entries as a sequence has tokens. Patterns of up
to three lengths that fill a sequence exactly are fitted to it by non-negative least squares; the
fitted repeat counts are rounded down, and what they leave over is packed best fit, longest first.
The plan has a few thousand patterns for a corpus of any size. Pieces then take the plan's places by
their rank among pieces of the same length.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import materialize, ship_package

#: How byte-level tokens' texts are delimited before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

SPACE_RUN = re.compile(r"\s ")

#: A text's end where texts have been joined; it is one token, whose id follows those of the ranks.
END_OF_TEXT = "<|endoftext|>"

#: Distinct words whose token ids a task remembers.
REMEMBERED_WORDS = 400_000

#: Steps of the least squares fit.
FIT_STEPS = 400

#: Shares of the fitted repeat counts that are tried.
ROUNDED_SHARES = (1.0, 0.9, 0.7, 0.4)

#: Parts of each length within which pieces are ranked, so that no task ranks all pieces of one length.
RANK_PARTS = 256

PIECE_SCHEMA = "row long, doc_id long, piece int, start long, length int, ids_crc32 long"


class WordTokenizer(dict):
    """Byte-pair token ids of texts, as little-endian unsigned 32-bit numbers.

    No token spans the start of a word that follows a single space, so a text's ids are those of its
    words joined, and repeated words are looked up. Texts with other white space before a space are
    encoded whole.
    """

    def __init__(self, rank_file: str):
        super().__init__()
        with open(rank_file, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._encode = encoding.encode_ordinary
        self._end_of_text = np.array([len(ranks)], dtype="<u4").tobytes()

    def _ids(self, text: str) -> bytes:
        return np.array(self._encode(text), dtype="<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        ids = self[word] = self._ids(" " + word)
        return ids

    def encode(self, text: str) -> bytes:
        if END_OF_TEXT in text:
            return self._end_of_text.join(map(self.encode, text.split(END_OF_TEXT)))
        if SPACE_RUN.search(text):
            return self._ids(text)
        first, *words = text.split(" ")
        return self._ids(first) + b"".join(map(self.__getitem__, words))


def _pieces(rank_file: str, end_id: int, capacity: int):
    """Arrow batches of (row, doc_id, text) to pieces of at most ``capacity`` tokens."""

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = WordTokenizer(rank_file)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            rows = []
            for row, doc_id, text in zip(*(batch.column(c) for c in ("row", "doc_id", "text")), strict=True):
                ids = tokenizer.encode(text.as_py() or "") + end
                total = len(ids) // 4
                cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                for piece, (a, b) in enumerate(zip(cuts, cuts[1:], strict=False)):
                    rows.append((row.as_py(), doc_id.as_py(), piece, a, b - a, zlib.crc32(ids[4 * a : 4 * b])))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                names=["row", "doc_id", "piece", "start", "length", "ids_crc32"],
            )

    return pieces


def exact_patterns(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """All ways to fill ``capacity`` with one to three of the ``lengths``, longest first, 0 where unused."""
    there = np.zeros(capacity + 1, dtype=bool)
    there[lengths] = True
    there[0] = True
    a = np.flatnonzero(there)
    first, second = np.meshgrid(a, a, indexing="ij")
    third = capacity - first - second
    fits = (third >= 0) & (third <= second) & (second <= first) & (first > 0)
    first, second, third = first[fits], second[fits], third[fits]
    return np.stack([first, second, third], axis=1)[there[third]]


def fit_patterns(histogram: np.ndarray, patterns: np.ndarray, steps: int = FIT_STEPS) -> np.ndarray:
    """Repeat counts x >= 0 of the patterns that minimise the squared difference to the histogram.

    Accelerated projected gradient descent; a pattern touches at most three lengths, so both products
    with the pattern matrix are gathers and counts.
    """
    capacity = len(histogram) - 1
    wanted = histogram.astype(float)
    wanted[0] = 0.0
    used = patterns > 0

    def off(x: np.ndarray) -> np.ndarray:
        packed = sum(np.bincount(patterns[:, k], weights=x * used[:, k], minlength=capacity + 1) for k in range(3))
        return packed - wanted

    def gradient(x: np.ndarray) -> np.ndarray:
        error = off(x)
        error[0] = 0.0
        return error[patterns].sum(axis=1)

    # The largest row sum of A'A bounds its largest eigenvalue.
    bound = gradient(np.ones(len(patterns)))
    bound = float((bound + wanted[patterns].sum(axis=1)).max())
    x = ahead = np.zeros(len(patterns))
    momentum = 1.0
    for _ in range(steps):
        following = np.maximum(ahead - gradient(ahead) / bound, 0.0)
        after = (1 + np.sqrt(1 + 4 * momentum**2)) / 2
        if np.dot(ahead - following, following - x) > 0:  # overshot: start the momentum anew
            after, ahead = 1.0, following
        else:
            ahead = following + (momentum - 1) / after * (following - x)
        x, momentum = following, after
    return x


def best_fit_patterns(counts: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) that pack all counted lengths, longest first, each gap with the longest that fits."""
    capacity, left, plan = len(counts) - 1, counts.copy(), []
    while left.any():
        gap, pattern, repeats = capacity, [], None
        taken = np.zeros_like(left)
        while gap:
            open_lengths = np.flatnonzero(left[1 : gap + 1] > taken[1 : gap + 1]) + 1
            if not len(open_lengths):
                break
            length = int(open_lengths[-1])
            taken[length] += 1
            pattern.append(length)
            gap -= length
        own = taken > 0
        repeats = int((left[own] // taken[own]).min())
        left -= taken * repeats
        plan.append((tuple(pattern), repeats))
    return plan


def packing_plan(histogram: np.ndarray) -> list[tuple[tuple[int, ...], int]]:
    """(pattern, repeats) that place every piece of the histogram (counts by length, 0 to the capacity).

    Fitted counts are rounded down. What they leave over packs the better the more short pieces it
    has, so smaller shares of the counts are tried too, and the plan with the fewest sequences wins.
    """
    capacity = len(histogram) - 1
    pieces, full = histogram.astype(np.int64), []
    if pieces[capacity]:
        full.append(((capacity,), int(pieces[capacity])))
        pieces[capacity] = 0
    patterns = exact_patterns(np.flatnonzero(pieces), capacity)
    if not len(patterns):
        return full + best_fit_patterns(pieces)
    fitted = fit_patterns(pieces, patterns) + 1e-6
    plans = []
    for share in ROUNDED_SHARES:
        left, plan = pieces.copy(), []
        repeats = np.floor(share * fitted).astype(np.int64)
        for i in np.argsort(-repeats, kind="stable")[: np.count_nonzero(repeats)]:
            pattern = patterns[i][patterns[i] > 0]
            lengths, times = np.unique(pattern, return_counts=True)
            n = int(min(repeats[i], (left[lengths] // times).min()))
            if n > 0:
                left[lengths] -= n * times
                plan.append((tuple(int(x) for x in pattern), n))
        plans.append(full + plan + best_fit_patterns(left))
    return min(plans, key=lambda plan: sum(repeats for _, repeats in plan))


def _places(plan: list[tuple[tuple[int, ...], int]], capacity: int):
    """Lookup of (sequence, offset) by a piece's length and rank among pieces of that length."""
    by_length: list[list[tuple[int, int, int]]] = [[] for _ in range(capacity + 1)]
    filled, sequence = [0] * (capacity + 1), 0
    for pattern, repeats in plan:
        offset = 0
        for length in pattern:
            by_length[length].append((filled[length], sequence, offset))
            filled[length] += repeats
            offset += length
        sequence += repeats
    tables = [np.array(x, dtype=np.int64).reshape(-1, 3) for x in by_length]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "rank"))
            found = np.zeros((2, len(length)), dtype=np.int64)
            order = np.argsort(length, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(length[order])) + 1):
                if len(own):
                    table = tables[length[own[0]]]
                    at = np.searchsorted(table[:, 0], rank[own], side="right") - 1
                    found[0, own] = table[at, 1] + rank[own] - table[at, 0]
                    found[1, own] = table[at, 2]
            kept = [c for c in batch.schema.names if c not in ("rank", "row")]
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in kept], pa.array(found[0]), pa.array(found[1])],
                names=[*kept, "sequence_id", "offset"],
            )

    return place


def pack_documents(docs: DataFrame, rank_file: str | None = None, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """Pack documents into as few sequences of at most ``capacity`` tokens as the fitted plan needs.

    A document is its token ids and ``end_id``. Only documents longer than a sequence are cut: into
    pieces of ``capacity`` tokens behind a first piece that may be shorter. ``rank_file`` holds the
    byte-pair ranks; by default ``byte_bpe_50k.tiktoken`` in the folder that ``TOKENIZER_DIR`` names.

    Returns one row per piece: ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids before
    it), ``length``, ``ids_crc32`` (of the ids as little-endian unsigned 32-bit numbers),
    ``sequence_id`` and ``offset`` (its place in the sequence).

    Null and empty texts are the end id alone. Equal rows are packed as often as they occur.
    """
    ship_package(docs.sparkSession)
    rank_file = rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    pieces = materialize(rows.mapInArrow(_pieces(rank_file, end_id, capacity), PIECE_SCHEMA))
    pieces = pieces.withColumn("part", F.pmod(F.xxhash64("row", "piece"), F.lit(RANK_PARTS)))
    counts = materialize(pieces.groupBy("length", "part").agg(F.count("*").alias("pieces")))
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in counts.groupBy("length").agg(F.sum("pieces")).collect():  # at most one row per length
        histogram[length] = n
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "part", F.coalesce(F.sum("pieces").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("row", "piece")) - 1
    ranked = (
        pieces.withColumn("within", within)
        .join(firsts, ["length", "part"])
        .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("first") + F.col("within")).alias("rank"))
    )
    schema = "doc_id long, piece int, start long, length int, ids_crc32 long, sequence_id long, offset long"
    return ranked.mapInArrow(_places(packing_plan(histogram), capacity), schema)

