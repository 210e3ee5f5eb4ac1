"""Near-duplicate documents by circulant MinHash, banding and exact comparison of shingle sets.

One permutation scatters the shingles over a ring of 2**32 places, a second one orders the places,
and shifting the ring by one step for each coordinate gives a whole MinHash signature from these
two permutations. Documents that agree on all coordinates of a band share a bucket.

Groups of copies can be huge, so a bucket is never expanded into pairs. Documents with equal sets
are first folded into one class. In each bucket, every class is then compared with one leader: the
member that shares most buckets with others, which lies nearest to the text its group was copied
from. A comparison uses the full shingle sets and is exact.

The leader settles a bucket whose members all end in one component. Members of the other buckets may
still be alike without being like a leader. Two sets that are alike enough share one of their rarest
shingles, so these members meet under each of those; only pairs from different components whose
places in the order of rarity leave room for enough common shingles are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from isotherm.llm.components import smallest_reachable
from isotherm.llm.words import (
    hash_words,
    join_documents,
    mix64,
    row_slices,
    split_words,
    text_buffer,
)
from isotherm.session import materialize, ship_package

#: Coordinates in a band and number of bands: a pair with similarity 0.8 is missed once in 8 million times.
BAND_ROWS, BANDS = 5, 40

#: Text bytes whose signatures are computed at once, so that work arrays stay in a core's cache.
BLOCK_BYTES = 1 << 18

#: Counters for the frequency of shingles; those that share one are merely ordered less well.
COUNTERS = 1 << 16

#: Sets that a task holds of a frequent shingle, on average, when it looks for pairs.
SHINGLE_BLOCK = 1_000

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

SKETCH_SCHEMA = "doc_id long, text_key int, n_shingles long, set_a long, set_b long, bands array<long>"


def shingle_sets(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(sorted distinct shingle hashes of all rows, offsets of the rows) for shingles of ``size`` words.

    A text with fewer words has one shingle, its whole word sequence; one without words has none.
    """
    data = LOWER[data]
    starts, ends, first = split_words(data, offsets)
    if not len(starts):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(offsets), dtype=np.int64)
    words = np.append(hash_words(data, starts, ends), np.uint64(0))
    counts = np.diff(first)
    n = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    row = np.repeat(np.arange(len(n)), n)
    at = np.repeat(first[:-1] - np.cumsum(n) + n, n) + np.arange(len(row))
    last = first[1:][row]
    hashes = np.zeros(len(row), dtype=np.uint64)
    for k in range(size):
        word = words[np.where(at + k < last, at + k, len(words) - 1)]
        hashes = (hashes + word) * np.uint64(0x9E3779B97F4A7C15)
        hashes ^= hashes >> np.uint64(31)
    order = np.lexsort((hashes, row))
    hashes = hashes[order]  # rows are ascending already
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (row[1:] != row[:-1])
    return hashes[new], np.append(0, np.cumsum(np.bincount(row[new], minlength=len(n))))


def circulant_signatures(hashes: np.ndarray, heads: np.ndarray, length: int) -> np.ndarray:
    """MinHash signatures (sets x ``length``) of consecutive non-empty sets that begin at ``heads``."""
    place = (mix64(hashes.copy()) >> np.uint64(32)).astype(np.uint32)
    out = np.empty((length, len(heads)), dtype=np.uint32)
    order, shifted = np.empty_like(place), np.empty_like(place)
    for k in range(length):
        np.add(place, np.uint32(k * 0x61C88647 & 0xFFFFFFFF), out=order)
        np.multiply(order, np.uint32(0x9E3779B1), out=order)
        np.right_shift(order, np.uint32(15), out=shifted)
        np.bitwise_xor(order, shifted, out=order)
        np.multiply(order, np.uint32(0x85EBCA77), out=order)
        np.right_shift(order, np.uint32(13), out=shifted)
        np.bitwise_xor(order, shifted, out=order)
        np.minimum.reduceat(order, heads, out=out[k])
    return out.T


def _blocks(batches, size):
    for batch in batches:
        data, offsets = text_buffer(batch.column("text"))
        for lo, hi in row_slices(offsets, BLOCK_BYTES):
            hashes, sets = shingle_sets(data[offsets[lo] : offsets[hi]], offsets[lo : hi + 1] - offsets[lo], size)
            yield batch.slice(lo, hi - lo), hashes, sets


def _sketch(size: int):
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, sets in _blocks(batches, size):
            n = np.diff(sets)
            full = np.flatnonzero(n)
            names, bands = np.zeros((2, len(n)), dtype=np.uint64), np.zeros((len(n), BANDS), dtype=np.uint64)
            if len(full):
                heads = sets[full]
                names[0, full] = np.add.reduceat(mix64(hashes + np.uint64(1)), heads)
                names[1, full] = np.add.reduceat(mix64(hashes ^ np.uint64(0x5DEECE66D)), heads)
                places = circulant_signatures(hashes, heads, BANDS * BAND_ROWS).reshape(-1, BANDS, BAND_ROWS)
                key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(full), 1))
                for k in range(BAND_ROWS):
                    key = mix64(key * np.uint64(0x9E3779B97F4A7C15) + places[:, :, k])
                bands[full] = key
            yield pa.RecordBatch.from_arrays(
                [
                    rows.column("doc_id"),
                    rows.column("text_key"),
                    pa.array(n.astype(np.int64)),
                    pa.array(names[0].view(np.int64)),
                    pa.array(names[1].view(np.int64)),
                    pa.ListArray.from_arrays(np.arange(len(n) + 1, dtype=np.int32) * BANDS, bands.ravel().view(np.int64)),
                ],
                names=["doc_id", "text_key", "n_shingles", "set_a", "set_b", "bands"],
            )

    return sketch


def _sets(size: int):
    def whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, hashes, sets in _blocks(batches, size):
            shingles = pa.ListArray.from_arrays(sets.astype(np.int32), hashes.view(np.int64))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), shingles], names=["doc_id", "shingles"])

    return whole_sets


def _rarest(percent: int, frequency: np.ndarray):
    """Of each set, its size and as many of its rarest shingles as a set alike by ``percent`` % cannot all lack."""

    def rarest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingles = batch.column("shingles")
            n = pc.list_value_length(shingles).to_numpy()
            hashes = shingles.flatten().to_numpy()
            row = np.repeat(np.arange(len(n)), n)
            hashes = hashes[np.lexsort((hashes, frequency[hashes & (COUNTERS - 1)], row))]
            most = np.where(n > 0, n - (percent * n + 99) // 100 + 1, 0)
            chosen = hashes[np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n) < most[row]]
            ends = np.append(0, np.cumsum(most)).astype(np.int32)
            rare = pa.ListArray.from_arrays(ends, (chosen >> 32).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(n.astype(np.int32)), rare], names=["id", "n", "rare"])

    return rarest


def _shared_buckets(classes: DataFrame) -> DataFrame:
    """(bucket, id, size) for the classes in buckets of several."""
    members = classes.select("id", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("size")).filter("size > 1")
    return materialize(members.join(shared, "bucket"))


def _leader_pairs(members: DataFrame) -> DataFrame:
    """Distinct (a, b): each class of a bucket with the bucket's leader."""
    weight = members.groupBy("id").agg(F.sum("size").alias("weight"))
    leaders = members.join(weight, "id").groupBy("bucket").agg(F.max_by("id", F.struct("weight", -F.col("id"))).alias("leader"))
    return members.join(leaders, "bucket").filter("id != leader").select(F.col("id").alias("a"), F.col("leader").alias("b")).distinct()


def _unsettled(members: DataFrame, components: DataFrame) -> DataFrame:
    """(id, component) of the classes that share a bucket with a class of another component."""
    component = F.coalesce("component_id", "id").alias("component")
    members = members.join(components, "id", "left").select("bucket", "id", component)
    mixed = members.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).filter("low < high")
    return materialize(members.join(mixed, "bucket", "left_semi").select("id", "component").distinct())


def _pairs_between(sets: DataFrame, unsettled: DataFrame, percent: int) -> DataFrame:
    """Distinct (a, b) of different components, among them all whose ``sets`` are alike by ``percent`` %.

    The first common shingle of such a pair is among the rarest of both sets, and from there on both
    have at least as many shingles as the pair must have in common. Any order of shingles will do for
    that; the rarest of these sets are the ones that fewest of them share.
    """
    counters = F.transform("shingles", lambda x: x.bitwiseAND(F.lit(COUNTERS - 1)).cast("int"))
    counted = sets.select(F.explode(counters).alias("counter")).groupBy("counter").agg(F.count("*").alias("n")).toArrow()
    frequency = np.zeros(COUNTERS, dtype=np.uint8)
    frequency[counted.column("counter").to_numpy()] = 4 * np.log2(counted.column("n").to_numpy())
    sets = sets.mapInArrow(_rarest(percent, frequency), "id long, n int, rare array<int>")
    sets = materialize(sets.join(unsettled, "id"))
    entries = sets.select("id", "component", "n", F.posexplode("rare").alias("at", "shingle"))
    entries = entries.select("shingle", "id", "component", "n", (F.col("n") - F.col("at")).alias("left"))
    # The smaller set of a pair has the shingle early enough for a set of its own size.
    early = (100 + percent) * F.col("left") >= 2 * percent * F.col("n")
    met = entries.groupBy("shingle").agg(
        F.count("*").alias("sets"),
        F.min("component").alias("low"),
        F.max("component").alias("high"),
        F.max(early).alias("early"),
        F.mode("component", True).alias("main"),
    )
    met = met.filter("low < high AND early").select("shingle", "main", F.ceil(F.col("sets") / SHINGLE_BLOCK).cast("int").alias("parts"))
    entries = materialize(entries.join(met, "shingle"))
    # A pair of different components has a side outside the shingle's main one; those go to every part.
    some = entries.filter("component != main").withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    every = entries.withColumn("part", F.pmod(F.xxhash64("id"), F.col("parts")).cast("int"))
    x, y = some.alias("x"), every.alias("y")
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    room = (100 + percent) * F.least("x.left", "y.left") >= percent * (F.col("x.n") + F.col("y.n"))
    same = (F.col("x.shingle") == F.col("y.shingle")) & (F.col("x.part") == F.col("y.part"))
    pairs = x.join(y, same & (F.col("x.component") != F.col("y.component")) & once & room)
    return pairs.select(F.col("x.id").alias("a"), F.col("y.id").alias("b")).distinct()


def _whole_sets(docs: DataFrame, ids: DataFrame, size: int) -> DataFrame:
    """(doc_id, shingles) of the documents whose ids are in the one column of ``ids``."""
    texts = docs.select("doc_id", "text").join(ids.toDF("doc_id").distinct(), "doc_id", "left_semi")
    return materialize(texts.mapInArrow(_sets(size), "doc_id long, shingles array<long>"))


def _similar(sets: DataFrame, pairs: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose shingle sets have 100 * intersection >= percent * union."""
    left = sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("a_set"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("b_set"))
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.join(left, "a").join(right, "b").filter(100 * common >= percent * union).select("a", "b")


def _merged(named: DataFrame, members: DataFrame, components: DataFrame, size: int, percent: int) -> DataFrame:
    """(component, whole): components that links between documents no leader settles join to one."""
    unsettled = _unsettled(members, components)
    if unsettled.isEmpty():
        return unsettled.select("component", F.col("component").alias("whole"))
    sets = _whole_sets(named, unsettled.select("id"), size)
    between = _similar(sets, _pairs_between(sets, unsettled, percent), percent)
    for side in ("a", "b"):
        between = between.join(unsettled.select(F.col("id").alias(side), F.col("component").alias(f"{side}_component")), side)
    merged = smallest_reachable(between.select(F.col("a_component").alias("a"), F.col("b_component").alias("b")))
    return merged.select(F.col("id").alias("component"), F.col("component_id").alias("whole"))


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % Jaccard similarity of their shingles.

    Texts are compared without regard to the case of A to Z. Returns ``document``, ``n_shingles``
    (size of its set), ``component_id`` (the smallest ``doc_id`` reachable over links, itself
    included) and ``kept`` (whether it is that document).

    Null and empty texts and those of white space have no shingles and are linked with nothing. Rows
    that share an id are one document with several texts, linked by any of them; all get the same
    component. Rows without an id get no component and are kept.
    """
    ship_package(docs.sparkSession)
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"), "text")
    named = named.filter("doc_id IS NOT NULL")
    sketches = materialize(named.mapInArrow(_sketch(shingle_words), SKETCH_SCHEMA))
    same_set = sketches.filter("n_shingles > 0").groupBy("set_a", "set_b")
    classes = materialize(same_set.agg(F.min("doc_id").alias("id"), F.first("bands").alias("bands")))
    members = _shared_buckets(classes)
    pairs = materialize(_leader_pairs(members))
    needed = _whole_sets(named, pairs.select("a").union(pairs.select("b")), shingle_words)
    links = _similar(needed, pairs, percent)

    rows = sketches.drop("bands").join(classes.drop("bands"), ["set_a", "set_b"], "left")
    rows = materialize(rows.select("doc_id", "text_key", "n_shingles", F.coalesce("id", "doc_id").alias("id")))
    several = rows.groupBy("doc_id").agg(F.min("id").alias("low"), F.max("id").alias("high")).filter("low < high")
    joined = rows.join(several, "doc_id", "left_semi").filter("doc_id != id")
    components = smallest_reachable(links.union(joined.select("doc_id", "id")))
    merged = _merged(named, members, components, shingle_words, percent)
    grouped = (
        rows.join(components, "id", "left")
        .withColumn("component", F.coalesce("component_id", "id"))
        .join(merged, "component", "left")
        .select(F.struct("doc_id", "text_key").alias("key"), "n_shingles", F.coalesce("whole", "component").alias("component_id"))
        .distinct()
    )
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), F.hash("text").alias("text_key"))
    return join_documents(docs, key, grouped).select(
        "document",
        F.coalesce("n_shingles", F.lit(0)).alias("n_shingles"),
        "component_id",
        F.coalesce(F.col("document.doc_id") == F.col("component_id"), F.lit(True)).alias("kept"),
    )
