"""Approximate nearest neighbours by inner product, over balanced posting lists.

Vectors are grouped into posting lists around centroids. A vector near the boundary of several lists
is written to each of them, so a query rarely has to look far. The centroids are few enough for every
task's memory and are searched over a graph of near centroids. A query reads the lists whose
centroids are at most a certain ratio further away than the nearest ones; the ratio is fitted so that
they hold nearly all neighbours of sampled vectors. Short lists travel to their task together and long
ones in parts, so that each task holds a bounded number of vectors; a query is compared with the lists it
chose and with no others.

For the inner product, vectors are lifted by one coordinate to equal length; the nearest lifted
vector then has the largest product. Equal vectors are searched once, whatever their number.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import materialize, ship_package

#: Vectors that the centroids are fitted on, at most, and how many of these a centroid needs.
FIT_SAMPLE, SAMPLE_PER_LIST = 100_000, 10

#: Vectors of a list, on average, while the sample yields enough centroids.
LIST_VECTORS = 250

#: Lists that hold a vector, at most, and how much further than the nearest their centroids may be (squared distance).
COPIES, COPY_RATIO = 3, 1.1

#: A query reads lists up to this ratio, at least, of the squared distance to its third nearest centroid. The first two
#: are no measure: they may stand for nothing but a few copies of the query.
READ_RATIO, READ_REFERENCE = 1.35, 3

#: The part of sampled vectors' neighbours that the lists read must hold, and how many vectors are tried.
READ_SHARE, READ_TRIALS = 0.97, 500

#: Vectors and queries that a task holds at once.
BLOCK_VECTORS, BLOCK_QUERIES = 8_000, 4_000

#: Neighbours of a centroid in the graph, and random links beside them.
LINKS, SHORTCUTS = 20, 4

#: Centroids that a search over the graph keeps in view at first, and at most: beyond, it costs more than a comparison with all.
FIRST_VIEW, WIDEST_VIEW = 24, 192


class Centroids(NamedTuple):
    """Unit-length lifted centroids, their graph, and the greatest length of a vector."""

    points: np.ndarray
    links: np.ndarray
    longest: float


def lift(vectors: np.ndarray, longest: float) -> np.ndarray:
    """Vectors with one more coordinate that makes them all of length 1 after division by ``longest``."""
    scaled = vectors / longest
    rest = np.sqrt(np.maximum(0.0, 1.0 - (scaled * scaled).sum(axis=1, keepdims=True)))
    return np.concatenate([scaled, rest], axis=1).astype(np.float32)


def fit_centroids(sample: np.ndarray, longest: float, lists: int, seed: int = 0) -> Centroids:
    """Centroids of a sample by k-means in which full lists grow less attractive, and their graph."""
    rng = np.random.default_rng(seed)
    points = lift(sample, longest)
    k = max(1, min(lists, len(points) // SAMPLE_PER_LIST))
    centroids = points[rng.choice(len(points), k, replace=False)]
    penalty = np.zeros(k, dtype=np.float32)
    for _ in range(12):
        blocks = np.array_split(points, len(points) // 2048 + 1)
        nearest = np.concatenate([(p @ centroids.T - penalty).argmax(axis=1) for p in blocks])
        sizes = np.bincount(nearest, minlength=k)
        penalty += 0.02 * (sizes * k / len(points) - 1).clip(-1, 2).astype(np.float32)
        order = np.argsort(nearest, kind="stable")
        full = np.flatnonzero(sizes)
        centroids[full] = np.add.reduceat(points[order], (np.cumsum(sizes) - sizes)[full])
        centroids /= np.maximum(np.linalg.norm(centroids, axis=1, keepdims=True), 1e-12)
    near = [np.argsort(-(c @ centroids.T), axis=1)[:, : LINKS + 1] for c in np.array_split(centroids, k // 1024 + 1)]
    links = np.concatenate([np.concatenate(near), rng.integers(0, k, (k, SHORTCUTS))], axis=1)
    links.sort(axis=1)
    repeated = np.zeros(links.shape, dtype=bool)
    repeated[:, 1:] = links[:, 1:] == links[:, :-1]
    return Centroids(centroids, np.where(repeated, np.arange(k)[:, None], links), longest)


def near_centroids(index: Centroids, queries: np.ndarray, view: int) -> tuple[np.ndarray, np.ndarray]:
    """(centroids near each lifted query, nearest first; their squared distances), searched over the graph.

    All queries walk at once: each opens the nearest centroid in its view that it has not opened
    yet, and the nearest of those it links to enter the view, until all in view are opened.
    """
    k, n = len(index.points), len(queries)
    view = min(view, k)
    starts = np.linspace(0, k - 1, view).astype(int)
    ids, near = np.tile(starts, (n, 1)), queries @ index.points[starts].T
    waiting = np.ones((n, view), dtype=bool)
    seen = np.zeros((n, k), dtype=bool)
    seen[:, starts] = True
    while view < k and len(active := np.flatnonzero(waiting.any(axis=1))):
        pick = np.where(waiting[active], near[active], -np.inf).argmax(axis=1)
        waiting[active, pick] = False
        following = index.links[ids[active, pick]]
        fresh = ~seen[active[:, None], following]
        seen[active[:, None], following] = True
        # Each row repeats only its own centroid, which has been seen.
        found = np.matmul(index.points[following], queries[active][:, :, None])[:, :, 0]
        both = np.concatenate([near[active], np.where(fresh, found, -np.inf)], axis=1)
        top = np.argpartition(-both, view - 1, axis=1)[:, :view]
        near[active] = np.take_along_axis(both, top, axis=1)
        ids[active] = np.take_along_axis(np.concatenate([ids[active], following], axis=1), top, axis=1)
        waiting[active] = np.take_along_axis(np.concatenate([waiting[active], fresh], axis=1), top, axis=1)
    order = np.argsort(-near, axis=1, kind="stable")
    return np.take_along_axis(ids, order, axis=1), 2 - 2 * np.take_along_axis(near, order, axis=1)


def _matrix(vectors: pa.Array) -> np.ndarray:
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def fit_read_ratio(index: Centroids, sample: np.ndarray, k: int) -> float:
    """The ratio up to which queries must read lists to find ``READ_SHARE`` of their ``k`` nearest in the sample."""
    asked = np.linspace(0, len(sample) - 1, min(READ_TRIALS, len(sample))).astype(int)
    k = min(k, len(sample) - 1)
    if k < 1:
        return READ_RATIO
    needed = []
    for query in np.array_split(asked, len(asked) // 50 + 1):
        scores = sample[query] @ sample.T
        scores[np.arange(len(query)), query] = -np.inf
        near = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        far = 2 - 2 * lift(sample[query], index.longest) @ index.points.T
        reference = np.sort(far, axis=1)[:, min(READ_REFERENCE, far.shape[1]) - 1]
        lists, distance = near_centroids(index, lift(sample[near.ravel()], index.longest), FIRST_VIEW)
        held = distance[:, :COPIES] <= np.maximum(distance[:, :1], 1e-6) * COPY_RATIO
        reached = np.where(held, far[np.repeat(np.arange(len(query)), k)[:, None], lists[:, :COPIES]], np.inf).min(axis=1)
        needed.append(reached / np.maximum(np.repeat(reference, k), 1e-6))
    return max(READ_RATIO, float(np.quantile(np.concatenate(needed), READ_SHARE)))


def lists_to_store(index: Centroids, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) for each list that keeps a copy of the lifted vectors: the nearest, and others hardly further away."""
    ids, far = near_centroids(index, points, FIRST_VIEW)
    held = far <= np.maximum(far[:, :1], 1e-6) * COPY_RATIO
    held[:, COPIES:] = False
    return np.nonzero(held)[0], ids[held]


def lists_to_read(index: Centroids, queries: np.ndarray, ratio: float) -> tuple[np.ndarray, np.ndarray]:
    """(row, list) for every list within the distance ratio of the lifted queries.

    The view over the graph widens for queries that have all centroids in view within the ratio, until
    one lies beyond it.
    """
    rows, lists = [], []
    open_rows, view = np.arange(len(queries)), FIRST_VIEW
    while len(open_rows):
        ids, far = near_centroids(index, queries[open_rows], view if view <= WIDEST_VIEW else len(index.points))
        reference = far[:, min(READ_REFERENCE, far.shape[1]) - 1]
        within = far <= np.maximum(reference, 1e-6)[:, None] * ratio
        settled = ~within[:, -1] | (far.shape[1] == len(index.points))
        at, place = np.nonzero(within & settled[:, None])
        rows.append(open_rows[at])
        lists.append(ids[at, place])
        open_rows, view = open_rows[~settled], 2 * view
    rows, lists = np.concatenate(rows), np.concatenate(lists)
    order = np.argsort(rows, kind="stable")
    return rows[order], lists[order]


def _with_lists(index: Centroids, choose):
    """Add to each row the lists that ``choose`` gives for its vector."""

    def with_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = max(64, min(1024, (1 << 20) // len(index.points)))
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                rows = batch.slice(at, step)
                row, lists = choose(index, lift(_matrix(rows.column("vector")), index.longest))
                ends = np.searchsorted(row, np.arange(rows.num_rows + 1)).astype(np.int32)
                column = pa.ListArray.from_arrays(ends, lists.astype(np.int32))
                yield pa.RecordBatch.from_arrays([*rows.columns, column], names=[*rows.schema.names, "lists"])

    return with_lists


def best_in_lists(asked: np.ndarray, chosen: list[np.ndarray], vectors: np.ndarray, names: np.ndarray, lists: np.ndarray, k: int):
    """(query row, vector row, score) of each query's ``k`` best vectors in the lists it chose.

    ``names`` and ``lists`` have the name and the list of each vector; a vector in several lists counts once.
    Ties go to the smaller name.
    """
    by_list = np.argsort(lists, kind="stable")
    known, starts = np.unique(lists[by_list], return_index=True)
    members = dict(zip(known.tolist(), np.split(by_list, starts[1:]), strict=True))
    parts = []
    for at in range(0, len(asked), 256):
        wanted = np.concatenate(chosen[at : at + 256])
        wanting = np.repeat(np.arange(at, at + len(chosen[at : at + 256])), [len(c) for c in chosen[at : at + 256]])
        found = []
        for name in np.unique(wanted).tolist():
            held, query = members.get(name), wanting[wanted == name]
            if held is None:
                continue
            scores = asked[query] @ vectors[held].T
            # All that reach the k-th best score, so that no tie is lost.
            least = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k] if len(held) > k else -np.inf
            row, column = np.nonzero(scores >= least)
            found.append((query[row], held[column], scores[row, column]))
        if not found:
            continue
        query, vector, score = (np.concatenate(x) for x in zip(*found, strict=True))
        order = np.lexsort((names[vector], query))
        query, vector, score = query[order], vector[order], score[order]
        first = np.append(True, (query[1:] != query[:-1]) | (names[vector[1:]] != names[vector[:-1]]))
        query, vector, score = query[first], vector[first], score[first]
        order = np.lexsort((names[vector], -score, query))
        query, vector, score = query[order], vector[order], score[order]
        best = np.arange(len(query)) - np.searchsorted(query, query) < k
        parts.append((query[best], vector[best], score[best]))
    if not parts:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    return tuple(np.concatenate(x) for x in zip(*parts, strict=True))


def _compare(k: int):
    """The ``k`` best vectors of a block for each of its queries, from the lists that the query chose."""

    def compare(queries: pa.Table, stored: pa.Table) -> pa.Table:
        if not len(queries) or not len(stored):
            return pa.table({"id": pa.array([], pa.int64()), "members": pa.array([], pa.list_(pa.int64())), "score": pa.array([], pa.float64())})
        chosen = queries.column("lists").combine_chunks()
        chosen = np.split(chosen.flatten().to_numpy(), np.cumsum(chosen.value_lengths().to_numpy())[:-1])
        query, vector, score = best_in_lists(
            _matrix(queries.column("vector")), chosen, _matrix(stored.column("vector")), stored.column("id").to_numpy(), stored.column("list").to_numpy(), k
        )
        members = stored.column("members").combine_chunks().take(pa.array(vector))
        return pa.table({"id": queries.column("id").to_numpy()[query], "members": members, "score": score})

    return compare


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, seed: int = 0) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, without the query itself.

    ``vectors`` has ``vec_id`` and ``embedding``; ``queries`` has the ``vec_id`` of those to search
    for. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``: the inner product of the
    original vectors in double precision. Ties go to the smaller id. All vectors are returned where
    there are at most ``k`` others.

    Null and zero vectors, those with a null, infinite or undefined component, those of another length
    than most, and those without an id take no part. Of several vectors of an id one counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.exists("vector", lambda x: x != 0))
        .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if sizes is None:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    usable = usable.filter(F.size("vector") == sizes["n"])
    named = usable.groupBy("vec_id").agg(F.min("vector").alias("vector"))
    named = materialize(named.select("*", F.xxhash64("vector").alias("a"), F.xxhash64(F.lit(1), "vector").alias("b")))
    # Only the k + 1 smallest ids of equal vectors can be among the nearest k of any query.
    first_ids = F.row_number().over(Window.partitionBy("a", "b").orderBy("vec_id"))
    groups = named.withColumn("place", first_ids).filter(F.col("place") <= k + 1).groupBy("a", "b")
    classes = materialize(
        groups.agg(F.array_sort(F.collect_list("vec_id")).alias("members"), F.first("vector").alias("vector")).withColumn(
            "id", F.col("members")[0]
        )
    )
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x))
    n, longest = classes.agg(F.count("*"), F.max(length)).first()
    chosen = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(1 << 30)) < int(min(1.0, FIT_SAMPLE / n) * (1 << 30))
    sample = classes.filter(chosen).select("id", "vector").toArrow().sort_by("id")
    points = _matrix(sample.column("vector")) if len(sample) else np.zeros((1, sizes["n"]))
    index = fit_centroids(points, longest * 1.0001, max(1, n // LIST_VECTORS), seed)

    schema = "id long, members array<long>, vector array<double>, lists array<int>"
    rows = classes.select("id", "members", "vector")
    stored = rows.mapInArrow(_with_lists(index, lists_to_store), schema)
    stored = materialize(stored.select("id", "members", "vector", F.explode("lists").alias("list")))
    counts = dict(stored.groupBy("list").count().collect())  # one row per centroid
    layout, block, filled = [], 0, 0
    for name in range(len(index.points)):  # short lists share a block, long ones have several
        size = counts.get(name, 0)
        if filled and filled + size > BLOCK_VECTORS:
            block, filled = block + 1, 0
        parts = max(1, -(-size // BLOCK_VECTORS))
        layout.append((name, block, parts))
        block, filled = (block + parts, 0) if parts > 1 else (block, filled + size)
    blocks = F.broadcast(spark.createDataFrame(layout, "list int, first int, parts int"))

    searched = named.join(queries.select("vec_id").distinct(), "vec_id", "left_semi").select("vec_id", "a", "b")
    asked = classes.join(searched, ["a", "b"], "left_semi").select("id", "members", "vector")
    reads = asked.mapInArrow(_with_lists(index, partial(lists_to_read, ratio=fit_read_ratio(index, points, k))), schema)
    reads = reads.select("id", "vector", F.explode("lists").alias("list")).join(blocks, "list")
    every_part = F.explode(F.sequence("first", F.col("first") + F.col("parts") - 1))
    reads = reads.select("id", "vector", "list", every_part.alias("block")).groupBy("id", "block")
    reads = materialize(reads.agg(F.first("vector").alias("vector"), F.collect_list("list").alias("lists")))
    shares = reads.groupBy("block").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("shares"))
    reads = reads.join(shares, "block").withColumn("share", F.pmod(F.xxhash64("id"), F.col("shares")).cast("int"))
    place = F.col("first") + F.pmod(F.xxhash64("id"), F.col("parts")).cast("int")
    held = stored.join(blocks, "list").select("id", "members", "vector", "list", place.alias("block")).join(shares, "block")
    held = held.withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    found = (
        reads.select("block", "share", "id", "vector", "lists")
        .groupBy("block", "share")
        .cogroup(held.select("block", "share", "id", "members", "vector", "list").groupBy("block", "share"))
        .applyInArrow(_compare(k + 1), "id long, members array<long>, score double")
    )
    best = found.select("id", F.explode("members").alias("vec_id"), "score").groupBy("id", "vec_id").agg(F.max("score").alias("score"))
    nearest = Window.partitionBy("id").orderBy(F.desc("score"), "vec_id")
    best = best.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1)
    lists = best.groupBy("id").agg(F.array_sort(F.collect_list(F.struct("place", "vec_id", "score"))).alias("found"))
    by_query = searched.select(F.col("vec_id").alias("query_id"), "a", "b").join(classes.select("a", "b", "id"), ["a", "b"])
    others = F.slice(F.filter("found", lambda x: x["vec_id"] != F.col("query_id")), 1, k)
    return (
        by_query.join(lists, "id")
        .select("query_id", F.posexplode(others).alias("at", "near"))
        .select("query_id", (F.col("at") + 1).alias("rank"), "near.vec_id", "near.score")
    )
