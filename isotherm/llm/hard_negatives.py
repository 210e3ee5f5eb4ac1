"""Hard negatives for contrastive training: rows of other labels that score just below a positive.

Components are rounded to integers, so that scores are exact. Every row stores its angles to a few
reference directions, and rows with like angles are neighbours. By the triangle inequality, the
angles of an anchor and of a block of rows to the same direction leave an interval for the angle
between them; with the lengths of both it gives bounds for their scores. Only the blocks whose
interval overlaps the scores that an anchor still looks for are multiplied out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import materialize, ship_package

#: Reference directions, and rows they are fitted on, at most.
REFERENCES, FIT_SAMPLE = 32, 10_000

#: Rows that share an interval of angles, and anchors that a task looks after at once.
BLOCK_ROWS, BLOCK_ANCHORS = 128, 8_192

#: Rows of a partition, at most, if there are more than the cluster has cores for.
PART_ROWS = 100_000

#: Angles are widened by this much, which exceeds their rounding.
ANGLE_MARGIN = 1e-6

#: Squared lengths stay below this, so that every score and its percentage fit 64 bits.
LONGEST = 2.0**55

ROW_SCHEMA = "vec_id long, label long, vector array<int>, angles array<float>, cell int"


def fit_directions(vectors: np.ndarray, n: int = REFERENCES, seed: int = 0) -> np.ndarray:
    """Unit vectors along the centres of ``n`` clusters of directions."""
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True).clip(1e-300)
    units = np.unique(units, axis=0)
    centres = units[np.random.default_rng(seed).permutation(len(units))[:n]]
    for _ in range(8):
        near = (units @ centres.T).argmax(axis=1)
        for c in range(len(centres)):
            total = units[near == c].sum(axis=0)
            length = np.linalg.norm(total)
            centres[c] = total / length if length > 1e-9 else centres[c]
    return centres


def angles_to(directions: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Angle of each vector to each direction; a zero vector counts as orthogonal."""
    length = np.linalg.norm(vectors, axis=1, keepdims=True)
    return np.arccos(np.clip(vectors @ directions.T / np.maximum(length, 1.0), -1, 1))


def score_bounds(angles: np.ndarray, length: np.ndarray, low: np.ndarray, high: np.ndarray, shortest: float, longest: float):
    """(least, greatest) score that each anchor can have with any row of a block.

    ``angles`` are the anchors' to each direction and ``low`` to ``high`` the block's; its vectors are
    between ``shortest`` and ``longest``.
    """
    nearest = np.maximum(low - angles, angles - high).max(axis=1) - ANGLE_MARGIN
    over = angles + low >= np.pi
    farthest = np.where(over, 2 * np.pi - angles - low, np.minimum(angles + high, np.pi)).min(axis=1) + ANGLE_MARGIN
    top, bottom = np.cos(np.clip(nearest, 0, np.pi)), np.cos(np.clip(farthest, 0, np.pi))
    most = top * length * np.where(top > 0, longest, shortest)
    least = bottom * length * np.where(bottom > 0, shortest, longest)
    slack = 1 + 1e-9 * length * longest
    return least - slack, most + slack


class WindowSearch:
    """The ``k`` highest scores inside each slot's window of scores, over one block of rows after the other.

    A slot belongs to an anchor and looks among rows of the anchor's label or among all others.
    """

    def __init__(self, anchors: dict[str, np.ndarray], slots: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
        self.anchors, self.same_label, self.k = anchors, same_label, k
        self.vectors, self.length = anchors["vector"], np.linalg.norm(anchors["vector"].astype(float), axis=1)
        self.high, self.bar, self.bar_id = high, low.copy(), np.full(len(low), np.iinfo(np.int64).max)
        self.first = np.searchsorted(slots, np.arange(len(self.vectors) + 1))  # slots are sorted by anchor
        self.some = np.flatnonzero(np.diff(self.first))
        self.best = np.zeros((3, 0), dtype=np.int64)  # slot, score, id
        self.scored = 0

    def add(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, angles: np.ndarray) -> None:
        """Search rows; those of a block are bounded together."""
        length = np.linalg.norm(vectors.astype(float), axis=1)
        # Sums of products stay whole numbers in these types as long as they are below 2**24 or 2**53.
        greatest = self.length.max(initial=0) * length.max(initial=0)
        kind = np.float32 if greatest < 2**24 else np.float64 if greatest < 2**53 else np.int64
        anchors, vectors = self.vectors.astype(kind), vectors.astype(kind)
        for at in range(0, len(ids), BLOCK_ROWS):
            part = slice(at, at + BLOCK_ROWS)
            self._add_block(ids[part], labels[part], vectors[part], angles[part], length[part], anchors)

    def _add_block(self, ids, labels, vectors, angles, length, anchors) -> None:
        if not len(self.some):
            return
        low, high = (f.reduceat(x, self.first[self.some]) for f, x in ((np.minimum, self.bar), (np.maximum, self.high)))
        least, most = score_bounds(
            self.anchors["angles"][self.some], self.length[self.some], angles.min(axis=0), angles.max(axis=0), length.min(), length.max()
        )
        overlap = (most >= low) & (least <= high)
        if self.same_label:
            overlap &= np.isin(self.anchors["label"][self.some], labels)
        some, low, high = self.some[overlap], low[overlap, None], high[overlap, None]
        scores = anchors[some] @ vectors.T
        self.scored += scores.size
        fits = (scores >= low) & (scores <= high) & ((self.anchors["label"][some][:, None] == labels) == self.same_label)
        anchor, row = np.nonzero(fits)
        value, anchor, vec_id = scores[anchor, row].astype(np.int64), some[anchor], ids[row]
        n = np.diff(self.first)[anchor]
        slot = np.repeat(self.first[anchor] - np.cumsum(n) + n, n) + np.arange(n.sum())
        value, vec_id, own = np.repeat(value, n), np.repeat(vec_id, n), self.anchors["vec_id"][np.repeat(anchor, n)]
        better = (value > self.bar[slot]) | ((value == self.bar[slot]) & (vec_id <= self.bar_id[slot]))
        better &= (value <= self.high[slot]) & (vec_id != own)
        if better.any():
            self._keep(np.stack([slot[better], value[better], vec_id[better]]))

    def _keep(self, found: np.ndarray) -> None:
        touched = np.isin(self.best[0], found[0])
        both = np.concatenate([self.best[:, touched], found], axis=1)
        both = both[:, np.lexsort((both[2], -both[1], both[0]))]
        place = np.arange(both.shape[1]) - np.searchsorted(both[0], both[0])
        last = both[:, place == self.k - 1]
        self.bar[last[0]], self.bar_id[last[0]] = last[1], last[2]
        self.best = np.concatenate([self.best[:, ~touched], both[:, place < self.k]], axis=1)


def _whole(vectors: pa.Array, scale: float) -> np.ndarray:
    values = vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)
    return np.floor(scale * values).astype(np.int32)


def _lists(values: np.ndarray) -> pa.Array:
    ends = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(ends, pa.array(values.ravel()))


def _with_angles(directions: np.ndarray, scale: float):
    """Whole-number vectors with their angles to the directions and the nearest of these."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _whole(batch.column("vector"), scale)
                angles = angles_to(directions, vectors)
                columns = [batch.column("vec_id"), batch.column("label"), _lists(vectors), _lists(angles.astype(np.float32))]
                names = ["vec_id", "label", "vector", "angles", "cell"]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(angles.argmin(axis=1).astype(np.int32))], names=names)

    return describe


def _arrays(rows: pa.RecordBatch | pa.Table) -> dict[str, np.ndarray]:
    columns = {c: rows.column(c) for c in ("vec_id", "label", "vector", "angles")}
    columns = {c: v.combine_chunks() if isinstance(v, pa.ChunkedArray) else v for c, v in columns.items()}
    whole = {c: columns[c].to_numpy() for c in ("vec_id", "label")}
    lists = {c: columns[c].flatten().to_numpy().reshape(len(columns[c]), -1) for c in ("vector", "angles")}
    # Stored angles are rounded to 32 bits, which the margin covers.
    return whole | {"vector": lists["vector"], "angles": lists["angles"].astype(np.float64)}


def _search(anchors: dict[str, np.ndarray], slots: np.ndarray, low: np.ndarray, high: np.ndarray, same_label: bool, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        windows = WindowSearch(anchors, slots, low, high, same_label, k)
        for batch in batches:
            if batch.num_rows:
                rows = _arrays(batch)
                windows.add(rows["vec_id"], rows["label"], rows["vector"], rows["angles"])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in windows.best], names=["slot", "score", "vec_id"])

    return search


def _highest(rows: DataFrame, search, k: int) -> DataFrame:
    found = rows.mapInArrow(search, "slot long, score long, vec_id long")
    first = Window.partitionBy("slot").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(first)).filter(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, percent: tuple[int, int] = (30, 90), scale: float = 256.0
) -> DataFrame:
    """Rows of other labels that score between two shares of a positive's score, highest first.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``anchors`` has the ``vec_id`` of those to
    mine for. Each component x counts as floor(scale * x), and a score is the inner product with the
    anchor. An anchor's positives are the ``positives`` other rows of its label with the highest scores.
    For each of them the first ``negatives`` rows of other labels are returned whose score is from
    ``percent[0]`` to ``percent[1]`` % of the positive's: ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``. Equal scores are ordered by ``vec_id``.

    Rows take no part if the id, label or vector is null, if a component is null or not finite, if the
    vector has another length than most, or if it is so long that its scores would exceed 55 bits. Of
    several rows with an id one counts.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    whole = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.abs(scale * x) + 1, F.lit(2.0)))
    usable = (
        vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"), F.col("embedding").cast("array<double>").alias("vector"))
        .filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size("vector") > 0))
        .filter(F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
        .filter(whole < LONGEST)
    )
    sizes = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    if sizes is None:
        return spark.createDataFrame([], result)
    usable = usable.filter(F.size("vector") == sizes["n"]).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    usable = materialize(usable.select("vec_id", "row.label", "row.vector"))
    n = usable.count()
    chosen = F.pmod(F.xxhash64("vec_id"), F.lit(1 << 30)) < int(min(1.0, FIT_SAMPLE / n) * (1 << 30))
    sample = usable.filter(chosen).toArrow().sort_by("vec_id")
    sample = _whole(sample.column("vector").combine_chunks(), scale) if len(sample) else np.ones((1, sizes["n"]))
    parts = max(spark.sparkContext.defaultParallelism, -(-n // PART_ROWS))
    order = ["label", "cell", F.col("angles")[F.col("cell")], "vec_id"]
    rows = usable.mapInArrow(_with_angles(fit_directions(sample), scale), ROW_SCHEMA)
    rows = materialize(rows.repartitionByRange(parts, *order).sortWithinPartitions(*order))

    asked = materialize(rows.join(anchors.select(F.col("vec_id").cast("long").alias("vec_id")).distinct(), "vec_id", "left_semi"))
    blocks = -(-asked.count() // BLOCK_ANCHORS)
    mined = spark.createDataFrame([], result)
    for block in range(blocks):
        some = _arrays(asked.filter(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == block).toArrow())
        mined = mined.union(_mine_for_block(rows, some, positives, negatives, percent))
    return mined


def _mine_for_block(rows: DataFrame, anchors: dict[str, np.ndarray], positives: int, negatives: int, percent: tuple[int, int]) -> DataFrame:
    """Results for the anchors of one block, which every task holds."""
    spark = rows.sparkSession
    count = len(anchors["vec_id"])
    any_score = np.full(count, -(2**62)), np.full(count, 2**62)
    near = _highest(rows, _search(anchors, np.arange(count), *any_score, True, positives), positives)
    near = near.select("slot", "score", "vec_id").toArrow().sort_by([("slot", "ascending"), ("score", "descending"), ("vec_id", "ascending")])
    anchor, score, positive = (near.column(c).to_numpy() for c in ("slot", "score", "vec_id"))
    low, high = -(-percent[0] * score // 100), percent[1] * score // 100
    windows = pa.table({"slot": np.arange(len(anchor)), "anchor_id": anchors["vec_id"][anchor], "positive_id": positive, "positive_score": score})
    found = materialize(_highest(rows, _search(anchors, anchor, low, high, False, negatives), negatives))
    return (
        found.withColumnsRenamed({"vec_id": "negative_id", "score": "negative_score"})
        .join(spark.createDataFrame(windows), "slot")
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )
