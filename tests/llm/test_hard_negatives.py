"""Hard negatives against a comparison with every row."""

from __future__ import annotations

import math
import random

import numpy as np

from isotherm.llm.hard_negatives import WindowSearch, angles_to, fit_directions, mine_hard_negatives, score_bounds


def compared(rows, anchors, positives, negatives):
    """Rows of the result from all scores, in Python's whole numbers."""
    whole = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows}
    out = []
    for a in anchors:
        if a not in whole:
            continue
        label, vector = whole[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in whole.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == label][:positives]:
            fits = [(n, i) for n, i, other in scores if other != label and 30 * -s <= 100 * -n <= 90 * -s]
            out += [(a, p, rank, i, -s, -n) for rank, (n, i) in enumerate(fits[:negatives], 1)]
    return sorted(out)


def test_equals_comparison_with_all_rows(spark):
    rng = random.Random(2)
    for scale in (1.0, 3e4):  # scores that need 32 bits, and more
        rows = [(i, [scale * rng.gauss(0.2, 1) for _ in range(6)], rng.randrange(3)) for i in range(700)]
        rows += [(1000 + i, rows[5][1], i % 3) for i in range(300)]  # copies with equal scores
        rows += [(2000, [0.0] * 6, 1), (2001, [-x for x in rows[5][1]], 1)]
        bad = [(3000, None, 1), (3001, [1.0] * 6, None), (3002, [math.nan] * 6, 1), (3003, [math.inf] * 6, 1), (3004, [1.0, None, 1.0, 1.0, 1.0, 1.0], 1)]
        bad += [(3005, [1.0], 1), (None, [1.0] * 6, 1), (3006, [1e300] * 6, 1), (3007, [], 1)]
        vectors = spark.createDataFrame([(*r, 0) for r in rows + bad + rows[:50]], "vec_id long, embedding array<double>, label int, rank int")
        anchors = [*range(0, 700, 25), 1001, 2000, 2001, 3000, 3002]
        got = mine_hard_negatives(vectors, vectors.filter(vectors.vec_id.isin(anchors)), 4, 7).collect()
        assert sorted(map(tuple, got)) == compared(rows, anchors, 4, 7)
    assert mine_hard_negatives(vectors.limit(0), vectors).collect() == []
    assert mine_hard_negatives(vectors, vectors.limit(0)).collect() == []


def test_bounds_hold_and_leave_out_far_blocks():
    rng = np.random.default_rng(3)
    # Made-up clusters in 32 dimensions; each block of rows is one of them.
    centres = rng.normal(size=(40, 32))
    vectors = (1000 * (np.repeat(centres, 128, axis=0) + 0.1 * rng.normal(size=(40 * 128, 32)))).astype(np.int32)
    angles = angles_to(fit_directions(vectors), vectors)
    length = np.linalg.norm(vectors.astype(float), axis=1)
    for block in range(0, len(vectors), 128):
        part = slice(block, block + 128)
        least, most = score_bounds(angles[::64], length[::64], angles[part].min(0), angles[part].max(0), length[part].min(), length[part].max())
        scores = vectors[::64].astype(np.int64) @ vectors[part].astype(np.int64).T
        assert (least <= scores.min(axis=1)).all() and (most >= scores.max(axis=1)).all()
    anchors = {"vec_id": np.arange(0, 5120, 64), "label": np.zeros(80, int), "vector": vectors[::64], "angles": angles[::64]}
    search = WindowSearch(anchors, np.arange(80), np.full(80, -(2**60)), np.full(80, 2**60), True, 5)
    for _ in range(2):  # the second time, every anchor has its bar
        search.scored = 0
        search.add(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors, angles)
    assert search.scored < 80 * len(vectors) / 4
