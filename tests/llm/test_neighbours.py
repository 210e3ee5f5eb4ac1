"""Nearest neighbours: recall and exact scores against a comparison with all vectors."""

from __future__ import annotations

import numpy as np

from isotherm.llm import neighbours
from isotherm.llm.neighbours import nearest_neighbours


def exact(vectors, queries, k):
    """{query: [(vec_id, score)]} by comparison with all vectors."""
    out = {}
    for q in queries:
        scores = sorted((-float(np.dot(vectors[q], v)), i) for i, v in vectors.items() if i != q)
        out[q] = [(i, -s) for s, i in scores[:k]]
    return out


def found(rows):
    out = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r["rank"] == len(out[r.query_id])
    return out


def test_recall_and_scores(spark):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(30, 16))
    vectors = {i: (centres[i % 30] + 0.5 * rng.normal(size=16)) * rng.uniform(0.5, 2) for i in range(4000)}
    vectors |= {4000 + i: vectors[7] for i in range(500)}  # one very common vector
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = found(nearest_neighbours(docs, docs.filter("vec_id % 40 = 0"), k=10).collect())
    expected = exact(vectors, [i for i in vectors if i % 40 == 0], 10)
    assert got.keys() == expected.keys() and all(len(v) == 10 for v in got.values())
    hits = [len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]
    assert np.mean(hits) >= 0.95
    for q, near in got.items():
        assert all(abs(score - float(np.dot(vectors[q], vectors[i]))) < 1e-9 for i, score in near)


def test_recall_over_many_lists(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LIST_VECTORS", 10)
    vectors = dict(enumerate(np.random.default_rng(1).normal(size=(6000, 32))))
    docs = spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "vec_id long, embedding array<double>")
    got = found(nearest_neighbours(docs, docs.filter("vec_id % 100 = 0"), k=10).collect())
    expected = exact(vectors, [i for i in vectors if i % 100 == 0], 10)
    assert np.mean([len({i for i, _ in got[q]} & {i for i, _ in expected[q]}) / 10 for q in expected]) >= 0.9


def test_queries_meet_only_the_lists_they_chose():
    rng = np.random.default_rng(2)
    vectors, asked = rng.normal(size=(300, 8)), rng.normal(size=(40, 8))
    names, lists = np.append(np.arange(290), np.arange(10)), rng.integers(0, 12, 300)
    vectors[290:] = vectors[:10]  # copies in other lists
    chosen = [np.flatnonzero(rng.random(13) < 0.4) for _ in asked]
    got = {}
    for query, vector, _ in zip(*neighbours.best_in_lists(asked, chosen, vectors, names, lists, 5), strict=True):
        got.setdefault(query, []).append(names[vector])
    for query, picked in enumerate(chosen):
        held = {int(n): -float(asked[query] @ v) for n, v, c in zip(names, vectors, lists, strict=True) if c in picked}
        assert got.get(query, []) == sorted(held, key=lambda n: (held[n], n))[:5]


def test_graph_finds_the_lists_to_read():
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(400, 16))
    vectors = (centres[rng.integers(0, 400, 8000)] + 0.2 * rng.normal(size=(8000, 16))).astype(float)
    longest = float(np.linalg.norm(vectors, axis=1).max())
    index = neighbours.fit_centroids(vectors, longest, 800)
    queries = neighbours.lift(vectors[::40], longest)
    rows, lists = neighbours.lists_to_read(index, queries, 1.5)
    far = 2 - 2 * queries @ index.points.T
    wanted = far <= 1.5 * np.maximum(np.sort(far, axis=1)[:, 2:3], 1e-6)
    read = np.zeros_like(wanted)
    read[rows, lists] = True
    assert (read & wanted).sum() >= 0.95 * wanted.sum() and read.mean() < 0.2


def test_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.0]), (1, [0.5, 0.5]), (1, [0.5, 0.5]), (2, [0.5, 0.5]), (3, [0.0, 0.0]), (4, None), (5, [nan, 1.0])]
    rows += [(6, [None, 1.0]), (7, [inf, 0.0]), (8, [-1.0, 0.0]), (9, []), (10, [1.0]), (None, [1.0, 1.0])]
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = found(nearest_neighbours(docs, docs, k=5).collect())
    assert got == {
        0: [(1, 0.5), (2, 0.5), (8, -1.0)],
        1: [(0, 0.5), (2, 0.5), (8, -0.5)],
        2: [(0, 0.5), (1, 0.5), (8, -0.5)],
        8: [(1, -0.5), (2, -0.5), (0, -1.0)],
    }
    assert nearest_neighbours(docs.limit(0), docs).collect() == []
