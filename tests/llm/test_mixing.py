"""Source mixing: targets, apportionment and what is taken, against direct computations."""

from __future__ import annotations

import heapq
import random

import pytest

from isotherm.llm.mixing import apportion, mix_sources, mixed_documents


def highest_quotients(votes, seats):
    """Sainte-Lague seats by handing them out one at a time."""
    won = dict.fromkeys(votes, 0)
    heap = [(-v, k) for k, v in votes.items() if v]
    heapq.heapify(heap)
    for _ in range(seats if heap else 0):
        _, k = heapq.heappop(heap)
        won[k] += 1
        heapq.heappush(heap, (-votes[k] / (2 * won[k] + 1), k))
    return won


def targets(sizes):
    """Targets by handing the excess on until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full = sum(sizes.values()), set()
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        share = {s: 3 * sizes[s] if s in full else left * weight[s] / sum(weight[x] for x in sizes if x not in full) for s in sizes}
        over = {s for s in sizes if s not in full and share[s] > 3 * sizes[s]}
        if not over:
            return share
        full |= over


def test_apportionment_is_by_highest_quotients(spark):
    rng = random.Random(1)
    groups = {g: {f"s{i:02}": rng.choice([0, 1, 7, rng.randrange(100), rng.randrange(10_000)]) for i in range(rng.randrange(1, 30))} for g in range(25)}
    seats = {g: rng.randrange(500) for g in groups}
    rows = [(g, k, v, seats[g]) for g, votes in groups.items() for k, v in votes.items()]
    table = spark.createDataFrame(rows, "g int, k string, v long, seats long")
    got = {(r.g, r.k): r.quota for r in apportion(table, "g", "k", "v", "seats").collect()}
    for g, votes in groups.items():
        assert {k: got[g, k] for k in votes} == highest_quotients(votes, seats[g])


def test_takes_words_near_the_targets(spark):
    rng = random.Random(2)
    names = ["big", "b", None, "é", "Z", "tiny"]
    rows = [(i, " ".join("w" * rng.randrange(1, 900)), rng.choice(names[:1] * 5 + names[1:5])) for i in range(600)]
    rows += [(900, "a few words", "tiny"), (901, None, "empty"), (902, "", "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    got = mix_sources(docs).select("document.doc_id", "document.source", "size", "source_size", "target", "taken").collect()
    sizes, taken = {}, {}
    for r in got:
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.taken
        assert 0 <= r.taken <= 3 * r.size
    expected = targets(sizes)
    for r in got:
        assert r.source_size == sizes[r.source] and r.target == pytest.approx(expected[r.source])
    for source, words in taken.items():
        assert abs(words - expected[source]) <= 16
    again = mix_sources(docs.repartition(7)).select("document.doc_id", "taken").collect()
    assert {tuple(r) for r in again} == {(r.doc_id, r.taken) for r in got}


def test_mixed_documents_hold_the_taken_words(spark):
    rows = [(1, "a b  c", "x", 5), (2, "d e f g\nh i", "y", 6), (3, None, None, 7), (4, "j", "z", 8), (1, "a b  c", "x", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int")
    mixed = mix_sources(docs, block_words=1)
    wanted = sum(r.taken for r in mixed.collect())
    out = mixed_documents(mixed)
    assert out.columns == docs.columns
    assert sum(len(r.text.split()) for r in out.collect()) == wanted
    assert mix_sources(docs.limit(0)).collect() == []
