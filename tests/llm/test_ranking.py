"""Ranked search against direct scoring of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from isotherm.llm import ranking
from isotherm.llm.ranking import NO_ID, Bars, DualTreeSearch, Level, rank_documents

TERM = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms_of(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def direct_ranks(docs, items, k):
    """{item_id: [(doc_id, score)]} by scoring every pair."""
    counted = [(i, Counter(terms_of(t))) for i, t in docs]
    counted = [(i, c) for i, c in counted if c]
    total, length = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(t for _, c in counted for t in c)
    wanted = {}
    for item, text in items:
        if item is not None:
            wanted.setdefault(item, set()).update(terms_of(text))
    out = {}
    for item, terms in wanted.items():
        found = []
        for i, c in counted:
            m = 10 + 90 * sum(c.values()) * total // length
            score = sum(
                math.floor(1000 * math.log((2 * total + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms if c[t]
            )
            if score > 0:
                found.append((-score, i is None, i or 0))
        if found:
            out[item] = [(None if none else i, -s) for s, none, i in sorted(found)[:k]]
    return out


def ranked(docs, items, k):
    out = {}
    for row in sorted(rank_documents(docs, items, k).collect(), key=lambda r: (r.item_id, r.rank)):
        out.setdefault(row.item_id, []).append((row.doc_id, row.score))
        assert row.rank == len(out[row.item_id])
    return out


def test_equals_direct_scoring(spark, monkeypatch):
    monkeypatch.setattr(ranking, "FIRST_DOCUMENTS", 150)  # the first bar comes from a part of the documents
    rng = random.Random(8)
    words = [a + b for a in ("Ba", "ko", "ñi", "7t", "Éu") for b in ("n", "rr", "the", "É", "x9")] + ["the", "of"] * 6
    docs = [(i * 2, " ".join(rng.choices(words, k=rng.choice([1, 5, 40, 300])))) for i in range(600)]
    docs += [(i * 2 + 1, docs[7][1].upper()) for i in range(300)]  # many equal scores
    docs += [(None, docs[3][1]), (5000, None), (5001, ""), (5002, " .,; "), (5003, "the " * 400_000), (2, docs[1][1])]
    items = [(i, "-".join(rng.choices(words, k=rng.choice([1, 4, 25])))) for i in range(40)]
    items += [(3, "ban KORR"), (90, None), (91, "!?"), (92, "unheard"), (None, "ban"), (93, docs[7][1])]
    d = spark.createDataFrame(docs, "doc_id long, text string").repartition(5)
    q = spark.createDataFrame([(*x, 1) for x in items], "item_id long, text string, score int")
    for k in (1, 10):
        assert ranked(d, q, k) == direct_ranks(docs, items, k)
    assert ranked(d.limit(0), q, 3) == {} == ranked(d, q.limit(0), 3)


def test_bounds_leave_out_most_pairs():
    rng = np.random.default_rng(1)
    # Made-up documents on 64 subjects with 20 terms each, and one query a subject.
    subject = np.sort(rng.integers(0, 64, 4096))
    terms = np.sort(np.stack([rng.permutation(20)[:8] for _ in subject]) + 20 * subject[:, None], axis=1)
    leaves = Level(np.arange(4097) * 8, terms.ravel(), rng.integers(1, 1000, 4096 * 8))
    queries = Level(np.arange(65) * 20, np.arange(64 * 20), np.ones(64 * 20, dtype=np.int64))
    search = DualTreeSearch(queries, 64 * 20, 5, Bars(np.ones(64, dtype=np.int64), np.full(64, NO_ID)))
    search.add(leaves, np.arange(4096))
    assert search.compared < 64 * 4096 / 50
    score = leaves.values.reshape(-1, 8).sum(axis=1)
    for query, (scores, _) in enumerate(search.best):
        assert scores.tolist() == sorted(score[subject == query])[::-1][:5]
