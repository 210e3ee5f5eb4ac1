"""Benchmark passages in documents against a scan of every text."""

from __future__ import annotations

import random

from isotherm.llm import contamination, terms
from isotherm.llm.contamination import find_passages, mark_contaminated
from tests.llm.test_ranking import terms_of


def scanned(docs, items, window):
    """[(doc_id, terms, hit terms, item ids)] by looking at every place of every document."""
    wanted = {}
    for item, text in items:
        words = terms_of(text)
        size = min(window, len(words))
        for at in range(len(words) - size + 1) if words and item is not None else []:
            wanted.setdefault(tuple(words[at : at + size]), set()).add(str(item))
    out = []
    for i, text in docs:
        words, hit, found = terms_of(text), set(), set()
        for size in {len(w) for w in wanted}:
            for at in range(len(words) - size + 1):
                if tuple(words[at : at + size]) in wanted:
                    hit.update(range(at, at + size))
                    found |= wanted[tuple(words[at : at + size])]
        out.append((i, len(words), len(hit), sorted(found)))
    return sorted(out, key=str)


def test_equals_scan(spark, monkeypatch):
    monkeypatch.setattr(contamination, "SEGMENT_TERMS", 2000)
    monkeypatch.setattr(terms, "PART_BYTES", 500)  # long texts fall into many parts
    rng = random.Random(4)
    words = ["the", "of", "ño", "Élan", "x7", "Tal", "mor", "42"]
    items = [(i, " ".join(rng.choices(words, k=rng.choice([2, 6, 9, 14])))) for i in range(30)]
    items += [(3, "of the x7 TAL"), (40, None), (41, "--"), (None, "mor mor"), (42, items[5][1])]
    docs = []
    for i in range(120):
        text = rng.choices(words + ["own"], k=rng.choice([0, 4, 60, 900]))
        for _ in range(rng.randrange(3)):
            text[len(text) // 2 : len(text) // 2] = (rng.choice(items)[1] or "").upper().split()
        docs.append((i, ", ".join(text)))
    docs += [(None, docs[9][1]), (7, docs[7][1]), (7, docs[8][1]), (500, None), (501, "")]
    d = spark.createDataFrame([(*x, 0) for x in docs], "doc_id long, text string, n_hit int").repartition(3)
    q = spark.createDataFrame([(*x, 0) for x in items], "item_id long, text string, doc_id int")
    for window in (3, 8):
        got = mark_contaminated(d, q, window).select("document.doc_id", "n_words", "n_hit", "items").collect()
        assert sorted(((r.doc_id, r.n_words, r.n_hit, r["items"]) for r in got), key=str) == scanned(docs, items, window)
    assert mark_contaminated(d.limit(0), q).collect() == []
    assert mark_contaminated(d, q.limit(0)).filter("n_hit > 0 OR size(items) > 0").count() == 0


def test_passages_with_terms_out_of_place(spark):
    item = "alpha beta gamma delta epsilon zeta"
    docs = [(1, f"so {item} end"), (2, "so alpha beta then gamma delta epsilon zeta"), (3, "zeta epsilon delta gamma beta alpha"), (4, "gamma alpha beta")]
    d = spark.createDataFrame(docs, "doc_id long, text string")
    q = spark.createDataFrame([("a", item)], "item_id string, text string")
    found = {(r.doc_id, r.item, r.first_term, r.end_term, r.phrase) for r in find_passages(d, q, 6, tolerance=1).collect()}
    assert found == {(1, "a", 1, 7, True), (2, "a", 1, 8, False)}
    marked = mark_contaminated(d, q, 6, tolerance=1).select("document.doc_id", "n_hit", "n_near").collect()
    assert {tuple(r) for r in marked} == {(1, 6, 0), (2, 0, 7), (3, 0, 0), (4, 0, 0)}
