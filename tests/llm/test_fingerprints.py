"""Fingerprints: the edited texts exactly, likeness against that of the whole shingle sets."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from isotherm.llm.fingerprints import compare_with_edits, containment, likeness, sketch


def edited(rows):
    """{doc_id: edited text} for rows with distinct ids."""
    texts = [(i, t or "") for i, t in sorted(rows, reverse=True)]
    out = {}
    for (i, text), (_, following) in zip(texts, texts[1:] + texts[:1], strict=True):
        half = len(text) // 2
        out[i] = text[: len(text) - half] + following[:half]
    return out


def shingles(text):
    words = text.encode().split()
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_edited_texts_and_likeness(spark):
    rng = random.Random(4)
    words = ["alpha", "bé", "𝒳y", "of", "to", "gamma", "d", "epsilon"]
    rows = [(i * i - 50, " ".join(rng.choices(words, k=rng.choice([2, 9, 2000, 3000])))) for i in range(60)]
    rows += [(10**12, None), (-(10**12), ""), (7, "same text here"), (10**11, "same text here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: r for r in compare_with_edits(docs).select("document.doc_id", "document.text", "*").collect()}
    expected = edited(rows)
    assert {i: r.edited_text for i, r in got.items()} == expected
    assert got[7].fingerprint == got[10**11].fingerprint
    for i, text in rows:
        a, b = shingles(text or ""), shingles(expected[i])
        assert got[i].n_chars == len(text or "")
        if len(a) > 1000:
            assert abs(got[i].near_edited - len(a & b) / len(a | b)) < 0.15
        assert 0 <= got[i].near_next <= 1


def test_containment_of_unequal_texts(spark):
    rng = random.Random(6)
    book = [str(rng.randrange(10**6)) for _ in range(30_000)]
    row = spark.createDataFrame([(" ".join(book), " ".join(book[5000:8000]))], "a string, b string")
    a, b = sketch(F.col("a")), sketch(F.col("b"))
    inside, like = row.select(containment(b, a), likeness(a, b)).first()
    assert inside > 0.97 and 0.05 < like < 0.15


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a b", "x"), (1, "a b", "x"), (None, None, None)], "doc_id long, text string, sketch string")
    rows = compare_with_edits(docs).select("document.doc_id", "document.sketch", "edited_text", "near_edited").collect()
    assert sorted(r.edited_text for r in rows) == ["", "a ", "a a"]
    single = spark.createDataFrame([(3, "abcd")], "doc_id long, text string")
    assert compare_with_edits(single).select("edited_text").first()[0] == "abab"
    assert compare_with_edits(docs.limit(0)).collect() == []
