"""Held-out accuracy of the toxicity and language models on text made up for the test."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

from isotherm.llm.languages import identify_languages
from isotherm.llm.toxicity import score_toxicity

SYLLABLES = {"aa": ["tha", "ing", "on", "er", "wh"], "bb": ["sch", "ung", "keit", "ä", "ein"], "cc": ["ción", "os", "ll", "ra", "ue"]}
INSULTS = ["grobnik", "snarvel", "plodfaced"]


def sentence(rng, lang, n):
    return [("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4)))) for _ in range(n)]


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(0)
    rows = []
    for i in range(900):
        words = sentence(rng, rng.choice(list(SYLLABLES)), rng.randrange(20, 300))
        toxic = int(i % 7 == 0)
        for _ in range(toxic * (2 + len(words) // 50)):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS).capitalize())
        rows.append((i, " ".join(words), toxic))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = score_toxicity(docs, docs.filter("doc_id % 3 > 0").select("doc_id", "toxic")).filter("document.doc_id % 3 = 0")
    got = scored.select("document.toxic", "predicted", "score").collect()
    hits = sum(r.toxic and r.predicted for r in got)
    assert all(0 <= r.score <= 1 for r in got)
    assert hits >= 0.9 * sum(r.toxic for r in got) and hits >= 0.9 * sum(r.predicted for r in got)


def test_toxicity_without_spaces(spark):
    rng = random.Random(4)
    signs = [chr(0x4E00 + i) for i in range(300)]
    insults = ["".join(rng.choices(signs, k=5)) for _ in range(3)]  # made up
    rows = []
    for i in range(900):
        text = rng.choices(signs, k=rng.randrange(30, 300))
        for _ in range(int(i % 7 == 0) * (2 + len(text) // 50)):
            text.insert(rng.randrange(len(text)), rng.choice(insults))
        rows.append((i, "".join(text), int(i % 7 == 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    got = score_toxicity(docs, docs.filter("doc_id % 3 > 0")).filter("document.doc_id % 3 = 0").select("document.toxic", "predicted").collect()
    hits = sum(r.toxic and r.predicted for r in got)
    assert hits >= 0.9 * sum(r.toxic for r in got) and hits >= 0.9 * sum(r.predicted for r in got)


def test_languages_on_held_out_texts(spark):
    rng = random.Random(1)
    langs = [rng.choice(list(SYLLABLES)) for _ in range(400)]
    rows = [(i, " ".join(sentence(rng, x, rng.randrange(5, 200))), x) for i, x in enumerate(langs)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    got = identify_languages(docs, docs.filter("doc_id % 2 = 0")).filter("document.doc_id % 2 = 1")
    got = got.select("document.lang", "lang_pred", "score").collect()
    assert sum(r.lang == r.lang_pred for r in got) >= 0.97 * len(got) and all(0 <= r.score <= 1 for r in got)


def test_odd_rows(spark):
    rows = [(1, None, None, 1), (2, "", "aa", 0), (3, " 12 %% \n", "aa", None), (4, "tha ing", None, 0), (None, "x", "bb", 1), (4, "tha ing", None, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, score int")
    found = {(r[0], r[1]): r[2] for r in identify_languages(docs, docs).select("document.doc_id", "lang_pred", "score").collect()}
    assert found[1, "und"] == found[2, "und"] == found[3, "und"] == 0.0 and len(found) == 5
    labels = docs.select("doc_id", F.col("score").alias("toxic"))
    assert score_toxicity(docs, labels).filter("score between 0 and 1").count() == 6
    assert score_toxicity(docs, labels.limit(0)).filter("score = 0 and predicted = 0").count() == 6
    assert identify_languages(docs, docs.limit(0)).filter("lang_pred = 'und'").count() == 6
    empty = docs.limit(0)
    assert score_toxicity(empty, labels).collect() == [] and identify_languages(empty, docs).collect() == []
