"""Passage removal against a direct comparison of all windows."""

from __future__ import annotations

import random

from isotherm.llm.passages import remove_repeated_passages


def removed_by_comparison(rows, window):
    """(doc_id, kept text) for rows with distinct ids, comparing every window with all earlier ones."""
    seen, out = set(), {}
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        words = (text or "").encode().split()
        drop = set()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if key in seen:
                drop.update(range(i, i + window))
            seen.add(key)
        out[doc_id] = b" ".join(w for i, w in enumerate(words) if i not in drop).decode()
    return out


def test_equals_comparison_of_all_windows(spark):
    rng = random.Random(5)
    vocabulary = ["a", "b", "é", "of", "the", "\x00", "end."]
    passage = [" ".join(rng.choices(vocabulary, k=12)) for _ in range(3)]
    rows = []
    for i in range(80):
        parts = [rng.choice(["", *passage, *passage]) for _ in range(rng.randrange(5))]
        parts.insert(rng.randrange(len(parts) + 1), " ".join(rng.choices(vocabulary, k=rng.randrange(12))))
        rows.append((i * 7 % 101, rng.choice([" ", "\n", "\t \x0b"]).join(parts)))
    rows += [(200, None), (201, ""), (202, " \n"), (203, "a " * 3000), (204, "a b c")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    for window in (4, 8):
        got = {r[0]: r[1] for r in remove_repeated_passages(docs, window).select("document.doc_id", "kept_text").collect()}
        assert got == removed_by_comparison(rows, window)


def test_odd_rows(spark):
    text = "one two three four five six"
    rows = [(1, text, 9), (1, text, 9), (2, text, 1), (None, text, 2), (3, "x y", 3), (3, "p q r " + text, 4)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_removed int")
    got = remove_repeated_passages(docs, 4).selectExpr(
        "document.doc_id", "document.n_removed extra", "kept_text", "n_words", "n_removed"
    )
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [
            (1, 9, text, 6, 0),
            (1, 9, text, 6, 0),
            (2, 1, "", 6, 6),
            (None, 2, "", 6, 6),
            (3, 3, "x y", 2, 0),
            (3, 4, "p q r", 9, 6),
        ],
        key=str,
    )
    assert remove_repeated_passages(docs.limit(0)).collect() == []
