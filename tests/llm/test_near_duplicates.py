"""Near-duplicate groups against a comparison of all pairs."""

from __future__ import annotations

import random

from isotherm.llm.near_duplicates import near_duplicate_groups


def shingles(text, size):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    words = lowered.encode().split()
    if not words:
        return set()
    return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))}


def groups_by_comparison(rows, size):
    """{doc_id: (set size, smallest reachable id)} from all pairs of rows with distinct ids."""
    sets = {i: shingles(t, size) for i, t in rows}
    label = {i: i for i in sets}

    def root(i):
        while label[i] != i:
            i = label[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                label[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), root(i)) for i in ids}


def test_equals_comparison_of_all_pairs(spark):
    rng = random.Random(3)
    words = [a + b for a in "bcdfgÉs" for b in ("an", "or", "É", "the")]
    rows = []
    for i in range(25):
        text = rng.choices(words, k=rng.choice([1, 3, 12, 60, 200]))
        rows.append((len(rows) * 3, " ".join(text)))
        for _ in range(rng.randrange(8)):
            copy = [rng.choice(words) if rng.random() < 0.04 else w for w in text]
            rows.append((len(rows) * 3, rng.choice([" ", "\n"]).join(copy).swapcase()))
    rows += [(1, None), (2, ""), (4, " \t"), (5, "same same same same"), (7, "SAME same"), (8, "x " * 5000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for size in (2, 5):
        got = near_duplicate_groups(docs, size).select("document.doc_id", "n_shingles", "component_id", "kept").collect()
        expected = groups_by_comparison(rows, size)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
        assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_pairs_inside_families_from_one_template(spark):
    rng = random.Random(5)
    rows = []
    # Made-up texts: families alike by 0.6 and 0.78, with pairs inside that are alike by 0.85 and 0.82.
    for family, (common, shared) in enumerate([(150, 34), (175, 5)]):
        template = [f"t{family}x{i}" for i in range(common)]
        for i in range(150):
            own = [f"d{family}x{i}x{k}" for k in range(200 - common)]
            near = own[:shared] + [w + "n" for w in own[shared:]]
            rows += [(len(rows) + k, " ".join(template + words)) for k, words in enumerate((own, near))]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    got = near_duplicate_groups(docs, 2).select("document.doc_id", "n_shingles", "component_id").collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (199, i - i % 2) for i, _ in rows}


def test_odd_rows(spark):
    rows = [(5, "a b c", 1), (5, "a b c", 1), (5, "d e f", 2), (3, "a b c", 3), (9, "d e f", 4), (None, "a b c", 5), (4, None, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, kept int")
    got = near_duplicate_groups(docs, 2).selectExpr("document.doc_id", "document.kept extra", "component_id", "kept")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(
        [(5, 1, 3, False), (5, 1, 3, False), (5, 2, 3, False), (3, 3, 3, True), (9, 4, 3, False), (None, 5, None, True), (4, 6, 4, True)],
        key=str,
    )
    assert near_duplicate_groups(docs.limit(0), 2).collect() == []
