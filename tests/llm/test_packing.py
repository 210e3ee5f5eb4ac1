"""Sequence packing: an exact round trip of all token ids, and close to the fewest sequences."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from isotherm.llm.packing import WordTokenizer, best_fit_patterns, pack_documents, packing_plan


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


# Texts with unusual white space, made up for the test.
ODD_TEXTS = [
    "", " ", "  a", "a  b", "a \n b", "\n\n a", "it's  we'll 'S", "x\t y z\t", "end ", "é  b c", "<|endoftext|> a",
    "1234 5,6 !? -- ...", "a\x1c b\x85 c", "日本語 テキスト 🎉 🎉🎉", "a " * 50, "tab\tx y", "　 x", "A\r\n B C\r\nD",
]


def test_word_lookup_gives_the_tokenizers_ids(tokenizer):
    rng = random.Random(0)
    words = WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    texts = ODD_TEXTS + ["".join(rng.choices(" \n\tab'sé1., ", k=40)) for _ in range(500)]
    for text in texts:
        expected = np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()
        assert words.encode(text) == expected, repr(text)


def test_round_trip(spark, tokenizer):
    rng = random.Random(1)
    rows = [(i, " ".join(rng.choices(["of", "the", "thation", "é"], k=rng.choice([1, 20, 60, 300])))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "a  b"), (5, rows[5][1]), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    capacity, sequences, pieces, total = 64, {}, {}, 0
    ids = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for i, t in rows}
    for r in pack_documents(docs, capacity=capacity).collect():
        own = ids[r.doc_id][r.start : r.start + r.length]
        assert len(own) == r.length <= capacity
        assert zlib.crc32(np.array(own, dtype="<u4").tobytes()) == r.ids_crc32
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
        pieces.setdefault(r.doc_id, []).append((r.piece, r.start, r.length))
        total += r.length
    for doc_id, cut in pieces.items():
        cut = sorted(set(cut))
        assert [p for p, _, _ in cut] == list(range(len(cut)))
        assert [s for _, s, _ in cut] == [0, *np.cumsum([n for _, _, n in cut])[:-1]]
        assert sum(n for _, _, n in cut) == len(ids[doc_id]) and all(n == capacity for _, _, n in cut[1:])
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    assert total == sum(len(ids[i]) for i, _ in rows)
    assert len(sequences) <= -(-total // capacity) + 3
    assert pack_documents(docs.limit(0)).collect() == []


def test_plan_places_everything_in_few_sequences():
    rng = np.random.default_rng(2)
    for lengths in (rng.integers(1, 257, 30_000), rng.integers(140, 257, 999), np.full(77, 100), np.array([], dtype=int)):
        histogram = np.bincount(lengths, minlength=257)
        plan = packing_plan(histogram)
        placed = np.zeros(257, dtype=int)
        for pattern, repeats in plan:
            assert sum(pattern) <= 256 and repeats > 0
            for length in pattern:
                placed[length] += repeats
        assert (placed == histogram).all()
        assert sum(r for _, r in plan) <= sum(r for _, r in best_fit_patterns(histogram)) + 2
