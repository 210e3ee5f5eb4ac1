"""Shard placement: shares follow weights, slots have no gaps, growth moves rows only where it should."""

from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from isotherm.llm.sharding import Shard, even_tree, place_documents, shard_of


def test_places_and_growth(spark):
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("é"), "id").alias("text"), F.lit(1).alias("shard"))
    rows = place_documents(docs, even_tree(16)).selectExpr("document.doc_id", "document.text", "size", "text_crc32", "shard", "slot", "grown_shard").collect()
    slots = {}
    for r in rows:
        assert r.size == len(r.text.encode()) + 1 and r.text_crc32 == zlib.crc32(r.text.encode())
        assert r.grown_shard in (r.shard, 16)
        slots.setdefault(r.shard, []).append(r.slot)
    assert len(slots) == 16
    assert all(sorted(s) == list(range(len(s))) and 1000 < len(s) < 1500 for s in slots.values())
    assert 900 < sum(r.grown_shard == 16 for r in rows) < 1450


def test_weight_changes_move_rows_within_changed_subtrees(spark):
    tree = even_tree(8, regions=2)
    heavier = [s._replace(weight=3.0) if s.number == 0 else s for s in tree]
    ids = spark.range(20_000)
    rows = ids.select(shard_of(F.col("id"), tree).alias("a"), shard_of(F.col("id"), heavier).alias("b")).collect()
    region = {s.number: s.region for s in tree}
    assert all(region[b] == region[0] for a, b in rows if a != b)
    shares = Counter(b for _, b in rows)
    assert 0.27 < shares[0] / 20_000 < 0.33
    alone = [Shard(7, "r", "k"), Shard(8, "r", "k", 0.0)]
    assert {r[0] for r in ids.select(shard_of(F.col("id"), alone)).distinct().collect()} == {7}


def test_odd_rows(spark):
    rows = [(1, "a"), (1, "a"), (1, "b"), (None, None), (None, ""), (2, "x" * 100_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = place_documents(docs, even_tree(2, regions=1, racks=1)).select("document.doc_id", "size", "shard", "slot").collect()
    assert len({r.shard for r in got if r.doc_id == 1}) == 1 and len({r.shard for r in got if r.doc_id is None}) == 1
    for shard in {r.shard for r in got}:
        slots = sorted(r.slot for r in got if r.shard == shard)
        assert slots == list(range(len(slots)))
    assert sorted(r.size for r in got) == [1, 1, 2, 2, 2, 100_001]
    assert place_documents(docs.limit(0), even_tree(4)).collect() == []
