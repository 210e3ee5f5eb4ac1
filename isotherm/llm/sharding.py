"""Placing rows on shards by a hierarchical weighted hash tree.

A row descends from the root over regions and racks to a shard. At each node it draws a number for
every child from its key, scaled by the child's weight, and follows the smallest. A draw depends on
the key, the child's name and its weight alone, so when weights change, rows move only into or out
of the subtrees whose weights changed. A shard added as a region of its own takes rows only into
itself.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.words import with_document

#: Parts of each shard within which rows are numbered, so that no task numbers a whole shard.
SLOT_PARTS = 1024


class Shard(NamedTuple):
    """A leaf of the tree: its number, where it stands, and its share of the rows."""

    number: int
    region: str
    rack: str
    weight: float = 1.0


def even_tree(shards: int, regions: int = 4, racks: int = 2) -> list[Shard]:
    """``shards`` equal shards over ``regions`` regions of ``racks`` racks each."""
    return [Shard(i, f"region-{i % regions}", f"rack-{i // regions % racks}") for i in range(shards)]


def with_new_region(tree: Sequence[Shard], weight: float = 1.0) -> list[Shard]:
    """The tree with one more shard, which opens a region of its own."""
    number = max(s.number for s in tree) + 1
    return [*tree, Shard(number, f"added-{number}", "rack-0", weight)]


def _children(tree: Sequence[Shard]) -> dict[str, dict[str, float]]:
    """Weights of the children of every inner node; nodes are named by their path."""
    nodes: dict[str, dict[str, float]] = {}
    for s in tree:
        path = ["", f"/{s.region}", f"/{s.region}/{s.rack}", f"/{s.region}/{s.rack}/{s.number}"]
        for parent, child in zip(path, path[1:], strict=False):
            below = nodes.setdefault(parent, {})
            below[child] = below.get(child, 0.0) + s.weight
    return nodes


def shard_of(key: Column, tree: Sequence[Shard]) -> Column:
    """The number of the shard on which ``key`` falls."""
    table = F.create_map(
        *[
            x
            for parent, below in _children(tree).items()
            for x in (
                F.lit(parent),
                F.array(*[F.struct(F.lit(c).alias("child"), F.lit(w).alias("weight")) for c, w in below.items() if w > 0]),
            )
        ]
    )

    def follow(node: Column) -> Column:
        def draw(child: Column) -> Column:
            uniform = (F.shiftrightunsigned(F.xxhash64(key, child["child"]), 11) + F.lit(0.5)) / F.lit(2.0**53)
            return F.struct((-F.log(uniform) / child["weight"]).alias("drawn"), child["child"].alias("child"))

        return F.array_min(F.transform(F.element_at(table, node), draw))["child"]

    return F.substring_index(follow(follow(follow(F.lit("")))), "/", -1).cast("int")


def place_documents(docs: DataFrame, tree: Sequence[Shard]) -> DataFrame:
    """Place every row on a shard by its ``doc_id`` and number the rows of each shard.

    Returns ``document``, ``size`` (UTF-8 bytes of the text plus 1; a null text has none),
    ``text_crc32``, ``shard``, ``slot`` (0, 1, 2 ... without gaps in each shard) and
    ``grown_shard``: where the row falls once one more shard is added as a region of its own.

    Rows that share an id fall on the same shard, as do all rows without an id. The slots of equal
    rows are interchangeable.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    key = F.col("doc_id").cast("long")
    placed = with_document(
        docs,
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        shard_of(key, tree).alias("shard"),
        shard_of(key, with_new_region(tree)).alias("grown_shard"),
        F.pmod(F.xxhash64(F.lit("part"), key, text), F.lit(SLOT_PARTS)).alias("part"),
    )
    counts = placed.groupBy("shard", "part").agg(F.count("*").alias("rows"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("shard", "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("document.doc_id", "text_crc32", "size"))
    return (
        placed.withColumn("within", within - 1)
        .join(firsts, ["shard", "part"])
        .select("document", "size", "text_crc32", "shard", (F.col("first") + F.col("within")).alias("slot"), "grown_shard")
    )
