"""Ranked lexical search of a corpus for many queries at once, exact, over two hierarchies.

A task sorts its documents so that similar ones are neighbours and builds a hierarchy over them:
each node holds, for every term, the greatest value the term has in a document below it. The queries
have a hierarchy of the same kind. The maxima of two nodes bound every score between their members.
If the bound stays below the weakest k-th score of the queries in the node, the whole batch of pairs
is left out; otherwise both nodes are opened. All scores are integers, so bounds need no margin.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.terms import numbered_terms, query_blocks, query_terms
from isotherm.session import materialize, ship_package

#: Members of a node, and documents in one hierarchy.
FAN_OUT, TREE_DOCUMENTS = 8, 4_096

#: Documents whose best scores are the first bar for all others, about.
FIRST_DOCUMENTS = 20_000

#: Stands for a missing document id, which comes last among equal scores.
NO_ID = 2**63 - 1


class Level(NamedTuple):
    """The nodes of one level: ``terms`` and ``values`` of node i are those from ``first[i]`` to ``first[i + 1]``."""

    first: np.ndarray
    terms: np.ndarray
    values: np.ndarray


class Bars(NamedTuple):
    """What a document must beat to enter each query's results: the k-th score and, if equal, that document's id."""

    score: np.ndarray
    doc_id: np.ndarray


def hierarchy(leaves: Level) -> list[Level]:
    """Levels above ``leaves``, each node with the maxima of ``FAN_OUT`` nodes below, up to one node."""
    levels = [leaves]
    while len(levels[-1].first) > 2:
        below = levels[-1]
        node = np.repeat(np.arange(len(below.first) - 1) // FAN_OUT, np.diff(below.first))
        order = np.lexsort((below.terms, node))
        node, terms = node[order], below.terms[order]
        new = np.ones(len(order), dtype=bool)
        new[1:] = (terms[1:] != terms[:-1]) | (node[1:] != node[:-1])
        values = np.maximum.reduceat(below.values[order], np.flatnonzero(new))
        first = np.searchsorted(node[new], np.arange(node[-1] + 2))
        levels.append(Level(first, terms[new], values))
    return levels


def dot_products(level: Level, nodes: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Sum of weight times value over the terms of each of ``nodes``, none of which is empty."""
    n = level.first[nodes + 1] - level.first[nodes]
    heads = np.cumsum(n) - n
    at = np.repeat(level.first[nodes] - heads, n) + np.arange(n.sum())
    return np.add.reduceat(weights[level.terms[at]] * level.values[at], heads)


class DualTreeSearch:
    """Keeps the ``k`` best documents of every query over one hierarchy of documents after the other."""

    def __init__(self, queries: Level, vocabulary: int, k: int, bars: Bars):
        self.queries, self.k = hierarchy(queries), k
        self.weights = np.zeros(vocabulary, dtype=np.int64)
        self.bars = Bars(bars.score.copy(), bars.doc_id.copy())
        self.best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(bars.score)
        self.compared = 0

    def add(self, leaves: Level, doc_ids: np.ndarray) -> None:
        """Search documents given as one leaf each, in an order that keeps similar ones together."""
        self.docs, self.ids = hierarchy(leaves), doc_ids
        self.least = [doc_ids]
        for level in self.docs[1:]:
            below = self.least[-1]
            self.least.append(np.minimum.reduceat(below, np.arange(0, len(below), FAN_OUT)))
        self._open(len(self.queries) - 1, 0, len(self.docs) - 1, np.zeros(1, dtype=np.int64))

    def _open(self, query_level: int, query: int, level: int, nodes: np.ndarray) -> None:
        """Bound one query node against document nodes of one level and go on below those that may matter."""
        terms = slice(*self.queries[query_level].first[query : query + 2])
        terms, values = self.queries[query_level].terms[terms], self.queries[query_level].values[terms]
        if not len(terms):
            return
        self.weights[terms] = values
        if query_level:
            bounds = dot_products(self.docs[level], nodes, self.weights)
            self.weights[terms] = 0
            size = FAN_OUT**query_level
            nodes = nodes[bounds >= self.bars.score[query * size : (query + 1) * size].min()]
            if len(nodes):
                for below in self._below(self.queries, query_level, np.array([query])):
                    self._open(query_level - 1, below, max(level - 1, 0), self._below(self.docs, level, nodes))
        else:
            self._descend(query, level, nodes)
            self.weights[terms] = 0

    def _descend(self, query: int, level: int, nodes: np.ndarray) -> None:
        """Search below document nodes for one query, the most promising first."""
        bounds = dot_products(self.docs[level], nodes, self.weights)
        if not level:
            self.compared += len(nodes)
            return self._keep(query, bounds, self.ids[nodes])
        order = np.argsort(-bounds, kind="stable")
        nodes, bounds, step = nodes[order], bounds[order], 2
        while len(nodes):
            bar, bar_id = self.bars.score[query], self.bars.doc_id[query]
            open_ = (bounds > bar) | ((bounds == bar) & (self.least[level][nodes] <= bar_id))
            nodes, bounds = nodes[open_], bounds[open_]
            if len(nodes):
                self._descend(query, level - 1, self._below(self.docs, level, nodes[:step]))
            nodes, bounds, step = nodes[step:], bounds[step:], step * 4

    @staticmethod
    def _below(levels: list[Level], level: int, nodes: np.ndarray) -> np.ndarray:
        if not level:
            return nodes
        below = (nodes[:, None] * FAN_OUT + np.arange(FAN_OUT)).ravel()
        return below[below < len(levels[level - 1].first) - 1]

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        bar = self.bars.score[query]
        good = (scores > bar) | ((scores == bar) & (ids <= self.bars.doc_id[query]))
        if not good.any():
            return
        scores = np.append(self.best[query][0], scores[good])
        ids = np.append(self.best[query][1], ids[good])
        order = np.lexsort((ids, -scores))[: self.k]
        self.best[query] = scores[order], ids[order]
        if len(order) == self.k:
            self.bars.score[query], self.bars.doc_id[query] = scores[order[-1]], ids[order[-1]]


def _count_terms(vocabulary: dict[bytes, int]):
    """Each document with terms: how many it has, and which of the vocabulary it holds how often."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = np.zeros(batch.num_rows, dtype=np.int64)
            keys, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
            for row, terms in numbered_terms(batch.column("text"), vocabulary):
                n[row] += len(terms)
                known, times = np.unique(terms[terms >= 0], return_counts=True)
                keys.append((row << 32) + known.astype(np.int64))
                counts.append(times)
            # Parts of a long text repeat its terms.
            keys, place = np.unique(np.concatenate(keys), return_inverse=True)
            counts = np.bincount(place, np.concatenate(counts), len(keys)).astype(np.int64)
            ends = np.searchsorted(keys >> 32, np.arange(batch.num_rows + 1)).astype(np.int32)
            table = pa.RecordBatch.from_arrays(
                [
                    batch.column("doc_id"),
                    pa.array(n),
                    pa.ListArray.from_arrays(ends, (keys & 0xFFFFFFFF).astype(np.int32)),
                    pa.ListArray.from_arrays(ends, counts),
                ],
                names=["doc_id", "n", "terms", "counts"],
            )
            yield table.filter(pa.array(n > 0))

    return count


def _search(queries: Level, keys: pa.Array, weights: np.ndarray, total: tuple[int, int], k: int, bars: Bars):
    """The best documents of a partition for each query."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tree = DualTreeSearch(queries, len(weights), k, bars)
        documents, length = total
        home = np.full(len(weights), len(keys))  # the first query with a term
        np.minimum.at(home, queries.terms, np.repeat(np.arange(len(keys)), np.diff(queries.first)))
        for batch in batches:
            for at in range(0, batch.num_rows, TREE_DOCUMENTS):
                rows = batch.slice(at, TREE_DOCUMENTS)
                counts = rows.column("counts").flatten().to_numpy()
                terms = rows.column("terms").flatten().to_numpy()
                size = np.diff(rows.column("terms").offsets.to_numpy())
                m = np.array([10 + 90 * n * documents // length for n in rows.column("n").to_pylist()])
                values = 1_000_000_000 * counts // (1000 * counts + 8 * np.repeat(m, size))
                ids = rows.column("doc_id").fill_null(NO_ID).to_numpy()
                # Documents are sorted by the query whose term counts most in them.
                heads = np.cumsum(size) - size
                row = np.repeat(np.arange(len(size)), size)
                strongest = terms[np.lexsort((-weights[terms] * values, row))[heads]]
                order = np.lexsort((ids, strongest, home[strongest]))
                at_entry = np.repeat(heads[order] - np.cumsum(size[order]) + size[order], size[order]) + np.arange(len(terms))
                first = np.append(0, np.cumsum(size[order]))
                tree.add(Level(first, terms[at_entry], values[at_entry]), ids[order])
        found = [(q, s, d) for q, (scores, ids) in enumerate(tree.best) for s, d in zip(scores, ids, strict=True)]
        query, score, doc_id = np.array(found, dtype=np.int64).reshape(-1, 3).T
        yield pa.RecordBatch.from_arrays(
            [keys.take(pa.array(query)), pa.array(query), pa.array(doc_id, mask=doc_id == NO_ID), pa.array(score)],
            names=["item_id", "query", "doc_id", "score"],
        )

    return search


def _query_order(texts: list[set[bytes]], frequency: dict[bytes, int]) -> list[int]:
    """Queries with terms, those that share their most frequent terms next to each other."""
    common = {q: sorted(terms, key=lambda t: (-frequency[t], t))[:FAN_OUT] for q, terms in enumerate(texts) if terms}
    return sorted(common, key=common.get)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that score highest for each item (``item_id``, ``text``), by weighted term frequency.

    With N documents that have terms, L terms in all of them, n terms in a document and
    m = 10 + (90 * n * N) div L, a term that occurs tf times adds w * ((10**9 * tf) div (1000 * tf +
    8 * m)) to the document's score, where w = floor(1000 * ln((2 * N + 2) / (2 * df + 1))) and df is
    the number of documents with the term. Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` for scores
    above 0; equal scores are ordered by ``doc_id``.

    Null and empty texts have no terms: such documents count nowhere, such items have no results.
    Every row is a document of its own, also if its id or text is repeated; those without an id come
    last among equal scores. Rows that share an item's id are one item with the terms of all. Items
    without an id have no results.
    """
    spark = docs.sparkSession
    ship_package(spark)
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    item_type = items.schema["item_id"].dataType.simpleString()
    found = []
    for block in query_blocks(items, "item_id"):
        found.append(_rank_for_block(docs, *query_terms(block, "item_id"), item_type, k))
    if not found:
        return spark.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    best = found[0]
    for more in found[1:]:
        best = best.union(more)
    return best


def _rank_for_block(docs: DataFrame, keys: pa.Array, texts: list[list[list[bytes]]], item_type: str, k: int) -> DataFrame:
    """Results of the items of one block, whose vocabulary every task holds."""
    texts = [{term for terms in item for term in terms} for item in texts]
    vocabulary = {term: number for number, term in enumerate(sorted(set().union(*texts)))}
    counted = docs.mapInArrow(_count_terms(vocabulary), "doc_id long, n long, terms array<int>, counts array<long>")
    counted = materialize(counted)
    documents, length = counted.agg(F.count("*"), F.sum("n")).first()
    holding = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    odds = (2.0 * F.lit(documents) + 2) / (2 * F.col("df") + 1)
    holding = holding.select("term", "df", F.floor(1000 * F.ln(odds)).alias("weight")).toArrow()
    number = holding.column("term").to_numpy()
    weights, df = np.zeros((2, len(vocabulary)), dtype=np.int64)
    weights[number], df[number] = holding.column("weight").to_numpy(), holding.column("df").to_numpy()

    frequency = {term: int(df[number]) for term, number in vocabulary.items()}
    order = _query_order(texts, frequency)
    leaves = [np.array(sorted(vocabulary[t] for t in texts[q] if frequency[t]), dtype=np.int64) for q in order]
    kept = [i for i, terms in enumerate(leaves) if len(terms)]
    schema = f"item_id {item_type}, query long, doc_id long, score long"
    if not kept:
        return docs.sparkSession.createDataFrame([], f"item_id {item_type}, rank int, doc_id long, score long")
    keys = keys.take(pa.array([order[i] for i in kept]))
    terms = np.concatenate([leaves[i] for i in kept])
    queries = Level(np.append(0, np.cumsum([len(leaves[i]) for i in kept])), terms, weights[terms])

    total, matching = (documents, length), counted.filter(F.size("terms") > 0)
    bars = Bars(np.ones(len(kept), dtype=np.int64), np.full(len(kept), NO_ID))
    share = int(min(1.0, FIRST_DOCUMENTS / documents) * (1 << 30))
    if documents > FIRST_DOCUMENTS:
        some = matching.filter(F.pmod(F.xxhash64("doc_id", "n"), F.lit(1 << 30)) < share)
        some = _best(some.mapInArrow(_search(queries, keys, weights, total, k, bars), schema), k)
        for row in some.filter(F.col("rank") == k).select("query", "score", "doc_id").collect():
            bars.score[row["query"]] = row["score"]
            bars.doc_id[row["query"]] = NO_ID if row["doc_id"] is None else row["doc_id"]
    best = _best(matching.mapInArrow(_search(queries, keys, weights, total, k, bars), schema), k)
    return best.select("item_id", "rank", "doc_id", "score")


def _best(found: DataFrame, k: int) -> DataFrame:
    highest = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return found.withColumn("rank", F.row_number().over(highest)).filter(F.col("rank") <= k)
