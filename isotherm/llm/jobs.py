"""Corpus jobs over a tables folder: each reads its table whole and returns one row per item with digests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm import (
    contamination,
    fingerprints,
    languages,
    mixing,
    near_duplicates,
    neighbours,
    packing,
    pages,
    passages,
    ranking,
    sharding,
    toxicity,
)


def _table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def repeated_passages_job(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of each document once passages of 20 words that occur earlier are removed."""
    return passages.remove_repeated_passages(_table(spark, tables, "documents")).select(
        "document.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def near_duplicates_job(spark: SparkSession, tables: str) -> DataFrame:
    """Groups of documents linked by a similarity of 0.8 of their word pairs, and which of each stays."""
    groups = near_duplicates.near_duplicate_groups(_table(spark, tables, "documents"), shingle_words=2)
    return groups.select("document.doc_id", "n_shingles", "component_id", "kept")


def text_fingerprints_job(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprints of each document and of an edited version, with their likeness."""
    compared = fingerprints.compare_with_edits(_table(spark, tables, "documents"))
    return compared.select(
        "document.doc_id",
        "n_chars",
        F.sha2("edited_text", 256).alias("edited_sha256"),
        "fingerprint",
        "edited_fingerprint",
        "near_edited",
        "near_next",
        "edited_contained",
    )


def source_mix_job(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix with source weights 5, 2, 1 takes."""
    mixed = mixing.mix_sources(_table(spark, tables, "documents"))
    return mixed.select("document.doc_id", "size", "source_size", "target", "taken")


def document_shards_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where each document lies on 16 shards, and where it would lie on 17."""
    placed = sharding.place_documents(_table(spark, tables, "documents"), sharding.even_tree(16))
    return placed.select(
        "document.doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )


def nearest_vectors_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every vector whose id is divisible by 20."""
    vectors = _table(spark, tables, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"), k=20)


def _part_of(doc_id: str, parts: int):
    """A part from 0 to ``parts`` - 1 that an id falls into, for holding documents out of training."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")), F.lit(0)) % parts


def document_languages_job(spark: SparkSession, tables: str) -> DataFrame:
    """The language of each document, predicted by a network that has not seen the held-out quarter."""
    docs = _table(spark, tables, "documents")
    found = languages.identify_languages(docs, docs.filter(_part_of("doc_id", 4) != 2))
    held_out = (_part_of("document.doc_id", 4) == 2).alias("held_out")
    return found.select("document.doc_id", held_out, "lang_pred", "score")


def document_toxicity_job(spark: SparkSession, tables: str) -> DataFrame:
    """The toxicity of each document, scored by a model that has not seen the held-out fifth."""
    labels = _table(spark, tables, "labels").filter(_part_of("doc_id", 5) != 0)
    scored = toxicity.score_toxicity(_table(spark, tables, "documents"), labels)
    held_out = (_part_of("document.doc_id", 5) == 0).alias("held_out")
    return scored.select("document.doc_id", held_out, "score", "predicted")


def packed_sequences_job(spark: SparkSession, tables: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, tables, "documents"), capacity=1024, end_id=2)


def page_texts_job(spark: SparkSession, tables: str) -> DataFrame:
    """The main text of every page."""
    texts = pages.extract_main_text(_table(spark, tables, "pages"))
    length = F.length("main_text").cast("long").alias("n_chars")
    return texts.select("document.page_id", "document.url", F.col("main_text").alias("text"), length)


def ranked_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """The 10 documents that score highest for each benchmark item in a lexical search."""
    return ranking.rank_documents(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"), k=10)


def contaminated_documents_job(spark: SparkSession, tables: str) -> DataFrame:
    """How much of each document occurs in benchmark items, by passages of 10 words, and in which."""
    marked = contamination.mark_contaminated(_table(spark, tables, "documents"), _table(spark, tables, "benchmark"))
    return marked.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
