"""Prepare a text corpus for training: filter, deduplicate, mix and pack.

``STAGES`` lists the steps in order. Each takes (spark, docs, tables): the documents its predecessor
kept and the folder of the corpus tables. All but the last return documents with the input's
columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.llm.mixing import mix_sources, mixed_documents
from isotherm.llm.near_duplicates import near_duplicate_groups
from isotherm.llm.packing import pack_documents
from isotherm.llm.passages import remove_repeated_passages
from isotherm.llm.toxicity import score_toxicity
from isotherm.session import work_path


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't take for toxic."""
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    return score_toxicity(docs, labels).filter("predicted = 0").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose shingles of five words are alike by 0.8 or more."""
    return near_duplicate_groups(docs, shingle_words=5).filter("kept").select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without passages of 20 words that occur earlier; those with nothing left go."""
    cleaned = remove_repeated_passages(docs, window=20)
    untouched = F.col("n_removed") == 0
    values = {
        "text": F.when(untouched, F.col("document.text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(untouched, F.col("document.n_chars")).otherwise(F.length("kept_text")),
    }
    columns = [values.get(c, F.col(f"document.{c}")).alias(c) for c in docs.columns]
    return cleaned.filter("n_removed = 0 OR n_removed < n_words").select(*columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """As many words as before, with sources weighing 5, 2 and 1 in turn and repeated up to three times."""
    mixed = mixed_documents(mix_sources(docs, weights=(5, 2, 1), most_passes=3))
    return mixed.withColumn("n_chars", F.length("text").cast("long"))


def pack_sequences(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The place of every piece of every document in sequences of 1024 tokens."""
    return pack_documents(docs, capacity=1024, end_id=2)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Apply all stages to the documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    folder = work_path(spark, "corpus", spark.sparkContext.applicationId, os.urandom(4).hex())
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, tables).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
