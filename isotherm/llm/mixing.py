"""Mixing the sources of a corpus towards target weights by Sainte-Lague apportionment.

The mix is dealt in blocks of equally many words. Sources get blocks by highest quotients, which
gives whole numbers that follow the targets as closely as whole numbers can. Each source's blocks
are then dealt to its shards in the same way, so that the documents to take are chosen within
shards of bounded size and a source of any size is spread over the cluster.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.words import WORD_PATTERN, count_words, with_document

#: Documents of all sources that one shard holds on average.
SHARD_DOCUMENTS = 20_000


def water_level_targets(sources: DataFrame, weights: Sequence[int], most_passes: int) -> DataFrame:
    """Add each source's ``target``: its weight's share of all words, at most ``most_passes`` times its size.

    ``sources`` has one row per ``source_key`` with its ``source_size``. In the order of their keys,
    sources take the weights in turn. What a source can't take goes to the others by weight. With
    sources sorted by the level at which they reach their limit, the final level is the highest
    that the remaining words reach among the remaining weights.
    """
    everything = Window.partitionBy()
    turn = (F.row_number().over(Window.orderBy("source_key")) - 1) % len(weights)
    weighted = sources.select(
        "*",
        F.element_at(F.array(*map(F.lit, weights)), turn + 1).cast("double").alias("weight"),
        (F.col("source_size") * most_passes).alias("limit"),
        F.sum("source_size").over(everything).alias("total"),
    )
    by_limit = Window.orderBy(F.col("limit") / F.col("weight"), "source_key")
    full_before = F.coalesce(F.sum("limit").over(by_limit.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    weight_left = F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighted.withColumn("level", (F.col("total") - full_before) / weight_left)
    target = F.least(F.col("limit").cast("double"), F.col("weight") * F.max("level").over(everything))
    return levels.withColumn("target", target).drop("weight", "limit", "level")


def apportion(table: DataFrame, group: str, name: str, votes: str, seats: str) -> DataFrame:
    """Add ``quota``: how many of the group's ``seats`` each row gets by highest quotients votes / (2 i + 1).

    A row's quota lies near its exact share: with n rows in the group, adjusting the common divisor
    moves it by at most n times its part of the votes, plus rounding. Only quotients in that range
    are compared, so their number grows with the rows and not with the seats.
    """
    of_group = Window.partitionBy(group)
    part = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(of_group), F.lit(0)), F.lit(0.0))
    slack = F.ceil(F.count("*").over(of_group) * F.col("part")) + 2
    ranged = table.withColumn("part", part).select(
        "*",
        F.greatest(F.lit(0).cast("long"), F.floor(F.col(seats) * F.col("part")) - slack).alias("sure"),
        (F.ceil(F.col(seats) * F.col("part")) + slack).alias("most"),
    )
    open_seats = ranged.withColumn("open", F.col(seats) - F.sum("sure").over(of_group))
    quotients = open_seats.select("*", F.explode(F.sequence("sure", "most")).alias("i")).withColumn(
        "place", F.row_number().over(of_group.orderBy(F.desc(F.col(votes) / (2 * F.col("i") + 1)), name, "i"))
    )
    won = F.sum(F.when((F.col("place") <= F.col("open")) & (F.col(votes) > 0), 1).otherwise(0))
    kept = [F.first(c).alias(c) for c in table.columns if c not in (group, name)]
    return quotients.groupBy(group, name).agg(*kept, (F.first("sure") + won).alias("quota"))


def mix_sources(
    docs: DataFrame, weights: Sequence[int] = (5, 2, 1), most_passes: int = 3, block_words: int = 16, seed: int = 0
) -> DataFrame:
    """Choose how many words of each document a mix of the sources takes.

    The mix has as many words as the corpus. Sources in code point order, null last, weigh
    ``weights``, repeating; none is taken more than ``most_passes`` times, and what it can't take
    goes to the others. Within a shard, documents lie in an order drawn from ``seed``, and the
    shard's quota takes its first blocks of ``block_words`` words, after whole passes over the
    shard. At most one document per source and shard is cut.

    Returns ``document``, ``size`` (words), ``source_size``, ``target`` (words of its source) and
    ``taken`` (words the mix takes, repeats counted). Null and empty texts have size 0 and are not
    taken. Equal rows are interchangeable. The choice depends on the rows and the seed alone.
    """
    shards = max(1, math.ceil(docs.count() / SHARD_DOCUMENTS))
    sized = with_document(
        docs,
        F.coalesce(F.concat(F.lit("0"), F.col("source").cast("string")), F.lit("1")).alias("source_key"),
        F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(shards)).alias("shard"),
        F.xxhash64("doc_id", F.lit(seed)).alias("draw"),
        count_words(F.col("text")).alias("size"),
    )
    cells = sized.groupBy("source_key", "shard").agg(F.sum("size").alias("shard_size"))
    sources = water_level_targets(
        cells.groupBy("source_key").agg(F.sum("shard_size").alias("source_size")), weights, most_passes
    ).select("*", F.lit(0).alias("mix"), F.round(F.col("total") / block_words).cast("long").alias("blocks"))
    dealt = apportion(sources, "mix", "source_key", "target", "blocks").select(
        "source_key", "source_size", "target", F.col("quota").alias("source_quota")
    )
    quotas = apportion(cells.join(dealt, "source_key"), "source_key", "shard", "shard_size", "source_quota").select(
        "source_key",
        "shard",
        "source_size",
        "target",
        "shard_size",
        F.least(F.col("quota") * block_words, F.col("shard_size") * most_passes).alias("words"),
    )
    laid_out = Window.partitionBy("source_key", "shard").orderBy("draw", "document.doc_id", "size")
    before = F.sum("size").over(laid_out.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("size")
    passes = F.coalesce(F.floor(F.col("words") / F.nullif("shard_size", F.lit(0))), F.lit(0))
    rest = F.col("words") - passes * F.col("shard_size")
    part = F.greatest(F.lit(0).cast("long"), F.least("size", rest - F.col("before")))
    return (
        sized.withColumn("before", before)
        .join(quotas, ["source_key", "shard"])
        .select("document", "size", "source_size", "target", (passes * F.col("size") + part).alias("taken"))
    )


def mixed_documents(mixed: DataFrame) -> DataFrame:
    """The rows of a mix: each document once per whole pass, and once cut to its remaining words.

    ``mixed`` is a result of :func:`mix_sources`. A cut text keeps its first words, joined by single
    spaces. The columns are those of the input documents.
    """
    passes = F.floor(F.col("taken") / F.col("size"))
    rest = F.col("taken") - passes * F.col("size")
    words = F.regexp_extract_all("document.text", F.lit(f"({WORD_PATTERN})"))
    cut = F.array_join(F.slice(words, F.lit(1), rest.cast("int")), " ")
    copies = F.array_repeat(F.col("document.text"), passes.cast("int"))
    texts = F.when(rest > 0, F.concat(copies, F.array(cut))).otherwise(copies)
    names = mixed.schema["document"].dataType.names
    return mixed.filter("taken > 0").select("document", F.explode(texts).alias("part")).select(
        *[F.col("part").alias("text") if c == "text" else F.col(f"document.{c}") for c in names]
    )
