"""Document fingerprints: threshold-scaled sketches of word shingles.

A sketch keeps every shingle hash below a fixed fraction of the hash range. Its size follows the
text's, so the sketch of a paragraph is comparable with that of a book that contains it, and the
sketch of several texts together is the union of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.llm.words import with_document

SHINGLE_WORDS = 5

#: Part of the hash range that is kept.
FRACTION = 1 / 8


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), body)[0]


def sketch(text: Column, shingle_words: int = SHINGLE_WORDS, fraction: float = FRACTION) -> Column:
    """Sorted shingle hashes of a text below ``fraction`` of the hash range.

    A text of fewer words than a shingle is one shingle, and one without words has none. Where no
    hash lies below the threshold, the smallest is kept, so that only texts without words have an
    empty sketch.
    """
    threshold = F.lit(int(-(2**63) + 2**64 * fraction))
    words = F.filter(F.split(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")

    def hashes(w: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.size(w) - (shingle_words - 1), F.lit(1)))
        return F.when(F.size(w) > 0, F.transform(places, lambda i: F.xxhash64(F.slice(w, i, F.lit(shingle_words)))))

    def below(h: Column) -> Column:
        kept = F.filter(h, lambda x: x < threshold)
        return F.when(F.size(kept) > 0, F.array_sort(F.array_distinct(kept))).otherwise(F.array(F.array_min(h)))

    empty = F.array().cast("array<bigint>")
    return F.coalesce(_let(_let(words, hashes), lambda h: F.when(h.isNotNull(), _let(h, below))), empty)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard similarity of two sketched texts; 1 if neither has words."""
    union = F.size(F.array_union(a, b))
    return F.when(union == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / union)


def containment(a: Column, b: Column) -> Column:
    """Estimated part of the first text's shingles that the second has too; 1 if the first has no words."""
    return F.when(F.size(a) == 0, F.lit(1.0)).otherwise(F.size(F.array_intersect(a, b)) / F.size(a))


def as_text(hashes: Column) -> Column:
    """A sketch as text: its hashes in order, 16 hexadecimal digits each."""
    return F.array_join(F.transform(hashes, lambda h: F.lpad(F.lower(F.hex(h)), 16, "0")), "")


def _range_of(doc_id: Column, bounds: list[int]) -> Column:
    """How many of the ascending ``bounds`` are at most ``doc_id``, by binary search."""
    steps = [1 << k for k in reversed(range(len(bounds).bit_length()))]
    if not bounds:
        return F.lit(0)
    table = F.array(*[F.lit(b).cast("long") for b in bounds])

    def step(place: Column, size: Column) -> Column:
        reached = F.coalesce(F.get(table, place + size - 1) <= doc_id, F.lit(False))
        return F.when(reached, place + size).otherwise(place)

    return F.aggregate(F.array(*map(F.lit, steps)), F.lit(0), step)


def with_next_document(docs: DataFrame, ranges: int) -> DataFrame:
    """Each row with its sketch and the text and sketch of the next row in descending ``doc_id``.

    The first row follows the last. Ids are cut into ``ranges`` ranges of about equally many rows, so
    the order is followed within ranges, and only the first row of each range is looked up from
    another one. Rows that share an id are ordered by a hash of their texts; those without an id
    come last.
    """
    order = F.coalesce(F.col("doc_id").cast("long"), F.lit(-(2**63)))
    parts = F.array(*[F.lit(k / ranges) for k in range(1, ranges)]) if ranges > 1 else F.array(F.lit(0.5))
    found = docs.agg(F.percentile_approx(order, parts, 10 * ranges).alias("bounds")).first()["bounds"]
    bounds = sorted(set(found or []))
    rows = with_document(
        docs,
        order.alias("order"),
        F.xxhash64("text").alias("text_key"),
        _range_of(order, bounds).alias("range"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )
    heads = rows.groupBy("range").agg(F.max(F.struct("order", "text_key")).alias("head"))
    down = Window.orderBy(F.desc("range"))
    every = Window.partitionBy()
    follows = heads.select(
        F.col("range").alias("into"), F.coalesce(F.lead("head").over(down), F.max("head").over(every)).alias("head")
    ).select("into", "head.order", "head.text_key")
    # At most `ranges` rows of three numbers.
    first_rows = (
        rows.select("order", "text_key", "text")
        .join(F.broadcast(follows), ["order", "text_key"])
        .dropDuplicates(["into"])
        .select(F.col("into").alias("range"), F.struct("text", sketch(F.col("text")).alias("sketch")).alias("wrapped"))
    )
    in_order = Window.partitionBy("range").orderBy(F.desc("order"), F.desc("text_key"))
    own = rows.select("document", "range", "order", "text_key", "text", sketch(F.col("text")).alias("sketch"))
    return (
        own.withColumn("next", F.lead(F.struct("text", "sketch")).over(in_order))
        .join(first_rows, "range", "left")
        .select("document", "text", "sketch", F.coalesce("next", "wrapped").alias("next"))
    )


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint each text and an edited one, and compare them and the next document's fingerprint.

    The edited text has its last half (rounded down, in code points) replaced by the first as many
    code points of the next document in descending ``doc_id``, or by all of them; the first document
    follows the last. Null texts count as empty.

    Returns ``document``, ``n_chars``, ``edited_text``, ``fingerprint``, ``edited_fingerprint``,
    ``near_edited`` and ``near_next`` (likeness, 0 to 1), and ``edited_contained``: the part of the
    edited text's shingles that the text has.
    """
    ranges = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = with_next_document(docs, ranges)
    length = F.length("text")
    half = F.floor(length / 2).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), length - half), F.substring(F.col("next.text"), F.lit(1), half))
    compared = rows.select("*", length.cast("long").alias("n_chars"), edited.alias("edited_text")).select(
        "*", sketch(F.col("edited_text")).alias("edited")
    )
    return compared.select(
        "document",
        "n_chars",
        "edited_text",
        as_text(F.col("sketch")).alias("fingerprint"),
        as_text(F.col("edited")).alias("edited_fingerprint"),
        likeness(F.col("sketch"), F.col("edited")).alias("near_edited"),
        likeness(F.col("sketch"), F.col("next.sketch")).alias("near_next"),
        containment(F.col("edited"), F.col("sketch")).alias("edited_contained"),
    )
