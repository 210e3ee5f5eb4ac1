"""Row positions, lags and splits of one long unkeyed series without a single-partition window.

A window ordered over a whole table runs in one task. Instead:

1. Count rows per time bucket (a small aggregate), prefix-sum those counts over the
   small bucket table, and join the offsets back: every row gets its global position
   ``idx`` from its bucket offset and its rank inside the bucket.
2. Cut positions into blocks of ``block_rows``; copy the last ``n`` rows of every block
   into the next block, compute lags inside each block, and drop the copies.

Each block is one bounded window partition, so the work spreads over as many tasks as
there are blocks, and the results equal a plain ordered window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import materialize

DEFAULT_BUCKET_SECONDS = 30 * 86_400


def _instant_us(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def global_index(series: DataFrame, ts: str, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Add ``idx``: the 0-based position of each row in ``ts`` order (``ts`` unique)."""
    bucket = F.floor(_instant_us(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).alias("_bucket")
    staged = series.withColumn("_bucket", bucket)
    counts = staged.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_c"))
    # The bucket table has one row per time bucket, a size set by the time span, not the rows.
    offsets = counts.select(
        "_bucket", (F.sum("_c").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_off")
    ).fillna(0, subset=["_off"])
    ranked = staged.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(ts)))
    return ranked.join(F.broadcast(offsets), "_bucket").withColumn("idx", (F.col("_off") + F.col("_rn") - 1).cast("bigint")).drop("_bucket", "_off", "_rn")


def lag_features_unkeyed(series: DataFrame, ts: str, value: str, n: int, block_rows: int = 100_000, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """``lag_1 .. lag_n`` of a single series ordered by ``ts``, computed block by block."""
    if block_rows < n:
        raise ValueError("block_rows must be at least n")
    indexed = global_index(series.select(ts, value), ts, bucket_seconds)
    home = F.floor(F.col("idx") / F.lit(block_rows)).cast("bigint")
    in_tail = (F.col("idx") % F.lit(block_rows)) >= F.lit(block_rows - n)
    blocks = F.when(in_tail, F.array(home, home + 1)).otherwise(F.array(home))
    copied = indexed.select(ts, value, "idx", home.alias("_home"), F.explode(blocks).alias("_block"))
    w = Window.partitionBy("_block").orderBy("idx")
    lags = [F.lag(value, i).over(w).alias(f"lag_{i}") for i in range(1, n + 1)]
    out = copied.select(ts, value, "_home", "_block", *lags).where(F.col("_home") == F.col("_block"))
    return out.drop("_home", "_block")


def ordered_lags(series: DataFrame, order: list[str], value: str, n: int) -> DataFrame:
    """``series`` with ``lag_1 .. lag_n`` of ``value`` in the order of the columns ``order``, which name each row once.

    For series whose rows crowd into short times: blocks are cut by range partitioning, so they
    hold about equally many rows whatever the times are. Each block gets the last ``n`` values
    before it, which come from the ends of the blocks (``n`` values a block), then computes its lags
    alone. Nulls and NaN are copied as they are; an empty series gives an empty result.
    """
    # Blocks are written once: computed anew, a block could be cut elsewhere.
    blocks = materialize(series.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()))
    place = F.struct(*order)
    latest = Window.partitionBy("_block").orderBy(*[F.col(c).desc() for c in order])
    ends = blocks.withColumn("_rank", F.row_number().over(latest)).where(F.col("_rank") <= n)
    ends = ends.groupBy("_block").agg(F.sort_array(F.collect_list(F.struct(place.alias("place"), F.col(value).alias("value")))).alias("_end"))
    # One row per block. Each holds at least one value, so n blocks always hold the n values before the next.
    before = F.flatten(F.collect_list("_end").over(Window.orderBy("_block").rowsBetween(-n, -1)))
    carried = ends.select("_block", before.alias("_before")).select("_block", F.explode(F.slice(F.reverse("_before"), 1, n)).alias("_row"))
    carried = carried.select("_block", *[F.col(f"_row.place.{c}").alias(c) for c in order], F.col("_row.value").alias(value), F.lit(True).alias("_carried"))
    in_order = Window.partitionBy("_block").orderBy(*order)
    lags = [F.lag(value, i).over(in_order).alias(f"lag_{i}") for i in range(1, n + 1)]
    together = blocks.withColumn("_carried", F.lit(False)).unionByName(carried, allowMissingColumns=True)
    return together.select("*", *lags).where(~F.col("_carried")).drop("_block", "_carried")


def ordered_positions(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with ``idx``, their place from 0 in the order of the columns ``order``, which name each row once.

    A row's place is its rank in its range partition plus the row counts of the partitions before.
    """
    # Partitions are written once: computed anew, they could be cut elsewhere.
    blocks = materialize(rows.repartitionByRange(*order).withColumn("_block", F.spark_partition_id()))
    counts = blocks.groupBy("_block").agg(F.count(F.lit(1)).alias("_n"))  # one row per partition
    before = F.sum("_n").over(Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1))
    rank = F.row_number().over(Window.partitionBy("_block").orderBy(*order)) - 1
    placed = blocks.withColumn("_rank", rank).join(counts.select("_block", F.coalesce(before, F.lit(0)).alias("_before")), "_block")
    return placed.select(*rows.columns, (F.col("_before") + F.col("_rank")).cast("bigint").alias("idx"))


def chrono_split_unkeyed(samples: DataFrame, ts: str, f1: float, f2: float, bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Train/test/val cut of one time-ordered series without a single-partition window."""
    indexed = global_index(samples, ts, bucket_seconds)
    total = indexed.agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    # A one-row table (the series length), joined on a constant key.
    staged = indexed.withColumn("_k", F.lit(1)).join(F.broadcast(total), "_k").drop("_k")
    cut1 = F.floor(F.lit(float(f1)) * F.col("_n"))
    cut2 = F.floor(F.lit(float(f2)) * F.col("_n"))
    split = F.when(F.col("idx") < cut1, "train").when(F.col("idx") < cut2, "test").otherwise("val")
    start = F.when(F.col("idx") < cut1, F.lit(0)).when(F.col("idx") < cut2, cut1).otherwise(F.greatest(cut2, cut1))
    return staged.withColumn("split", split).withColumn("split_pos", F.col("idx") - start).drop("_n")
