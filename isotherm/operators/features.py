"""Series to samples: lags, completeness, supervised samples, matrix windows, splits, batches.

Every window here is partitioned by the series key and ordered by time, so a job that
chains these steps shuffles its rows once, by key, and each later window, filter and
keyed aggregate reuses that partitioning. After the daily dedup a series holds at most
one row per calendar day, so a window partition stays bounded by the calendar span
however many rows were delivered.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.operators import long_series


def lag_names(n: int) -> list[str]:
    return [f"lag_{i}" for i in range(1, n + 1)]


def _window(keys: Sequence[str], ts: str):
    return Window.partitionBy(*keys).orderBy(ts)


def lag_features(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7) -> DataFrame:
    """Add ``lag_1 .. lag_n``: the value of the i-th earlier row of the same series.

    Rows, not calendar days, are counted, so gaps are bridged; null and NaN are copied
    as they are. All lags are computed by one window operator over one sort. Without
    keys (one long series) the lags are computed in overlapping blocks instead, so no
    window runs over the whole table in one task.
    """
    if not keys:
        return long_series.lag_features_unkeyed(series, ts, value, n)
    w = _window(keys, ts)
    lags = [F.lag(value, i).over(w).alias(name) for i, name in enumerate(lag_names(n), start=1)]
    return series.select(*keys, ts, value, *lags)


def is_number(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & ~F.isnan(c)


def drop_incomplete(lagged: DataFrame, value: str = "value", n: int = 7) -> DataFrame:
    """Keep rows whose value and all n lags are present and are numbers."""
    cond = is_number(value)
    for name in lag_names(n):
        cond = cond & is_number(name)
    return lagged.where(cond)


def to_supervised(complete: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7, keep_lags: bool = False) -> DataFrame:
    """Samples: ``features`` = lags oldest first (``lag_n .. lag_1``), ``label`` = the value."""
    features = F.array(*[F.col(name) for name in reversed(lag_names(n))]).alias("features")
    extra = lag_names(n) if keep_lags else []
    return complete.select(*keys, ts, features, F.col(value).alias("label"), *extra)


def sliding_matrix(complete: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7) -> DataFrame:
    """Matrix samples: the previous n rows ``[value, lag_1..lag_n]``, newest first; the row itself is the label.

    Earlier rows are the previous rows of the given (already filtered) table. A series
    with M rows gives max(M - n, 0) samples.
    """
    w = _window(keys, ts)
    row = F.array(F.col(value), *[F.col(c) for c in lag_names(n)])
    staged = complete.select(*keys, ts, row.alias("label"), F.row_number().over(w).alias("_k"))
    prev = [F.lag("label", i).over(w) for i in range(1, n + 1)]
    return staged.select(*keys, ts, F.array(*prev).alias("matrix"), "label", "_k").where(F.col("_k") > n).drop("_k")


def chrono_split(samples: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", f1: float = 0.7, f2: float = 0.85) -> DataFrame:
    """Cut each series' samples in time order into ``train``, ``test`` and ``val``.

    idx counts samples from 0 by time; with N samples the cuts are floor(f1 * N) and
    floor(f2 * N) in double arithmetic. Adds ``idx``, ``split`` and ``split_pos`` (the
    0-based position inside its split). Without keys the positions come from a global
    index built from per-bucket counts instead of a single-partition window.
    """
    if not keys:
        return long_series.chrono_split_unkeyed(samples, ts, f1, f2)
    w = _window(keys, ts)
    n_rows = F.count(F.lit(1)).over(Window.partitionBy(*keys))
    staged = samples.withColumn("idx", (F.row_number().over(w) - 1).cast("bigint")).withColumn("_n", n_rows)
    cut1 = F.floor(F.lit(float(f1)) * F.col("_n"))
    cut2 = F.floor(F.lit(float(f2)) * F.col("_n"))
    split = F.when(F.col("idx") < cut1, F.lit("train")).when(F.col("idx") < cut2, F.lit("test")).otherwise(F.lit("val"))
    start = F.when(F.col("idx") < cut1, F.lit(0)).when(F.col("idx") < cut2, cut1).otherwise(F.greatest(cut2, cut1))
    return staged.withColumn("split", split).withColumn("split_pos", F.col("idx") - start).drop("_n")


def assign_batches(
    split_samples: DataFrame,
    batch_size: int = 64,
    keys: Sequence[str] = ("station_id",),
    shuffle_seed: int | None = None,
    epoch: int = 0,
) -> DataFrame:
    """Batches of ``batch_size`` within each split; the last batch of a split may be short.

    In time order by default. With ``shuffle_seed`` the samples of each (series, split)
    are ordered by a hash of (seed, epoch, series key, position) first, which gives a
    different shuffle every epoch that does not depend on partitioning.
    """
    if shuffle_seed is None:
        return split_samples.withColumn("batch", F.floor(F.col("split_pos") / F.lit(batch_size)).cast("bigint"))
    order = F.md5(F.concat_ws("|", F.lit(str(shuffle_seed)), F.lit(str(epoch)), *[F.col(k).cast("string") for k in keys], F.col("idx").cast("string")))
    w = Window.partitionBy(*keys, "split").orderBy(order)
    pos = F.row_number().over(w) - 1
    return split_samples.withColumn("batch", F.floor(pos / F.lit(batch_size)).cast("bigint"))


def latest_window(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7) -> DataFrame:
    """Each series' last min(n, rows) values, oldest first, with ``last_day`` and ``complete``.

    Nulls and NaN stay in place (``collect_list`` over structs does not skip them).
    """
    w = Window.partitionBy(*keys).orderBy(F.col(ts).desc())
    tail = series.select(*keys, ts, value, F.row_number().over(w).alias("_r")).where(F.col("_r") <= n)
    grouped = tail.groupBy(*keys).agg(
        F.max(ts).alias("last_day"),
        F.sort_array(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(value).alias("v")))).alias("_pts"),
    )
    window = F.transform("_pts", lambda p: p["v"]).alias("window")
    staged = grouped.select(*keys, "last_day", window)
    complete = (F.size("window") == n) & ~F.exists("window", lambda v: v.isNull() | F.isnan(v))
    return staged.withColumn("complete", complete)


def series_samples(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7, keep_lags: bool = False) -> DataFrame:
    """lag_features, then drop_incomplete, then to_supervised."""
    complete = drop_incomplete(lag_features(series, keys, ts, value, n), value, n)
    return to_supervised(complete, keys, ts, value, n, keep_lags=keep_lags)
