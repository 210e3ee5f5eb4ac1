"""Inspecting series: previews, profiles, calendar gaps, revisions and pooled series."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from isotherm.session import materialize

from isotherm.operators.features import is_number, lag_names, lag_features


def range_stretch(days: DataFrame) -> DataFrame:
    """How far impossible means stretch the range of each station's temperatures, for stations that have any.

    ``days`` has ``station_id``, ``temp`` and ``impossible``. ``stretch`` is the whole range over that of the other days.
    """
    clean = F.when(~F.col("impossible"), F.col("temp"))
    ranges = days.groupBy("station_id").agg(
        F.count(F.lit(1)).alias("n_days"), F.count_if("impossible").alias("n_impossible"),
        F.min("temp").alias("data_min"), F.max("temp").alias("data_max"), F.min(clean).alias("clean_min"), F.max(clean).alias("clean_max"),
    )
    stretch = F.try_divide(F.col("data_max") - F.col("data_min"), F.col("clean_max") - F.col("clean_min"))
    return ranges.where("n_impossible > 0").withColumn("stretch", stretch)


def preview_series(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", k: int = 5) -> DataFrame:
    """First ``k`` rows of every series by time, with the series length ``n_rows``."""
    w = Window.partitionBy(*keys).orderBy(ts)
    staged = series.select(
        *keys, ts, value, F.row_number().over(w).alias("row_num"), F.count(F.lit(1)).over(Window.partitionBy(*keys)).alias("n_rows")
    )
    return staged.where(F.col("row_num") <= k).select(*keys, "row_num", ts, value, "n_rows")


def series_profile(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day", value: str = "value", n: int = 7) -> DataFrame:
    """Span, missing calendar days, missing values and usable samples of every series.

    Computed in one pass over the lagged series: the same shuffle serves the lag window
    and the per-series aggregate.
    """
    lagged = lag_features(series, keys, ts, value, n)
    complete = is_number(value)
    for name in lag_names(n):
        complete = complete & is_number(name)
    agg = lagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_days"),
        F.min(ts).alias("first_day"),
        F.max(ts).alias("last_day"),
        F.count_if(~is_number(value)).alias("missing_values"),
        F.count_if(complete).alias("n_samples"),
    )
    missing = (F.datediff("last_day", "first_day") + 1 - F.col("n_days")).cast("bigint")
    return agg.select(*keys, "n_days", "first_day", "last_day", missing.alias("missing_days"), "missing_values", "n_samples")


def date_gaps(series: DataFrame, keys: Sequence[str] = ("station_id",), ts: str = "day") -> DataFrame:
    """Every maximal run of missing calendar days strictly inside each series."""
    w = Window.partitionBy(*keys).orderBy(ts)
    nxt = series.select(*keys, ts, F.lead(ts).over(w).alias("_next"))
    gap = F.datediff("_next", ts) - 1
    return nxt.where(gap > 0).select(
        *keys, F.date_add(ts, 1).alias("gap_start"), F.date_sub("_next", 1).alias("gap_end"), gap.cast("int").alias("gap_days")
    )


def reading_revisions(valid: DataFrame, daily: DataFrame) -> DataFrame:
    """Station days delivered with conflicting temperatures, beside the value that counts.

    ``valid`` holds validated readings (``station_id, day, temp, ingested_at``); null and
    NaN each count as one distinct value.
    """
    numeric = F.when(~F.isnan("temp"), F.col("temp"))
    stats = valid.groupBy("station_id", "day").agg(
        F.count(F.lit(1)).alias("n_rows"),
        (F.count_distinct("temp") + F.max(F.col("temp").isNull().cast("int"))).alias("n_values"),
        F.min(numeric).alias("min_temp"),
        F.max(numeric).alias("max_temp"),
    )
    conflicted = stats.where(F.col("n_values") >= 2)
    final = daily.select("station_id", "day", F.col("value").alias("final_temp"), F.col("ingested_at").alias("last_ingested_at"))
    return conflicted.join(final, ["station_id", "day"], "inner").select(
        "station_id", "day", "n_rows", F.col("n_values").cast("bigint").alias("n_values"), "min_temp", "max_temp", "final_temp", "last_ingested_at"
    )


def pooled_daily_series(daily: DataFrame, group: Sequence[str] = (), ts: str = "day", value: str = "value") -> DataFrame:
    """Mean of the numeric values per (group, day) with the number of contributing series.

    Partial aggregation combines rows map-side, so a group that holds a large share of
    the rows still sends only one partial row per day from each task.
    """
    numeric = daily.where(is_number(value))
    return numeric.groupBy(*group, ts).agg(F.count(F.lit(1)).alias("n_stations"), F.avg(value).alias("mean_value"))


def monthly_coverage(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Per station and calendar month: days with a usable reading, days of the month and their share.

    Months run from the earliest to the latest day of any station, so silent stations show zeros. An
    empty series has no months and gives no rows.
    """
    usable = F.col("value").isNotNull() & ~F.isnan("value")
    month = F.trunc("day", "month").alias("month")
    counts = materialize(series.groupBy("station_id", month).agg(F.count_if(usable).alias("usable_days")))
    first, last = counts.agg(F.min("month"), F.max("month")).first()
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    every = stations.select("station_id", F.explode(months).alias("month"))
    days = F.dayofmonth(F.last_day("month"))
    found = F.coalesce("usable_days", F.lit(0))
    return every.join(counts, ["station_id", "month"], "left").select(
        "station_id", "month", found.alias("usable_days"), days.alias("calendar_days"), (found / days).alias("share")
    )
