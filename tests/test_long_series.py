"""One long unkeyed series: block-overlap lags and index-based splits equal plain ordered windows."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from isotherm.operators import features, long_series
from isotherm.plans import series as S
from isotherm.session import scoped_conf


def _plain_lags(df, n):
    w = Window.orderBy("day")
    return df.select("day", "value", *[F.lag("value", i).over(w).alias(f"lag_{i}") for i in range(1, n + 1)])


@pytest.mark.parametrize("block_rows", [7, 16, 1000])
def test_block_lags_equal_plain_lags(spark, sf001, block_rows):
    pooled = S.global_daily_series_job(spark, sf001).select("day", F.col("mean_value").alias("value"))
    got = long_series.lag_features_unkeyed(pooled, "day", "value", 7, block_rows=block_rows, bucket_seconds=10 * 86_400)
    want = _plain_lags(pooled, 7)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_unkeyed_lags_have_no_single_partition_window(spark, sf001):
    pooled = S.global_daily_series_job(spark, sf001).select("day", F.col("mean_value").alias("value"))
    plan = features.lag_features(pooled, (), "day", "value", 7)._jdf.queryExecution().executedPlan().toString()
    windows = [line for line in plan.splitlines() if "Window [" in line or "Window(" in line]
    assert windows and all("[_block" in w or "[_bucket" in w for w in windows if "lag(" in w or "row_number" in w)


def test_unkeyed_split_equals_plain_split(spark, sf001):
    pooled = S.global_daily_series_job(spark, sf001).select("day", F.col("mean_value").alias("value"))
    got = {r.day: (r.idx, r.split) for r in features.chrono_split(pooled, (), "day", 0.7, 0.85).collect()}
    rows = sorted(r.day for r in pooled.collect())
    n = len(rows)
    for i, d in enumerate(rows):
        want = "train" if i < int(0.7 * n) else ("test" if i < int(0.85 * n) else "val")
        assert got[d] == (i, want)


def test_lags_cross_blocks_smaller_than_the_lag_count(spark):
    rows = [(i // 3, i, None if i % 5 == 0 else float(i)) for i in range(20)]
    series = spark.createDataFrame(rows, "at int, id int, value double")
    with scoped_conf(spark, {"spark.sql.shuffle.partitions": "9", "spark.sql.adaptive.enabled": "false"}):
        got = {r.id: list(r)[3:] for r in long_series.ordered_lags(series, ["at", "id"], "value", 4).collect()}
    values = [r[2] for r in rows]
    assert got == {i: [values[i - k] if i >= k else None for k in range(1, 5)] for i in range(20)}
    assert long_series.ordered_lags(series.limit(0), ["at", "id"], "value", 4).count() == 0
