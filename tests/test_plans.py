"""Physical plans: keyed jobs never run in one partition, stay out of row-at-a-time Python, prune columns."""

from __future__ import annotations

import re

import pytest

from isotherm.plans import forecasting as FC
from isotherm.plans import monitoring as M
from isotherm.plans import series as S


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_series_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(S.window_mean_backtest_job(spark, sf001))
    formatted = S.window_mean_backtest_job(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    schemas = re.findall(r"ReadSchema: (struct<.*>)", formatted)
    readings = [s for s in schemas if "datetime" in s]
    assert readings == ["struct<station_id:string,datetime:string,temp:double,ingested_at:timestamp>"]
    assert "description" not in plan


def test_lags_and_split_share_one_shuffle_by_station(spark, sf001):
    formatted = S.window_mean_backtest_job(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    station_only = re.findall(r"hashpartitioning\(station_id#\d+, \d+\)", formatted)
    assert len(station_only) == 1


def test_usage_filter_reaches_the_scan(spark, sf001):
    formatted = M.usage_counts_job(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert re.search(r"PushedFilters: \[.*EqualTo\(handler,/predict\).*EqualTo\(status,200\)", formatted)


def test_serving_models_are_chosen_in_one_scan_of_tensors(spark, sf001):
    formatted = FC.select_serving_models_job(spark, sf001)._jdf.queryExecution().explainString(
        spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    )
    assert len(re.findall(r"ReadSchema: struct<.*weights", formatted)) == 1
