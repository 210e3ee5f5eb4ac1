"""Training on Spark: determinism under any partitioning, error laws, global training by shards."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F
from isotherm.operators.models import select_serving_models, validate_models
from isotherm.plans import series as S
from isotherm.plans import training as TR
from isotherm.session import work_path
from isotherm.sources.tables import read_table
from tests.oracle import assert_same

TINY = {
    "run_name": "tiny", "n_steps": 7, "hidden_size": 4, "num_layers": 2, "lr": 0.01, "epochs": 3,
    "step_size": 2, "gamma": 0.5, "batch_size": 32, "f1": 0.7, "f2": 0.85, "seed": 7,
}


def _samples(spark, tables):
    return TR.scaled_samples(S.load_complete(spark, tables), per_column=True)


def _weights(df):
    return {r.station_id: [np.asarray(v) for v in r.w_values] for r in df.select("station_id", "w_values").collect()}


def _tables(spark, job):
    return {name: spark.read.parquet(work_path(spark, job, name)) for name in ("models", "runs", "run_metrics")}


def test_global_training_logs_every_epoch_and_batch(spark, sf001):
    history = TR.train_global_job(spark, sf001, "Compact 16", samples_per_shard=500).collect()
    assert [h.epoch for h in history] == list(range(5))
    assert all(h.shards > 1 and h.n_train > 0 and np.isfinite(h.val_loss) for h in history)
    assert history[-1].train_loss < history[0].train_loss
    metrics = _tables(spark, "train_global")["run_metrics"]
    counts = {r.key: r["count"] for r in metrics.groupBy("key").count().collect()}
    assert counts["val_loss"] == counts["lr"] == 5 and counts["Error"] == 1
    batches = metrics.where("key = 'train_batch_loss'").groupBy("epoch").agg(F.count("step").alias("n"), F.countDistinct("step").alias("d"), F.max("step").alias("m"), F.avg("value").alias("loss"))
    for row, epoch in zip(batches.orderBy("epoch").collect(), history, strict=True):
        assert row.n == row.d == row.m + 1
        assert np.isclose(row.loss, epoch.train_loss)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_long_series_splits_equal_sql(spark, request, folder):
    tables = request.getfixturevalue(folder)
    samples = TR.long_series_samples(spark, tables, 7, 0.9, 0.95)
    assert_same(TR.long_series_splits(samples), tables, TR.LONG_SERIES_SPLITS_SQL)


def test_one_long_series_trains_in_contiguous_shards(spark, sf001):
    rows = {r.split: r for r in TR.train_long_series_job(spark, sf001, "Compact 8", samples_per_shard=300).collect()}
    assert set(rows) == {"train", "test", "val"} and all(0 < r.mae < 10 for r in rows.values())
    assert rows["train"].last_at < rows["test"].first_at <= rows["test"].last_at < rows["val"].first_at
    written = _tables(spark, "train_long_series")
    assert [r.valid for r in validate_models(written["models"]).collect()] == [True]
    logged = {r.key: r["count"] for r in written["run_metrics"].where("value IS NOT NULL").groupBy("key").count().collect()}
    assert logged["val_loss"] == logged["lr"] == 20
    assert np.isclose(written["run_metrics"].where("key = 'Error'").first().value, rows["val"].mae)


def test_refreshed_general_model_goes_into_service(spark, sf001):
    rows = TR.refresh_general_model_job(spark, sf001).collect()
    expected = S.load_split(spark, sf001).where("split = 'val'").groupBy("station_id").count().collect()
    assert {r.station_id: r.n_val for r in rows} == {r.station_id: r["count"] for r in expected}
    assert np.isclose(rows[0].run_error, sum(r.mae * r.n_val for r in rows) / sum(r.n_val for r in rows))
    written = _tables(spark, "refresh_general_model")
    both = [read_table(spark, sf001, name).unionByName(written[name]) for name in ("models", "runs")]
    general = select_serving_models(*both).where("station_id IS NULL").collect()
    assert [r.run_id for r in general] == [r.run_id for r in written["runs"].collect()]
    logged = written["run_metrics"].where("key = 'Error'").collect()
    assert np.isclose(logged[0].value, rows[0].run_error)


def test_per_station_training_writes_models_runs_and_metrics(spark, sf001):
    rows = TR.train_per_series_job(spark, sf001).collect()
    written = _tables(spark, "train_per_series")
    stations = {r.station_id for r in rows}
    assert stations and {r.series_id for r in written["runs"].where("status = 'FINISHED'").collect()} == stations
    assert all(r.valid for r in validate_models(written["models"]).collect())
    assert written["models"].count() == len(stations)
    counts = {r.key: r["count"] for r in written["run_metrics"].groupBy("key").count().collect()}
    assert counts["val_loss"] == counts["lr"] == 10 * len(stations)
    errors = {r.series_id: r.value for r in written["run_metrics"].where("key = 'Error'").collect()}
    assert errors == {r.station_id: r.val_mae for r in rows if r.val_mae is not None}
