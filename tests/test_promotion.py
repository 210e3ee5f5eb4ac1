"""Retraining with a gate: only forecasters that beat the serving model enter service."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest

from isotherm.operators.models import select_serving_models
from isotherm.plans import forecasting as FC
from isotherm.plans import series as S
from isotherm.plans import training as TR
from isotherm.session import work_path
from isotherm.sources.tables import read_table


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_only_better_models_enter_service(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {r.station_id: r for r in TR.promote_retrained_models_job(spark, tables, "Compact 16").collect()}
    written = {name: spark.read.parquet(work_path(spark, "promote_retrained_models", name)) for name in ("models", "runs", "run_metrics")}
    last_days = {k: g["day"].max() for k, g in S.load_daily(spark, tables).toPandas().groupby("station_id")}
    samples = {}
    for station, own in S.load_samples(spark, tables).toPandas().groupby("station_id"):
        recent = own["day"] > last_days[station] - dt.timedelta(days=30)
        if recent.any() and not recent.all():
            samples[station] = own["day"][recent].tolist(), int((~recent).sum())
    assert rows.keys() == samples.keys() and rows
    old_models, old_runs = read_table(spark, tables, "models"), read_table(spark, tables, "runs")
    before = {r.station_id: r for r in select_serving_models(old_models, old_runs).collect()}
    history = FC.lstm_predictions(spark, tables).toPandas()
    for station, row in rows.items():
        days, earlier = samples[station]
        serving = before.get(station) or before.get(None)
        assert row.n_train == earlier and 0 < row.n_recent <= len(days)
        if serving is None or not serving.valid:
            assert row.champion_run_id is None and row.champion_mae is None and row.n_recent == len(days)
        elif serving.station_id:
            own = history[(history["run_id"] == serving.run_id) & history["day"].isin(days)]
            assert len(own) == 0 or (row.n_recent == len(own) and np.isclose(row.champion_mae, (own["prediction"] - own["label"]).abs().mean()))
        assert row.promoted == (row.champion_mae is None or row.champion_mae > row.challenger_mae)
    promoted = {station for station, row in rows.items() if row.promoted}
    assert {r.series_id for r in written["models"].select("series_id").collect()} == promoted
    assert {r.series_id for r in written["runs"].where("status = 'FINISHED'").collect()} == rows.keys()
    logged = {r.series_id: r.value for r in written["run_metrics"].where("key = 'Error'").collect()}
    assert logged == {station: row.challenger_mae for station, row in rows.items()}
    after = {r.station_id: r for r in select_serving_models(old_models.unionByName(written["models"]), old_runs.unionByName(written["runs"])).collect()}
    new = {r.run_id for r in written["models"].select("run_id").collect()}
    assert {station for station, r in after.items() if r.run_id in new} == promoted
    assert all(after[station].run_id == r.run_id and after[station].valid == r.valid for station, r in before.items() if station not in promoted)
