"""Forecast error by days ahead: the first step is the holdout error, later ones meet the rows that follow."""

from __future__ import annotations

import numpy as np
import pytest

from isotherm.plans import forecasting as FC
from isotherm.plans import series as S


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_errors_by_days_ahead(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {(r.run_id, r.step): r for r in FC.horizon_errors_job(spark, tables).collect()}
    backtest = FC.backtest_job(spark, tables, keep_features=True).where("split = 'val'").toPandas()
    series = {k: g.sort_values("day") for k, g in S.load_daily(spark, tables).toPandas().groupby("station_id")}
    expected = {}
    for (run, station), starts in backtest.groupby(["run_id", "station_id"]):
        days, values = list(series[station]["day"]), series[station]["value"].to_numpy(dtype=float)
        at = np.array([days.index(d) for d in starts["day"]])
        for step in range(1, 8):
            inside = at + step - 1 < len(values)
            actual = np.where(inside, values[np.minimum(at + step - 1, len(values) - 1)], np.nan)
            if np.isfinite(actual).any():
                expected[run, step] = np.isfinite(actual).sum(), np.nanmean(np.abs(starts["last_value"].to_numpy() - actual))
        error = (starts["predicted"] - starts["actual"]).to_numpy()
        first = rows[run, 1]
        assert np.allclose([first.mae, first.bias], [np.abs(error).mean(), error.mean()])
    assert rows.keys() == expected.keys() and rows
    for key, (n, last_value_mae) in expected.items():
        assert rows[key].n_rows == n and np.isclose(rows[key].last_value_mae, last_value_mae)
