"""Forecast ranges from the stored models' past errors."""

from __future__ import annotations

import numpy as np
import pytest

from isotherm.plans import forecasting as FC


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_ranges_follow_from_past_errors(spark, request, folder):
    tables = request.getfixturevalue(folder)
    rows = {r.station_id: r for r in FC.forecast_intervals_job(spark, tables).collect()}
    expected = {r.station_id: r for r in FC.forecast_next_job(spark, tables).where("error IS NULL").collect()}
    history = {k: g for k, g in FC.backtest_job(spark, tables).toPandas().groupby(["run_id", "station_id"])}
    assert rows.keys() == expected.keys() and rows
    own_models = 0
    for station, row in rows.items():
        ahead = expected[station]
        assert (row.run_id, row.forecast_day) == (ahead.run_id, ahead.forecast_day) and np.isclose(row.forecast, ahead.forecast)
        if (row.run_id, station) not in history:  # the general model
            continue
        own_models += 1
        own = history[row.run_id, station]
        missed = (own["predicted"] - own["actual"]).abs()
        test, val = np.sort(missed[own["split"] == "test"]), missed[own["split"] == "val"]
        k = -(-4 * (len(test) + 1) // 5)
        assert (row.n_calibration, row.n_checked) == (len(test), len(val))
        if k > len(test):
            assert row.radius is None and row.lower is None and row.coverage is None
            continue
        assert np.allclose([row.radius, row.lower, row.upper], [test[k - 1], row.forecast - test[k - 1], row.forecast + test[k - 1]])
        assert (row.coverage is None) == (len(val) == 0) and (not len(val) or np.isclose(row.coverage, (val <= test[k - 1] + 1e-9).mean()))
    assert own_models
