"""Request scoring end to end with fixed-weight models built here: forecasts, errors and responses."""

from __future__ import annotations

import datetime as dt

import pytest

from isotherm.functions import lstm
from isotherm.plans.forecasting import score_requests_frame
from isotherm.sources.tables import FORECAST_REQUESTS, MODELS, RUNS


def _fixture_weights(hidden, layers):
    out = {}
    for k, (name, shape) in enumerate(lstm.tensor_shapes(hidden, layers)):
        size = 1
        for d in shape:
            size *= d
        out[name] = [(((7 * j + 3 * k) % 11) - 5) / 10 for j in range(size)]
    return out


def _tables(spark, hidden, layers, station=None):
    scaler = [("all", 20.0, 30.0, 0.0, 1.0)]
    models = spark.createDataFrame([("m1", station, (7, hidden, layers), scaler, _fixture_weights(hidden, layers))], MODELS)
    end = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    runs = spark.createDataFrame([("m1", "exp", "fixture", station, "FINISHED", end, end, {})], RUNS)
    return models, runs


# Request texts made up for the test: valid windows and the malformed kinds the service receives.
REQUESTS = [
    ("r1", "24,26,25,23,27,30,28"),
    ("r2", "24, 26, 25, 23, 27, 30, 28"),
    ("r3", "24,26,25,23,27,30,45"),
    ("r4", "24,26,25"),
    ("r5", "24,26,x,23,27,30,28"),
    ("r6", "24,26,25,23,27,30,28,"),
    ("r7", ""),
    ("r8", "24,26,nan,23,27,30,28"),
]


def _requests(spark):
    ts = dt.datetime(2023, 10, 1, tzinfo=dt.timezone.utc)
    rows = [(rid, ts, "10.0.0.1", None, text) for rid, text in REQUESTS]
    rows.append(("r1", ts, "10.0.0.1", None, REQUESTS[0][1]))
    return spark.createDataFrame(rows, FORECAST_REQUESTS)


@pytest.mark.parametrize("hidden,layers,expected", [(1, 1, 19.429636375613), (2, 2, 20.694954447331)])
def test_fixed_weight_request_scoring(spark, hidden, layers, expected):
    models, runs = _tables(spark, hidden, layers)
    got = {r.request_id: r for r in score_requests_frame(_requests(spark), models, runs).collect()}
    assert len(got) == len(REQUESTS)
    # Stored weights are 32-bit floats, so the fixture's tenths are not exact here.
    assert got["r1"].forecast == pytest.approx(expected, abs=1e-6)
    assert got["r2"].forecast == pytest.approx(got["r1"].forecast, abs=1e-12)
    assert got["r1"].response == '{"predicted_temperature":"%.2f"}' % expected
    assert got["r3"].error is None and got["r3"].forecast != got["r1"].forecast
    assert [got[k].error for k in ("r4", "r5", "r6", "r7", "r8")] == ["wrong_length", "non_numeric", "non_numeric", "non_numeric", "non_finite"]
    assert all(got[k].forecast is None and got[k].response is None for k in ("r4", "r5", "r6", "r7", "r8"))
    assert {r.run_id for r in got.values()} == {"m1"}


def test_no_model_and_bad_model(spark):
    models, runs = _tables(spark, 1, 1, station="S1")
    got = {r.request_id: r for r in score_requests_frame(_requests(spark), models, runs).collect()}
    assert got["r1"].error == "no_model" and got["r1"].run_id is None
    assert got["r5"].error == "non_numeric"
    weights = _fixture_weights(1, 1)
    del weights["fc.bias"]
    bad = spark.createDataFrame([("m1", None, (7, 1, 1), [("all", 20.0, 30.0, 0.0, 1.0)], weights)], MODELS)
    _, general_runs = _tables(spark, 1, 1)
    got = {r.request_id: r for r in score_requests_frame(_requests(spark), bad, general_runs).collect()}
    assert got["r1"].error == "bad_model" and got["r4"].error == "bad_model" and got["r8"].error == "non_finite"
