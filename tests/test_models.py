"""Model jobs: SQL checks for validation and serving choice, brute-force checks of predictions."""

from __future__ import annotations

import math

import numpy as np
import pytest

from isotherm.plans import forecasting as FC
from isotherm.plans import series as S
from tests.oracle import assert_same, duckdb_frame


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize(
    "job,sql", [(FC.validate_models_job, FC.VALIDATE_MODELS_SQL), (FC.select_serving_models_job, FC.SELECT_SERVING_MODELS_SQL)]
)
def test_model_tables_match_sql(spark, request, folder, job, sql):
    tables = request.getfixturevalue(folder)
    assert_same(job(spark, tables), tables, sql)


def _sigmoid(z):
    return 1.0 / (1.0 + math.exp(-z))


def _predict_one(weights, hidden, layers, xs):
    """Scalar, loop-by-loop LSTM for one window: an implementation independent of the batched kernel."""
    seq = [[x] for x in xs]
    for k in range(layers):
        w_ih = weights[f"lstm.weight_ih_l{k}"]
        w_hh = weights[f"lstm.weight_hh_l{k}"]
        b_ih = weights[f"lstm.bias_ih_l{k}"]
        b_hh = weights[f"lstm.bias_hh_l{k}"]
        inputs = len(seq[0])
        h = [0.0] * hidden
        c = [0.0] * hidden
        out = []
        for x in seq:
            z = []
            for r in range(4 * hidden):
                acc = float(b_ih[r]) + float(b_hh[r])
                acc += sum(float(w_ih[r * inputs + q]) * x[q] for q in range(inputs))
                acc += sum(float(w_hh[r * hidden + q]) * h[q] for q in range(hidden))
                z.append(acc)
            i = [_sigmoid(v) for v in z[:hidden]]
            f = [_sigmoid(v) for v in z[hidden : 2 * hidden]]
            g = [math.tanh(v) for v in z[2 * hidden : 3 * hidden]]
            o = [_sigmoid(v) for v in z[3 * hidden :]]
            c = [f[q] * c[q] + i[q] * g[q] for q in range(hidden)]
            h = [o[q] * math.tanh(c[q]) for q in range(hidden)]
            out.append(h)
        seq = out
    return float(weights["fc.bias"][0]) + sum(float(weights["fc.weight"][q]) * seq[-1][q] for q in range(hidden))


def test_lstm_predict_matches_scalar_loop(spark, sf001):
    got = {(r.run_id, r.station_id, r.day): (r.scaled_output, r.prediction) for r in FC.lstm_predict_job(spark, sf001).collect()}
    models = duckdb_frame(sf001, "SELECT run_id, series_id, config, scaler, weights FROM models")
    valid = {r.run_id for r in FC.validate_models_job(spark, sf001).collect() if r.valid}
    samples = duckdb_frame(sf001, S.DROP_INCOMPLETE_SQL)
    checked = 0
    for m in models.itertuples():
        if m.run_id not in valid or m.series_id is None:
            continue
        cfg = m.config
        n, hidden, layers = cfg["n_steps"], cfg["hidden_size"], cfg["num_layers"]
        assert n == 7
        weights = dict(m.weights)
        scaler = {e["column"]: e for e in m.scaler}
        mine = samples[samples.station_id == m.series_id].sort_values("day")
        expected_keys = {(m.run_id, m.series_id, d.date() if hasattr(d, "date") else d) for d in mine.day}
        assert expected_keys <= set(got), "every sample of the station is predicted"
        for rec in mine.head(5).itertuples():
            feats = [getattr(rec, f"lag_{8 - j}") for j in range(1, 8)]
            scaled = []
            for j, v in enumerate(feats, start=1):
                e = scaler.get(f"lag_{8 - j}") or scaler["all"]
                rng = e["data_max"] - e["data_min"]
                scaled.append(e["lo"] if rng == 0 else e["lo"] + (v - e["data_min"]) / rng * (e["hi"] - e["lo"]))
            y = _predict_one(weights, hidden, layers, scaled)
            ve = scaler.get("value") or scaler["all"]
            pred = ve["data_min"] if ve["data_max"] == ve["data_min"] else ve["data_min"] + (y - ve["lo"]) / (ve["hi"] - ve["lo"]) * (ve["data_max"] - ve["data_min"])
            day = rec.day.date() if hasattr(rec.day, "date") else rec.day
            so, p = got[(m.run_id, m.series_id, day)]
            assert so == pytest.approx(y, abs=1e-9)
            assert p == pytest.approx(pred, abs=1e-7)
            checked += 1
    assert checked > 0


def test_backtest_laws(spark, sf001):
    errs = FC.model_holdout_errors_job(spark, sf001).collect()
    assert errs
    for r in errs:
        assert r.rmse + 1e-12 >= r.mae >= abs(r.bias) - 1e-12


def test_recursive_first_step_equals_next_day(spark, sf001):
    nxt = {r.station_id: r.forecast for r in FC.forecast_next_job(spark, sf001).collect() if r.error is None}
    rec = FC.forecast_recursive_job(spark, sf001).collect()
    first = {r.station_id: r.forecast for r in rec if r.step == 1}
    assert first.keys() == nxt.keys()
    for k, v in nxt.items():
        assert first[k] == pytest.approx(v, abs=1e-12)
    steps = {}
    for r in rec:
        steps.setdefault(r.station_id, []).append(r.step)
    assert all(sorted(s) == list(range(1, 8)) for s in steps.values())


def test_format_forecasts_text(spark, sf001):
    for r in FC.format_forecasts_job(spark, sf001).collect():
        assert r.message.startswith("Predicted Temperature is ") and r.message.endswith(" Degree Celcius")
        t = r.message[len("Predicted Temperature is ") : -len(" Degree Celcius")]
        assert r.response == '{"predicted_temperature":"' + t + '"}'
        assert len(t.split(".")[1]) == 2


def test_score_requests_errors(spark, sf001):
    rows = FC.score_requests_job(spark, sf001).collect()
    ids = [r.request_id for r in rows]
    assert len(ids) == len(set(ids))
    for r in rows:
        assert (r.error is None) == (r.forecast is not None) == (r.response is not None)
        assert r.error in (None, "non_numeric", "non_finite", "no_model", "bad_model", "wrong_length")


def test_forecast_skill_agrees_with_holdout_errors(spark, sf001):
    skill = {(r.run_id, r.station_id, r.split): r for r in FC.forecast_skill_job(spark, sf001).collect()}
    holdout = {(r.run_id, r.station_id, r.split): r for r in FC.model_holdout_errors_job(spark, sf001).collect()}
    assert skill.keys() == holdout.keys()
    for k, h in holdout.items():
        s = skill[k]
        assert s.n_rows == h.n_rows
        assert s.model_mae == pytest.approx(h.mae, rel=1e-12)
        if s.last_value_mae:
            assert s.skill == pytest.approx(1 - s.model_mae / s.last_value_mae)


def test_windows_are_not_dealt_by_model_alone(spark, sf001, capsys):
    from pyspark.sql import functions as F

    from isotherm.operators.models import score_windows
    from isotherm.session import scoped_conf
    from isotherm.sources.tables import read_table

    models = read_table(spark, sf001, "models")
    windows = models.select("run_id", F.explode(F.sequence(F.lit(1), F.lit(5))).alias("id"), F.array_repeat(F.lit(25.0), 7).alias("features"))
    with scoped_conf(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        score_windows(windows, models, ["id"], rows_per_task=2).explain("formatted")
    nodes = [n for n in capsys.readouterr().out.split("\n\n") if ") Exchange" in n and "features" in n]
    dealt = [n[n.index("hashpartitioning(") :].split(")")[0] for n in nodes if "hashpartitioning(" in n]
    assert dealt and all("_bucket" in keys for keys in dealt)
