"""Model jobs: validation, serving choice, backtests, next-day and recursive forecasts, request scoring.

Samples are built with as many lags as the largest stored ``n_steps`` in one window pass,
and each model then takes the slice its own configuration needs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions.formatting import forecast_message, forecast_response, two_decimals
from isotherm.functions.timeutil import utc_day
from isotherm.operators import errors, features, models as mdl
from isotherm.operators import requests as rq
from isotherm.operators.tracking import final_errors
from isotherm.plans.series import load_daily
from isotherm.session import materialize
from isotherm.sources.readings import station_key
from isotherm.sources.sinks import write_forecast_messages
from isotherm.sources.tables import read_table

DEFAULT_SPLIT = (0.7, 0.85)
NEW_DATA_START = "2023-12-02"
NEW_DATA_END = "2023-12-31"


def _max_steps(df: DataFrame, col: str = "n_steps", default: int = 7) -> int:
    """Largest configured window length (a one-row aggregate over model metadata)."""
    row = df.agg(F.max(col)).first()
    return int(row[0]) if row and row[0] is not None else default


def _lags_array(n: int) -> Column:
    return F.array(*[F.col(name) for name in features.lag_names(n)])


def _samples_for_models(series: DataFrame, meta: DataFrame, n_max: int, ahead: int = 0) -> DataFrame:
    """Samples of each model's station with that model's window length.

    With ``ahead``, ``actuals`` holds the value and those of the next rows, so many in all.

    ``meta`` holds ``run_id, station_id, n``; rows are complete when the value and the
    first n lags are numbers; features are those lags oldest first.
    """
    lagged = features.lag_features(series, ["station_id"], "day", "value", n_max).withColumn("_lags", _lags_array(n_max))
    by_day = Window.partitionBy("station_id").orderBy("day")
    actuals = [F.array(*[F.lead("value", k).over(by_day) for k in range(ahead)]).alias("actuals")] if ahead else []
    return _complete_windows(lagged.select("*", *actuals), meta, ["actuals"] if ahead else [])


def _complete_windows(lagged: DataFrame, meta: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """The rows of ``lagged`` (``_lags``: newest first) that are samples of their station's models in ``meta``."""
    joined = lagged.join(meta, "station_id")
    first_n = F.slice("_lags", 1, F.col("n"))
    complete = features.is_number("value") & F.forall(first_n, lambda v: v.isNotNull() & ~F.isnan(v))
    return joined.where(complete).select("run_id", "station_id", "day", F.reverse(first_n).alias("features"), F.col("value").alias("label"), *(carried or []))


def _models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "models")


def validate_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stored model's tensors checked against its configuration."""
    return mdl.validate_models(_models(spark, tables_dir))


def select_serving_models_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model serving each station, plus the general model."""
    return mdl.select_serving_models(_models(spark, tables_dir), read_table(spark, tables_dir, "runs"))


def _station_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _models(spark, tables_dir).where(F.col("series_id").isNotNull() & mdl.first_bad_tensor().isNull())


def lstm_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled and unscaled one-step predictions of every valid per-station model over its station's samples."""
    station_models = _station_models(spark, tables_dir)
    meta = station_models.select("run_id", F.col("series_id").alias("station_id"), F.col("config.n_steps").alias("n"))
    n_max = _max_steps(meta, "n")
    samples = _samples_for_models(load_daily(spark, tables_dir), meta, n_max)
    last = F.element_at("features", -1)
    mean = F.aggregate("features", F.lit(0.0), lambda acc, v: acc + v) / F.size("features")
    staged = samples.withColumn("last_value", last).withColumn("window_mean", mean)
    return mdl.score_windows(staged, station_models, ["station_id", "day"], passthrough=["label", "last_value", "window_mean"])


def lstm_predict_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One-step predictions of each stored per-station model."""
    return lstm_predictions(spark, tables_dir).select("run_id", "station_id", "day", "scaled_output", "prediction")


def _split_fractions(runs: DataFrame) -> DataFrame:
    parts = F.split(F.col("params").getItem("split"), "/", -1)
    f1 = F.get(parts, 0).try_cast("double")
    f2 = F.get(parts, 1).try_cast("double")
    ok = (F.size(parts) == 2) & f1.isNotNull() & f2.isNotNull()
    return runs.select("run_id", F.when(ok, f1).alias("_f1"), F.when(ok, f2).alias("_f2"))


def _label_splits(rows: DataFrame, runs: DataFrame) -> DataFrame:
    """``rows`` (one per run, station and day) with ``split``, by the fractions their run has logged."""
    known = rows.join(_split_fractions(runs), "run_id", "left")
    w = Window.partitionBy("run_id", "station_id")
    idx, n = F.row_number().over(w.orderBy("day")) - 1, F.count(F.lit(1)).over(w)
    placed = known.withColumn("_idx", idx).withColumn("_n", n)
    cuts = [F.floor(F.coalesce(c, F.lit(default)) * F.col("_n")) for c, default in zip(("_f1", "_f2"), DEFAULT_SPLIT)]
    split = F.when(F.col("_idx") < cuts[0], "train").when(F.col("_idx") < cuts[1], "test").otherwise("val")
    return placed.select(*rows.columns, split.alias("split"))


def backtest_job(spark: SparkSession, tables_dir: str, keep_features: bool = False) -> DataFrame:
    """Per-station model predictions over history, labelled by the run's split, in degrees."""
    labelled = _label_splits(lstm_predictions(spark, tables_dir), read_table(spark, tables_dir, "runs"))
    extra = ["last_value", "window_mean"] if keep_features else []
    return labelled.select("run_id", "station_id", "day", "split", F.col("label").alias("actual"), F.col("prediction").alias("predicted"), *extra)


def horizon_errors_job(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Each stored model's error by days ahead, forecasting from every start in its holdout.

    Every step is fed back into the window. Step k is compared with the k-th row of the station's series
    from the start on, whatever the calendar; steps without a value there are left out. ``last_value_mae``
    is the error of repeating the latest value of the first window.
    """
    station_models = _station_models(spark, tables_dir)
    meta = station_models.select("run_id", F.col("series_id").alias("station_id"), F.col("config.n_steps").alias("n"))
    samples = _samples_for_models(load_daily(spark, tables_dir), meta, _max_steps(meta, "n"), horizon)
    starts = _label_splits(samples, read_table(spark, tables_dir, "runs")).where("split = 'val'")
    starts = starts.withColumn("last_value", F.element_at("features", -1))
    scored = mdl.score_windows(starts, station_models, ["station_id", "day"], horizon=horizon, passthrough=["actuals", "last_value"])
    pairs = scored.withColumn("actual", F.element_at("actuals", F.col("step"))).where(features.is_number("actual"))
    error = F.col("prediction") - F.col("actual")
    return pairs.groupBy("run_id", "station_id", "step").agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.abs(error)).alias("mae"), F.avg(error).alias("bias"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("last_value_mae"),
    )


def model_holdout_errors_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, bias and RMSE of every stored per-station model on each split."""
    errs = errors.forecast_errors(backtest_job(spark, tables_dir), ["run_id", "station_id", "split"])
    return errs.select("run_id", "station_id", "split", "n_rows", "mae", "bias", "rmse")


def forecast_skill_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stored per-station model against two baselines on the same samples and splits.

    Per (run_id, station_id, split): n_rows, the model's MAE, the MAE of the last-value
    forecast and of the window-mean forecast (all in degrees), and
    skill = 1 - model_mae / last_value_mae (positive when the model beats persistence;
    null when persistence is exact).
    """
    bt = backtest_job(spark, tables_dir, keep_features=True)
    agg = bt.groupBy("run_id", "station_id", "split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.avg(F.abs(F.col("predicted") - F.col("actual"))).alias("model_mae"),
        F.avg(F.abs(F.col("last_value") - F.col("actual"))).alias("last_value_mae"),
        F.avg(F.abs(F.col("window_mean") - F.col("actual"))).alias("window_mean_mae"),
    )
    skill = F.when(F.col("last_value_mae") > 0, 1 - F.col("model_mae") / F.col("last_value_mae"))
    return agg.withColumn("skill", skill)


def _next_day_inputs(spark: SparkSession, tables_dir: str, series: DataFrame | None = None) -> DataFrame:
    """Per station: its serving model, the latest window of that model's length, and the error if any."""
    serving = materialize(mdl.select_serving_models(_models(spark, tables_dir), read_table(spark, tables_dir, "runs")))
    n_max = _max_steps(serving)
    windows = features.latest_window(series or load_daily(spark, tables_dir), ["station_id"], "day", "value", n_max).drop("complete")
    chosen = mdl.serving_model_for(windows, serving)
    size = F.size("window")
    sliced = F.when(size >= F.col("n_steps"), F.slice("window", size - F.col("n_steps") + 1, F.col("n_steps"))).otherwise(F.col("window"))
    staged = chosen.withColumn("window", F.when(F.col("n_steps").isNotNull(), sliced).otherwise(F.col("window")))
    complete = (F.size("window") == F.col("n_steps")) & ~F.exists("window", lambda v: v.isNull() | F.isnan(v))
    error = (
        F.when(F.col("run_id").isNull(), F.lit("no_model"))
        .when(~F.col("model_valid"), F.lit("bad_model"))
        .when(~complete, F.lit("incomplete_window"))
    )
    return staged.withColumn("error", error)


def _forecast(spark: SparkSession, tables_dir: str, horizon: int) -> tuple[DataFrame, DataFrame]:
    inputs = materialize(_next_day_inputs(spark, tables_dir))  # one row per station
    ready = inputs.where(F.col("error").isNull()).select("run_id", "station_id", F.col("window").alias("features"))
    scored = mdl.score_windows(ready, _models(spark, tables_dir), ["station_id"], horizon=horizon, reuse_input=False)
    return inputs, scored


def forecast_next_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecast per station from its latest window and serving model."""
    inputs, scored = _forecast(spark, tables_dir, 1)
    out = inputs.join(scored.select("station_id", "prediction"), "station_id", "left")
    return out.select("station_id", "run_id", F.date_add("last_day", 1).alias("forecast_day"), F.col("prediction").alias("forecast"), "error")


def forecast_recursive_job(spark: SparkSession, tables_dir: str, horizon: int = 7) -> DataFrame:
    """Seven-day forecasts per station, each step fed back into the window."""
    inputs, scored = _forecast(spark, tables_dir, horizon)
    days = inputs.where(F.col("error").isNull()).select("station_id", "last_day")
    out = scored.join(days, "station_id")
    return out.select("station_id", "step", F.date_add("last_day", F.col("step")).alias("forecast_day"), F.col("prediction").alias("forecast"))


def model_staleness_job(spark: SparkSession, tables_dir: str, days: int = 30) -> DataFrame:
    """Per station, the age of its serving model and how far its recent error has drifted from its holdout error.

    Recent samples are those of the ``days`` calendar days up to the station's own last day, so stations that fell
    silent are measured too. ``age_days`` is negative where the model was trained after the last reading. Stations
    without a valid model have no recent error.
    """
    models, runs = _models(spark, tables_dir), read_table(spark, tables_dir, "runs")
    serving = materialize(mdl.select_serving_models(models, runs))
    n_max = _max_steps(serving)
    lagged = features.lag_features(load_daily(spark, tables_dir), ["station_id"], "day", "value", n_max).withColumn("_lags", _lags_array(n_max))
    lagged = lagged.withColumn("last_day", F.max("day").over(Window.partitionBy("station_id")))
    recent = materialize(lagged.where(F.col("day") > F.date_sub("last_day", days)).select("station_id", "day", "value", "last_day", "_lags"))
    stations = mdl.serving_model_for(recent.groupBy("station_id").agg(F.max("last_day").alias("last_day")), serving)
    trained = serving.select("run_id", F.col("end_time").alias("trained_at"))
    stations = materialize(stations.join(trained, "run_id", "left"))  # one row per station

    valid = stations.where("model_valid").select("run_id", "station_id", F.col("n_steps").alias("n"))
    scored = mdl.score_windows(_complete_windows(recent, valid), models, ["station_id", "day"], passthrough=["label"], reuse_input=False)
    error = F.abs(F.col("prediction") - F.col("label"))
    recent_errors = scored.groupBy("station_id").agg(F.count(F.lit(1)).alias("n_recent"), F.avg(error).alias("recent_mae"))
    holdout = final_errors(read_table(spark, tables_dir, "run_metrics")).withColumnRenamed("error", "holdout_error")
    return stations.join(recent_errors, "station_id", "left").join(holdout, "run_id", "left").select(
        "station_id", "run_id", "trained_at", "last_day", F.date_diff("last_day", utc_day("trained_at")).alias("age_days"),
        F.coalesce("n_recent", F.lit(0).cast("long")).alias("n_recent"), "recent_mae", "holdout_error",
        (F.col("recent_mae") - F.col("holdout_error")).alias("drift"),
    )


def forecast_intervals_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Next-day forecasts with a range meant to hold four times in five.

    Half the range is the error that four fifths of the model's errors on the station's ``test`` samples keep to, counting
    one more for the day to come; too few of them give no range. ``coverage`` is the part of the later ``val`` samples
    that such a range would have held.
    """
    series = materialize(load_daily(spark, tables_dir))
    inputs = materialize(_next_day_inputs(spark, tables_dir, series)).where(F.col("error").isNull())
    meta = inputs.select("run_id", "station_id", F.col("n_steps").alias("n"))
    samples = _label_splits(_samples_for_models(series, meta, _max_steps(inputs)), read_table(spark, tables_dir, "runs"))
    ahead = inputs.select(
        "run_id", "station_id", F.date_add("last_day", 1).alias("day"), F.col("window").alias("features"),
        F.lit(None).cast("double").alias("label"), F.lit("next").alias("split"),
    )
    scored = mdl.score_windows(samples.unionByName(ahead), _models(spark, tables_dir), ["station_id", "day"], passthrough=["label", "split"])
    # A station has at most one sample a day, so its errors fit one window.
    station, is_test, is_val, is_next = Window.partitionBy("station_id"), *(F.col("split") == s for s in ("test", "val", "next"))
    ranked = scored.withColumn("miss", F.abs(F.col("prediction") - F.col("label")))
    ranked = ranked.withColumn("place", F.row_number().over(Window.partitionBy("station_id", "split").orderBy(F.col("miss").asc_nulls_last())))
    ranked = ranked.withColumn("m", F.count_if(is_test).over(station))
    ranked = ranked.withColumn("radius", F.max(F.when(is_test & (F.col("place") == F.ceil((F.col("m") + 1) * 4 / F.lit(5))), F.col("miss"))).over(station))
    held = F.when(is_val & F.col("radius").isNotNull(), (F.col("miss") <= F.col("radius") + 1e-9).cast("double"))
    out = ranked.groupBy("station_id").agg(
        F.max("run_id").alias("run_id"), F.max(F.when(is_next, F.col("day"))).alias("forecast_day"), F.max(F.when(is_next, F.col("prediction"))).alias("forecast"),
        F.max("radius").alias("radius"), F.max("m").alias("n_calibration"), F.count_if(is_val).alias("n_checked"), F.avg(held).alias("coverage"),
    )
    lower, upper = F.col("forecast") - F.col("radius"), F.col("forecast") + F.col("radius")
    return out.select(
        "station_id", "run_id", "forecast_day", "forecast", lower.alias("lower"), upper.alias("upper"), "radius", "n_calibration", "n_checked", "coverage"
    )


def format_forecasts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The service's sentence and JSON response for each station's next-day forecast."""
    nxt = forecast_next_job(spark, tables_dir).where(F.col("forecast").isNotNull())
    t = two_decimals(F.col("forecast"))
    return nxt.select("station_id", forecast_message(t).alias("message"), forecast_response(t).alias("response"))


def score_parsed(parsed: DataFrame, serving: DataFrame, models: DataFrame, id_col: str, station: Column | None) -> DataFrame:
    """Forecast parsed request windows with their serving model; bad rows get an ``error``.

    ``parsed`` has ``id_col``, ``values`` and ``error`` (non_numeric / non_finite, no
    length check). ``station`` is the station key expression (None: general model only).
    The first matching error wins: parse error, no_model, bad_model, wrong_length.
    """
    keyed = parsed.withColumn("_station", station if station is not None else F.lit(None).cast("string"))
    chosen = mdl.serving_model_for(keyed, serving, "_station")
    error = (
        F.when(F.col("error").isNotNull(), F.col("error"))
        .when(F.col("run_id").isNull(), F.lit("no_model"))
        .when(~F.col("model_valid"), F.lit("bad_model"))
        .when(F.size("values") != F.col("n_steps"), F.lit("wrong_length"))
    )
    checked = materialize(chosen.withColumn("error", error))
    ready = checked.where(F.col("error").isNull()).select("run_id", id_col, F.col("values").alias("features"))
    scored = mdl.score_windows(ready, models, [id_col], reuse_input=False)
    out = checked.join(scored.select(id_col, "prediction"), id_col, "left")
    return out.withColumn("forecast", F.col("prediction")).drop("prediction")


def score_requests_frame(requests: DataFrame, models: DataFrame, runs: DataFrame) -> DataFrame:
    """Answer forecast requests (one row per request id) with a response or an error."""
    parsed = rq.parse_requests(rq.distinct_requests(requests), "text_input", None)
    serving = materialize(mdl.select_serving_models(models, runs))
    scored = score_parsed(parsed, serving, models, "request_id", station_key("station_id"))
    response = F.when(F.col("forecast").isNotNull(), forecast_response(two_decimals(F.col("forecast"))))
    return scored.select("request_id", "client_ip", "run_id", "forecast", response.alias("response"), "error")


def score_requests_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct forecast request answered in batch."""
    return score_requests_frame(read_table(spark, tables_dir, "forecast_requests"), _models(spark, tables_dir), read_table(spark, tables_dir, "runs"))


def file_forecasts_frame(files: DataFrame, models: DataFrame, runs: DataFrame) -> DataFrame:
    """Forecast for each inbox file from its first line, with the general model only."""
    texts = rq.request_files_text(files)
    parsed = rq.parse_requests(texts, "request_text", None)
    serving = materialize(mdl.select_serving_models(models, runs))
    scored = score_parsed(parsed, serving, models, "file_path", None)
    t = two_decimals(F.col("forecast"))
    message = F.when(F.col("error").isNull(), forecast_message(t)).otherwise(F.concat(F.lit("Invalid request: "), F.col("error")))
    return scored.select("file_path", F.when(F.col("error").isNull(), F.col("forecast")).alias("forecast"), message.alias("message"), "error")


def run_scheduled_file_forecasts(spark: SparkSession, inbox: str, tables_dir: str, out: str) -> DataFrame:
    """The scheduled job: read every inbox file, forecast with the general model, write one message file per input.

    Results go to ``out/results`` and messages to ``out/messages/source_file=<path>``;
    a rerun overwrites both.
    """
    files = rq.read_inbox(spark, inbox)
    results = file_forecasts_frame(files, _models(spark, tables_dir), read_table(spark, tables_dir, "runs"))
    results_path = f"{out.rstrip('/')}/results"
    results.write.mode("overwrite").parquet(results_path)
    written = spark.read.parquet(results_path)
    write_forecast_messages(written, f"{out.rstrip('/')}/messages")
    return written.select("file_path", "forecast", "message", "error")


def score_new_data_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A last-30-days extract scored with stored scalers and serving models, no refit."""
    daily = load_daily(spark, tables_dir).where(F.col("day").between(F.lit(NEW_DATA_START).cast("date"), F.lit(NEW_DATA_END).cast("date")))
    models = _models(spark, tables_dir)
    serving = materialize(mdl.select_serving_models(models, read_table(spark, tables_dir, "runs")))
    stations = daily.select("station_id").distinct()
    chosen = mdl.serving_model_for(stations, serving).where(F.col("model_valid")).select("station_id", "run_id", F.col("n_steps").alias("n"))
    n_max = _max_steps(serving)
    samples = _samples_for_models(daily, chosen, n_max)
    out = mdl.score_windows(samples, models, ["station_id", "day"], passthrough=["label"]).withColumn("actual", F.col("label"))
    return out.select("station_id", "day", "run_id", "actual", F.col("prediction").alias("predicted"), F.abs(F.col("prediction") - F.col("actual")).alias("abs_error"))


# ---------------------------------------------------------------- oracle SQL

VALIDATE_MODELS_SQL = """
WITH m AS (SELECT run_id, series_id, weights, config.hidden_size AS h, config.num_layers AS l FROM models),
req AS (
  SELECT run_id, k * 4 + j AS ord,
         CASE j WHEN 0 THEN 'lstm.weight_ih_l' || k WHEN 1 THEN 'lstm.weight_hh_l' || k
                WHEN 2 THEN 'lstm.bias_ih_l' || k ELSE 'lstm.bias_hh_l' || k END AS name,
         CASE j WHEN 0 THEN CASE WHEN k = 0 THEN 4 * h ELSE 4 * h * h END WHEN 1 THEN 4 * h * h ELSE 4 * h END AS size
  FROM m, range(0, l) t(k), range(0, 4) u(j)
  UNION ALL SELECT run_id, l * 4, 'fc.weight', h FROM m
  UNION ALL SELECT run_id, l * 4 + 1, 'fc.bias', 1 FROM m),
chk AS (SELECT req.run_id, ord, name, size, len(map_extract_value(m.weights, name)) AS got FROM req JOIN m USING (run_id)),
bad AS (SELECT run_id, arg_min(name, ord) AS bad_tensor FROM chk WHERE got IS NULL OR got <> size GROUP BY run_id),
tot AS (SELECT run_id, sum(coalesce(got, 0)) AS n_params FROM chk GROUP BY run_id)
SELECT m.run_id, m.series_id, bad.bad_tensor IS NULL AS valid, bad.bad_tensor, CAST(coalesce(tot.n_params, 0) AS BIGINT) AS n_params
FROM m LEFT JOIN bad USING (run_id) LEFT JOIN tot USING (run_id)
"""

SELECT_SERVING_MODELS_SQL = f"""
SELECT station_id, run_id, end_time, n_steps, hidden_size, num_layers, valid FROM (
  SELECT m.series_id AS station_id, m.run_id, r.end_time, m.config.n_steps AS n_steps, m.config.hidden_size AS hidden_size,
         m.config.num_layers AS num_layers, v.valid,
         row_number() OVER (PARTITION BY m.series_id ORDER BY r.end_time DESC, m.run_id DESC) AS rk
  FROM models m JOIN runs r USING (run_id) JOIN ({VALIDATE_MODELS_SQL}) v USING (run_id)
  WHERE r.status = 'FINISHED' AND r.end_time IS NOT NULL) x
WHERE rk = 1
"""
