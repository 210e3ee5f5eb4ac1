"""Training jobs: per-station forecasters, the training script end to end, the tracked sweep, a global model.

Each job prepares scaled samples once and writes them to the shared work folder, trains
from that table, writes the trained models once, and derives the models, runs and
run_metrics tables from the written result, so no training is ever repeated to produce
another output.
"""

from __future__ import annotations

import datetime as dt
import math
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from isotherm.functions import lstm
from isotherm.functions.scaling import scale
from isotherm.operators import errors, features, long_series, scalers, training
from isotherm.operators.models import score_windows, select_serving_models, serving_model_for
from isotherm.plans.series import KEYS, LONG_SERIES_LAGS_SQL, load_complete, load_daily, load_samples
from isotherm.session import LARGE_ROW_READ, materialize, scoped_conf, work_path
from isotherm.sources import exports
from isotherm.sources.tables import MODELS, read_table

COMPACT_CONFIGS = ["Compact 8", "Compact 16"]
SWEEP_CONFIGS = ["Model 1", "Model 2", "Model 3", "Model 4", "Model 5", "Model 6"]
N_LAGS = 7
MODEL_SCHEMA = (
    "run_id string, series_id string, config struct<n_steps:int,hidden_size:int,num_layers:int>, "
    "scaler array<struct<column:string,data_min:double,data_max:double,lo:double,hi:double>>, weights map<string,array<float>>"
)


def load_configs(spark: SparkSession, tables_dir: str, names: list[str]) -> list[dict]:
    """Named rows of the configuration table (a fixed handful of settings)."""
    rows = read_table(spark, tables_dir, "run_configs").where(F.col("run_name").isin(names)).collect()
    found = {r.run_name: r.asDict() for r in rows}
    missing = [n for n in names if n not in found]
    if missing:
        raise ValueError(f"configurations not found: {missing}")
    return [found[n] for n in names]


def scaled_samples(complete: DataFrame, per_column: bool, n: int = N_LAGS, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """Samples scaled to (``lo``, ``hi``) with a scaler fitted per station on all its complete rows."""
    if per_column:
        out = scalers.scale_samples_per_column(complete, KEYS, "day", "value", n, lo, hi)
    else:
        cols = scalers.scaler_columns("value", n)
        b = scalers.with_window_bounds(complete, KEYS, cols, per_column=False)
        feats = F.array(*[scale(F.col(c), "_min", "_max", lo, hi) for c in reversed(features.lag_names(n))])
        out = b.select(
            *KEYS, "day", feats.alias("features"), scale("value", "_min", "_max", lo, hi).alias("label"), F.col("value").alias("raw_label"),
            F.col("_min").alias("value_min"), F.col("_max").alias("value_max"),
        )
    return out.withColumn("lo", F.lit(float(lo))).withColumn("hi", F.lit(float(hi)))


def stored_scalers(complete: DataFrame, per_column: bool, n: int = N_LAGS, lo: float = 0.0, hi: float = 1.0) -> DataFrame:
    """``station_id, scaler``: the bounds array kept with each model (entries value, lag_i; or all)."""
    cols = scalers.scaler_columns("value", n)
    if per_column:
        wide = scalers.fit_minmax_wide(complete, KEYS, cols)
        entries = [
            F.struct(F.lit(c).alias("column"), F.col(f"min_{c}").alias("data_min"), F.col(f"max_{c}").alias("data_max"), F.lit(float(lo)).alias("lo"), F.lit(float(hi)).alias("hi"))
            for c in cols
        ]
        return wide.select(*KEYS, F.array(*entries).alias("scaler"))
    g = scalers.fit_minmax_global(complete, KEYS, cols, lo, hi)
    entry = F.struct(F.lit("all").alias("column"), "data_min", "data_max", "lo", "hi")
    return g.select(*KEYS, F.array(entry).alias("scaler"))


def _train(spark: SparkSession, tables_dir: str, job: str, config_names: list[str], per_column: bool, with_error: bool) -> DataFrame:
    """Train configurations on every station's daily series; returns the written table of trained models."""
    configs = load_configs(spark, tables_dir, config_names)
    steps = {int(c["n_steps"]) for c in configs}
    if len(steps) > 1:
        raise ValueError(f"configurations trained together need one lag count, not {sorted(steps)}")
    return _train_series(spark, tables_dir, job, configs, load_complete(spark, tables_dir, steps.pop()), per_column, with_error)


def _train_series(
    spark: SparkSession, tables_dir: str, job: str, configs: list[dict], complete: DataFrame, per_column: bool, with_error: bool, lo: float = 0.0, hi: float = 1.0
) -> DataFrame:
    """Prepare, train, write and log configurations of one lag count on complete lag rows; returns the trained models without weights."""
    n, names = int(configs[0]["n_steps"]), [c["run_name"] for c in configs]
    samples_path = work_path(spark, job, "samples")
    scaled_samples(complete, per_column, n, lo, hi).write.mode("overwrite").parquet(samples_path)
    trained_path = work_path(spark, job, "trained")
    training.train_per_series(spark.read.parquet(samples_path), configs).write.mode("overwrite").parquet(trained_path)
    trained = spark.read.parquet(trained_path)
    config_table = read_table(spark, tables_dir, "run_configs").where(F.col("run_name").isin(names))
    runs, metrics, models = training.tracking_tables(
        trained, job, config_table, "per_column" if per_column else "global", stored_scalers(complete, per_column, n, lo, hi), with_error
    )
    runs.write.mode("overwrite").parquet(work_path(spark, job, "runs"))
    metrics.write.mode("overwrite").parquet(work_path(spark, job, "run_metrics"))
    with scoped_conf(spark, LARGE_ROW_READ):
        models.write.mode("overwrite").parquet(work_path(spark, job, "models"))
    small = [c for c in trained.columns if c != "w_values"]
    return trained.select(*small)


def train_per_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One 'Model 1' forecaster per station: counts per split, final test loss (scaled) and val MAE (degrees)."""
    trained = _train(spark, tables_dir, "train_per_series", ["Model 1"], per_column=True, with_error=True)
    return trained.select("station_id", "n_train", "n_test", "n_val", "val_loss", "val_mae")


def train_and_evaluate_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training script: a 'Script' forecaster per station with a global scaler, error per split in degrees."""
    trained = _train(spark, tables_dir, "train_and_evaluate", ["Script"], per_column=False, with_error=False)
    return _errors_by_split(trained)


def _errors_by_split(trained: DataFrame) -> DataFrame:
    rows = trained.select("station_id", F.inline(F.arrays_zip(
        F.col("split_names").alias("split"), F.col("split_n").alias("n_rows"), F.col("split_mae").alias("mae"), F.col("split_bias").alias("bias")
    )))
    return rows.select("station_id", "split", F.col("n_rows").cast("bigint").alias("n_rows"), "mae", "bias")


def train_prototype_job(spark: SparkSession, tables_dir: str, config_name: str = "Prototype") -> DataFrame:
    """One forecaster per place from its CSV history, then the place's last-30-days extract scored without refitting.

    The scaler spans (-1, 1), a pair of bounds per column. The extract is scored with the stored models and
    scalers, and its samples use its own rows only. Returns the error in degrees per ``location`` and
    ``part``: ``train``, ``test`` and ``val`` of the history, and ``new``.
    """
    configs = load_configs(spark, tables_dir, [config_name])
    n = int(configs[0]["n_steps"])
    files = read_table(spark, tables_dir, "csv_exports")

    def complete(kind: str) -> DataFrame:
        series = exports.import_exports(files.where(F.col("kind") == kind), work_path(spark, "train_prototype", kind))
        series = series.select(F.col("location").alias("station_id"), "day", "value")
        return features.drop_incomplete(features.lag_features(series, KEYS, "day", "value", n), "value", n)

    trained = _train_series(spark, tables_dir, "train_prototype", configs, complete("history"), per_column=True, with_error=True, lo=-1.0, hi=1.0)
    models = spark.read.schema(MODELS).parquet(work_path(spark, "train_prototype", "models"))
    extract = features.to_supervised(complete("last30days"), KEYS, "day", "value", n)
    windows = extract.join(models.select("run_id", F.col("series_id").alias("station_id")), "station_id")
    scored = score_windows(windows, models, ["station_id", "day"], passthrough=["label"])
    scored = scored.select("station_id", F.lit("new").alias("split"), F.col("label").alias("actual"), F.col("prediction").alias("predicted"))
    new = errors.forecast_errors(scored, ["station_id", "split"]).select("station_id", "split", "n_rows", "mae", "bias")
    return _errors_by_split(trained).unionByName(new).withColumnsRenamed({"station_id": "location", "split": "part"})


def tracked_sweep_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The six tracked configurations trained for every station, logged, and ranked per station and split."""
    trained = _train(spark, tables_dir, "tracked_sweep", SWEEP_CONFIGS, per_column=True, with_error=True)
    fractions = read_table(spark, tables_dir, "run_configs").select("run_name", "f1", "f2")
    scored = trained.where(F.col("n_val") > 0).join(fractions, "run_name")
    w = Window.partitionBy("station_id", "f1", "f2").orderBy(F.col("val_mae").asc(), F.col("run_name").asc())
    return scored.select("run_name", "station_id", "n_val", F.col("val_mae").alias("error"), F.row_number().over(w).cast("int").alias("rank"))


def rolling_origin_backtest_job(spark: SparkSession, tables_dir: str, config_names: list[str] = COMPACT_CONFIGS) -> DataFrame:
    """Compact configurations compared fairly: every station's forecaster retrained at five successive dates.

    Returns, per configuration, station and ``fold``, the error in degrees over the tenth of the samples that follows the
    training samples, beside that of repeating the last value.
    """
    configs = load_configs(spark, tables_dir, config_names)
    by_steps = {}
    for c in configs:
        by_steps.setdefault(int(c["n_steps"]), []).append(F.lit(c["run_name"]))
    samples = [
        load_samples(spark, tables_dir, n).select(F.explode(F.array(*names)).alias("run_name"), *KEYS, "day", "features", "label")
        for n, names in by_steps.items()
    ]
    return materialize(training.rolling_origin_errors(materialize(reduce(DataFrame.unionByName, samples)), configs))


def promote_retrained_models_job(spark: SparkSession, tables_dir: str, config_name: str = "Model 1", days: int = 30) -> DataFrame:
    """Retrain every station's forecaster, and promote it only where it beats the model now serving the station.

    Challengers learn from everything before a station's latest ``days`` calendar days, with scalers fitted on that part
    alone. They and the serving model forecast the same samples of these last days; where no valid model serves the
    station, or has no complete window there, the challenger is promoted if it has an error at all. Writes every
    challenger's run and metrics, and the promoted models only, so serving picks these up and leaves other stations as they are.
    """
    job, cfg = "promote_retrained_models", load_configs(spark, tables_dir, [config_name])[0]
    n, models = int(cfg["n_steps"]), read_table(spark, tables_dir, "models")
    serving = materialize(select_serving_models(models, read_table(spark, tables_dir, "runs")))
    widest = max(n, serving.agg(F.max("n_steps")).first()[0] or n)
    lagged = features.lag_features(load_daily(spark, tables_dir), KEYS, "day", "value", widest)
    station = Window.partitionBy(*KEYS)
    dated = features.drop_incomplete(lagged.withColumn("last_day", F.max("day").over(station)), "value", n)
    dated = dated.withColumn("recent", F.col("day") > F.date_sub("last_day", days))
    both = F.bool_or("recent").over(station) & ~F.bool_and("recent").over(station)
    rows = materialize(dated.withColumn("both", both).where("both").drop("both"))

    earlier, trained_path = rows.where("NOT recent"), work_path(spark, job, "trained")
    whole = cfg | {"f1": 1.0, "f2": 1.0}  # every earlier sample trains
    training.train_per_series(materialize(scaled_samples(earlier, True, n)), [whole]).write.mode("overwrite").parquet(trained_path)
    trained = spark.read.parquet(trained_path)
    config = read_table(spark, tables_dir, "run_configs").where(F.col("run_name") == config_name)
    config = config.withColumns({"f1": F.lit(1.0), "f2": F.lit(1.0)})
    scaler_table = materialize(stored_scalers(earlier, True, n))
    _, _, challengers = training.tracking_tables(trained, job, config, "per_column", scaler_table, False)

    recent = serving_model_for(rows.where("recent"), serving).withColumnRenamed("run_id", "champion")
    lags = F.array(*features.lag_names(widest))
    answered = F.coalesce(F.col("model_valid") & F.forall(F.slice(lags, 1, F.col("n_steps")), features.is_number), F.lit(False))
    recent = recent.withColumn("answered", answered).withColumn("contested", F.bool_or("answered").over(station))
    recent = materialize(recent.where("answered OR NOT contested").withColumn("lags", lags))
    champion = recent.where("contested").select(
        F.col("champion").alias("run_id"), *KEYS, "day", F.reverse(F.slice("lags", 1, F.col("n_steps"))).alias("features"), F.col("value").alias("label"), F.lit(True).alias("serves")
    )
    ids = challengers.select("run_id", F.col("series_id").alias("station_id"))
    challenger = recent.join(ids, "station_id").select(
        "run_id", *KEYS, "day", F.reverse(F.slice("lags", 1, n)).alias("features"), F.col("value").alias("label"), F.lit(False).alias("serves")
    )
    scored = score_windows(champion.unionByName(challenger), models.unionByName(challengers), [*KEYS, "day", "serves"], passthrough=["label"])
    miss = F.abs(F.col("prediction") - F.col("label"))
    errors_by_station = scored.groupBy(*KEYS).agg(
        F.max(F.when(F.col("serves"), F.col("run_id"))).alias("champion_run_id"), F.count_if(~F.col("serves")).alias("n_recent"),
        F.avg(F.when(F.col("serves"), miss)).alias("champion_mae"), F.avg(F.when(~F.col("serves"), miss)).alias("challenger_mae"),
    )
    beaten = F.col("champion_mae").isNull() | F.isnan("champion_mae") | (F.col("champion_mae") > F.col("challenger_mae"))
    judged = materialize(errors_by_station.withColumn("promoted", features.is_number("challenger_mae") & beaten))

    results = trained.drop("val_mae").join(judged.select(*KEYS, F.col("challenger_mae").alias("val_mae"), "promoted"), "station_id")
    runs, metrics, _ = training.tracking_tables(results, job, config, "per_column", scaler_table, True)
    _, _, promoted = training.tracking_tables(results.where("promoted"), job, config, "per_column", scaler_table, False)
    runs.write.mode("overwrite").parquet(work_path(spark, job, "runs"))
    metrics.write.mode("overwrite").parquet(work_path(spark, job, "run_metrics"))
    with scoped_conf(spark, LARGE_ROW_READ):
        promoted.write.mode("overwrite").parquet(work_path(spark, job, "models"))
    return judged.join(trained.select("station_id", "n_train"), "station_id").select(
        "station_id", "champion_run_id", "n_train", "n_recent", "champion_mae", "challenger_mae", "promoted"
    )


def _fit_one_model(
    spark: SparkSession, tables_dir: str, job: str, cfg: dict, samples: DataFrame, order: list[str], groups: list[str], splits: list[str],
    samples_per_shard: int, contiguous: bool = False,
) -> tuple[DataFrame, list[dict]]:
    """Fit, score, store and log one forecaster over all ``samples`` (``split, features, label`` and their keys).

    Returns the written errors of ``splits`` per group in degrees, and the rows of all epochs. One scaler
    spans values and lags of all samples. The number of shards follows from the samples alone; with
    ``contiguous``, the position ``idx`` decides a sample's shard, else a hash of the columns ``order``.
    """
    n = int(cfg["n_steps"])
    folder = work_path(spark, job, uuid.uuid4().hex)
    started = dt.datetime.now(dt.timezone.utc)
    samples.write.parquet(f"{folder}/samples")
    samples = spark.read.parquet(f"{folder}/samples")
    values = F.concat("features", F.array("label"))
    low, high, total = samples.agg(F.min(F.array_min(values)), F.max(F.array_max(values)), F.count(F.lit(1))).first()
    if not total:
        raise ValueError("no complete samples to train on")
    shards = math.ceil(total / samples_per_shard)
    shard = F.floor(F.col("idx") * shards / total) if contiguous else F.pmod(F.xxhash64(*order), F.lit(shards))
    scaled = samples.select(
        *dict.fromkeys([*groups, *order]), "split", shard.alias("shard"),
        F.transform("features", lambda v: scale(v, F.lit(low), F.lit(high))).alias("features"), scale("label", F.lit(low), F.lit(high)).alias("label"),
    )
    params, history = training.train_global(scaled, shards, cfg, int(cfg["seed"]), f"{folder}/epochs", order)

    error = F.col("predicted") - F.col("label")
    # Samples are few bytes but costly to predict, so they are dealt to all cores.
    tasks = max(4 * spark.sparkContext.defaultParallelism, shards)
    held = scaled.where(F.col("split").isin(splits)).repartition(tasks, *order)
    training.predict_samples(held, params, int(cfg["num_layers"])).groupBy(*groups, "split").agg(
        F.count(F.lit(1)).alias("n"), F.sum(error * error).alias("sq"), (F.sum(F.abs(error)) * (high - low)).alias("abs_error")
    ).write.parquet(f"{folder}/errors")
    scored = spark.read.parquet(f"{folder}/errors")
    totals = {r.split: r for r in scored.groupBy("split").agg(F.sum("n").alias("n"), F.sum("sq").alias("sq"), F.sum("abs_error").alias("abs_error")).collect()}
    if "test" in totals:
        history[-1]["val_loss"] = totals["test"].sq / totals["test"].n

    run_id = uuid.uuid4().hex
    ended = dt.datetime.now(dt.timezone.utc)
    config = read_table(spark, tables_dir, "run_configs").where(F.col("run_name") == cfg["run_name"])
    no_series = F.lit(None).cast("string").alias("series_id")
    config.select(
        F.lit(run_id).alias("run_id"), F.lit(job).alias("experiment"), "run_name", no_series, F.lit("FINISHED").alias("status"),
        F.lit(started).alias("start_time"), F.lit(ended).alias("end_time"), training.run_params("global").alias("params"),
    ).write.mode("overwrite").parquet(work_path(spark, job, "runs"))
    model = (run_id, None, (n, int(cfg["hidden_size"]), int(cfg["num_layers"])), [("all", low, high, 0.0, 1.0)], lstm.params_to_flat(params))
    spark.createDataFrame([model], MODEL_SCHEMA).write.mode("overwrite").parquet(work_path(spark, job, "models"))

    logged = [(key, h["epoch"], h["epoch"], h[key]) for h in history for key in ("val_loss", "lr")]
    if "val" in totals:
        logged.append(("Error", None, 0, totals["val"].abs_error / totals["val"].n))
    epochs = spark.read.parquet(f"{folder}/epochs")
    earlier = Window.partitionBy("epoch").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    batches = epochs.select("epoch", "losses", F.coalesce(F.sum(F.size("losses")).over(earlier), F.lit(0)).alias("before"))
    batch_losses = batches.select("epoch", "before", F.posexplode("losses").alias("batch", "value")).select(
        F.lit("train_batch_loss").alias("key"), "epoch", (F.col("before") + F.col("batch")).alias("step"), "value"
    )
    spark.createDataFrame(logged, "key string, epoch int, step long, value double").unionByName(batch_losses).select(
        F.lit(run_id).alias("run_id"), no_series, "key", "epoch", "step", "value", F.lit(ended).alias("logged_at")
    ).write.mode("overwrite").parquet(work_path(spark, job, "run_metrics"))
    return scored, history


def _fit_general_model(spark: SparkSession, tables_dir: str, job: str, config_name: str, samples_per_shard: int) -> tuple[DataFrame, list[dict]]:
    """One forecaster for any station, from the samples of all; see :func:`_fit_one_model`."""
    cfg = load_configs(spark, tables_dir, [config_name])[0]
    n = int(cfg["n_steps"])
    samples = features.to_supervised(load_complete(spark, tables_dir, n), KEYS, "day", "value", n)
    samples = features.chrono_split(samples, KEYS, "day", cfg["f1"], cfg["f2"]).select(*KEYS, "day", "split", "features", "label")
    return _fit_one_model(spark, tables_dir, job, cfg, samples, [*KEYS, "day"], KEYS, ["test", "val"], samples_per_shard)


def long_series_samples(spark: SparkSession, tables_dir: str, n: int, f1: float, f2: float) -> DataFrame:
    """Complete samples of the hourly series in time order (``idx``), cut into train, test and val."""
    hourly = read_table(spark, tables_dir, "hourly_readings").select("reading_id", "measured_at", F.col("temp").alias("value"))
    order = ["measured_at", "reading_id"]
    complete = features.drop_incomplete(long_series.ordered_lags(hourly, order, "value", n), "value", n)
    placed = materialize(long_series.ordered_positions(complete, order))
    total = placed.count()
    split = F.when(F.col("idx") < int(f1 * total), "train").when(F.col("idx") < int(f2 * total), "test").otherwise("val")
    lags = F.array(*[F.col(c) for c in reversed(features.lag_names(n))])
    return placed.select("idx", "measured_at", split.alias("split"), lags.alias("features"), F.col("value").alias("label"))


def long_series_splits(samples: DataFrame) -> DataFrame:
    """Size and span of each split, and the error of repeating the latest value."""
    return samples.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("measured_at").alias("first_at"), F.max("measured_at").alias("last_at"),
        F.avg(F.abs(F.element_at("features", -1) - F.col("label"))).alias("last_value_mae"),
    )


def train_long_series_job(spark: SparkSession, tables_dir: str, config_name: str = "Script", samples_per_shard: int = 10_000) -> DataFrame:
    """One forecaster for one long series without a key, and its error per split in degrees.

    No task holds the series: lags and positions come from range partitions, and training takes
    contiguous shards of samples, whose weights are averaged after every epoch. Also writes the
    model, its run and its metrics. ``last_value_mae`` is the error of repeating the latest value.
    """
    cfg = load_configs(spark, tables_dir, [config_name])[0]
    samples = long_series_samples(spark, tables_dir, int(cfg["n_steps"]), cfg["f1"], cfg["f2"])
    scored, _ = _fit_one_model(
        spark, tables_dir, "train_long_series", cfg, samples, ["idx"], [], ["train", "test", "val"], samples_per_shard, contiguous=True
    )
    return long_series_splits(samples).join(scored, "split").select("split", "n_rows", "first_at", "last_at", "last_value_mae", (F.col("abs_error") / F.col("n")).alias("mae"))


def train_global_job(spark: SparkSession, tables_dir: str, config_name: str = "Compact 16", samples_per_shard: int = 10_000) -> DataFrame:
    """One forecaster over every station's samples, trained epoch by epoch across shards.

    Returns one row per epoch: learning rate, mean training batch loss, test MSE (scaled) after the epoch,
    sample counts and the number of shards. Also writes the model, its run and its metrics (per-batch
    training loss, per-epoch validation loss and learning rate, error on the last split in degrees).
    """
    _, history = _fit_general_model(spark, tables_dir, "train_global", config_name, samples_per_shard)
    return spark.createDataFrame(
        [(h["epoch"], h["lr"], h["train_loss"], h["val_loss"], h["n_train"], h["n_test"], h["shards"]) for h in history],
        "epoch int, lr double, train_loss double, val_loss double, n_train long, n_test long, shards int",
    )


def refresh_general_model_job(spark: SparkSession, tables_dir: str, config_name: str = "Compact 16", samples_per_shard: int = 10_000) -> DataFrame:
    """Retrain the forecaster for stations without a model of their own; its error per station and overall.

    The written model, run and metrics extend the stored tables, where the newest general run serves.
    """
    scored, _ = _fit_general_model(spark, tables_dir, "refresh_general_model", config_name, samples_per_shard)
    held_out = scored.where("split = 'val'")
    serving = select_serving_models(read_table(spark, tables_dir, "models"), read_table(spark, tables_dir, "runs"))
    own = serving.where("station_id IS NOT NULL").select("station_id", F.lit(True).alias("own_model")).distinct()
    overall = held_out.agg((F.sum("abs_error") / F.sum("n")).alias("run_error")).first().run_error
    return held_out.join(own, "station_id", "left").select(
        "station_id", F.col("n").alias("n_val"), F.coalesce("own_model", F.lit(False)).alias("own_model"),
        (F.col("abs_error") / F.col("n")).alias("mae"), F.lit(overall).cast("double").alias("run_error"),
    )


# long_series_splits for cuts at 0.9 and 0.95.
LONG_SERIES_SPLITS_SQL = f"""
WITH complete AS (
  SELECT *, row_number() OVER (ORDER BY measured_at, reading_id) - 1 AS idx, count(*) OVER () AS total
  FROM ({LONG_SERIES_LAGS_SQL}) l
  WHERE {" AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ["value", *features.lag_names(N_LAGS)])})
SELECT CASE WHEN idx < floor(0.9::DOUBLE * total) THEN 'train' WHEN idx < floor(0.95::DOUBLE * total) THEN 'test' ELSE 'val' END AS split,
       count(*) AS n_rows, min(measured_at) AS first_at, max(measured_at) AS last_at, avg(abs(lag_1 - value)) AS last_value_mae
FROM complete GROUP BY 1
"""
