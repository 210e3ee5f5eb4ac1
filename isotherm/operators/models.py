"""Stored forecasters: validation, choosing the serving model, and scoring windows.

Models are rows (``run_id, series_id, config, scaler, weights``). Scoring never joins
weights onto sample rows: windows and models meet in a cogroup keyed by ``run_id``, so
each model's tensors are read once per task. A model that must answer a large share of
all windows (the general model serves every request without a station) is split over
several tasks: each model gets ``ceil(windows / rows_per_task)`` buckets, its windows are
spread over them by hash, and only the model row is copied to each bucket.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from isotherm.functions import lstm
from isotherm.functions.blas import limit_blas_threads
from isotherm.session import materialize, ship_package


def required_tensors(config: Column | str = "config") -> Column:
    """``array<struct<name, size>>`` of the tensors a model's configuration needs, in order."""
    cfg = F.col(config) if isinstance(config, str) else config
    h = cfg["hidden_size"].cast("long")
    layers = F.when(cfg["num_layers"] >= 1, F.sequence(F.lit(0), cfg["num_layers"] - 1)).otherwise(F.array().cast("array<int>"))

    def entry(name: Column, size: Column) -> Column:
        return F.struct(name.alias("name"), size.alias("size"))

    def layer(k: Column) -> Column:
        suffix = k.cast("string")
        return F.array(
            entry(F.concat(F.lit("lstm.weight_ih_l"), suffix), F.when(k == 0, 4 * h).otherwise(4 * h * h)),
            entry(F.concat(F.lit("lstm.weight_hh_l"), suffix), 4 * h * h),
            entry(F.concat(F.lit("lstm.bias_ih_l"), suffix), 4 * h),
            entry(F.concat(F.lit("lstm.bias_hh_l"), suffix), 4 * h),
        )

    tail = F.array(entry(F.lit("fc.weight"), h), entry(F.lit("fc.bias"), F.lit(1).cast("long")))
    return F.concat(F.flatten(F.transform(layers, layer)), tail)


def _present_size(tensor: Column) -> Column:
    return F.size(F.try_element_at(F.col("weights"), tensor["name"]))


def first_bad_tensor() -> Column:
    """Name of a model's first missing or mis-sized tensor; null if it has all."""

    def bad(tensor: Column) -> Column:
        return F.try_element_at(F.col("weights"), tensor["name"]).isNull() | (_present_size(tensor) != tensor["size"])

    return F.get(F.filter(required_tensors("config"), bad), 0)["name"]


def validate_models(models: DataFrame) -> DataFrame:
    """Per model: ``valid``, the first missing or mis-sized tensor, and the size of those present."""
    none = F.lit(0).cast("long")
    n_params = F.aggregate(required_tensors("config"), none, lambda acc, r: acc + F.coalesce(_present_size(r).cast("long"), none))
    staged = models.select("run_id", "series_id", first_bad_tensor().alias("bad_tensor"), n_params.alias("n_params"))
    return staged.select("run_id", "series_id", F.col("bad_tensor").isNull().alias("valid"), "bad_tensor", "n_params")


def select_serving_models(models: DataFrame, runs: DataFrame) -> DataFrame:
    """Per station (and one general row, ``station_id`` null): the latest finished run's model.

    Latest is the greatest ``end_time``, ties by the greatest ``run_id``. Validity is
    reported, not used for the choice. It is read off the model's own row, so tensors are scanned once.
    """
    finished = runs.where((F.col("status") == "FINISHED") & F.col("end_time").isNotNull()).select("run_id", "end_time")
    checked = models.select(
        F.col("series_id").alias("station_id"),
        "run_id",
        F.col("config.n_steps").alias("n_steps"),
        F.col("config.hidden_size").alias("hidden_size"),
        F.col("config.num_layers").alias("num_layers"),
        first_bad_tensor().isNull().alias("valid"),
    )
    cands = checked.join(finished, "run_id")
    best = cands.groupBy("station_id").agg(F.max(F.struct("end_time", "run_id", "n_steps", "hidden_size", "num_layers", "valid")).alias("_m"))
    return best.select("station_id", *[F.col(f"_m.{c}").alias(c) for c in ["run_id", "end_time", "n_steps", "hidden_size", "num_layers", "valid"]])


def serving_model_for(keys: DataFrame, serving: DataFrame, station: str = "station_id") -> DataFrame:
    """Attach ``run_id, n_steps, valid`` of the serving model: the station's own row, else the general row.

    ``serving`` holds one row per station plus at most one general row, so both lookups
    are equi-joins on the station key (the general row joins on a constant).
    """
    own = serving.where(F.col("station_id").isNotNull()).select(
        F.col("station_id").alias("_sid"), F.col("run_id").alias("_own_run"), F.col("n_steps").alias("_own_n"), F.col("valid").alias("_own_valid")
    )
    general = serving.where(F.col("station_id").isNull()).select(
        F.lit(1).alias("_g"), F.col("run_id").alias("_gen_run"), F.col("n_steps").alias("_gen_n"), F.col("valid").alias("_gen_valid")
    )
    # At most one general row exists (one group of the null station), so broadcasting it is bounded.
    staged = keys.join(own, keys[station] == own["_sid"], "left").withColumn("_g", F.lit(1)).join(F.broadcast(general), "_g", "left")
    use_own = F.col("_own_run").isNotNull()
    return staged.select(
        *[c for c in keys.columns],
        F.when(use_own, F.col("_own_run")).otherwise(F.col("_gen_run")).alias("run_id"),
        F.when(use_own, F.col("_own_n")).otherwise(F.col("_gen_n")).alias("n_steps"),
        F.when(use_own, F.col("_own_valid")).otherwise(F.col("_gen_valid")).alias("model_valid"),
    )


def flat_models(models: DataFrame) -> DataFrame:
    """Models with config, scaler and weights as plain columns and arrays (Arrow-friendly)."""
    return models.select(
        "run_id",
        F.col("config.n_steps").alias("m_n_steps"),
        F.col("config.hidden_size").alias("m_hidden"),
        F.col("config.num_layers").alias("m_layers"),
        F.transform("scaler", lambda e: e["column"]).alias("s_col"),
        F.transform("scaler", lambda e: e["data_min"]).alias("s_min"),
        F.transform("scaler", lambda e: e["data_max"]).alias("s_max"),
        F.transform("scaler", lambda e: e["lo"]).alias("s_lo"),
        F.transform("scaler", lambda e: e["hi"]).alias("s_hi"),
        F.map_keys("weights").alias("w_names"),
        F.map_values("weights").alias("w_values"),
    )


class _Scaler:
    def __init__(self, row):
        self.entries = {
            str(c): (float(mn), float(mx), float(lo), float(hi))
            for c, mn, mx, lo, hi in zip(row["s_col"], row["s_min"], row["s_max"], row["s_lo"], row["s_hi"])
        }

    def bounds(self, column: str):
        if column in self.entries:
            return self.entries[column]
        if len(self.entries) == 1 and "all" in self.entries:
            return self.entries["all"]
        return None

    def feature_bounds(self, n: int):
        cols = [self.bounds(f"lag_{n + 1 - j}") for j in range(1, n + 1)]
        if any(b is None for b in cols):
            return None
        return np.array(cols, dtype=np.float64)


def _scale(x: np.ndarray, b: np.ndarray) -> np.ndarray:
    mn, mx, lo, hi = b[..., 0], b[..., 1], b[..., 2], b[..., 3]
    rng = mx - mn
    with np.errstate(divide="ignore", invalid="ignore"):
        out = lo + (x - mn) / np.where(rng == 0, 1.0, rng) * (hi - lo)
    return np.where(rng == 0, lo, out)


def _unscale(y: np.ndarray, b) -> np.ndarray:
    mn, mx, lo, hi = b
    if mx == mn:
        return np.full_like(y, mn)
    return mn + (y - lo) / (hi - lo) * (mx - mn)


def _predict_group(wdf: pd.DataFrame, mdf: pd.DataFrame, id_cols: Sequence[str], horizon: int) -> pd.DataFrame:
    limit_blas_threads()
    cols = [*id_cols, "run_id", "step", "scaled_output", "prediction"]
    if wdf.empty or mdf.empty:
        return pd.DataFrame({c: [] for c in cols})
    m = mdf.iloc[0]
    n, hidden, layers = int(m["m_n_steps"]), int(m["m_hidden"]), int(m["m_layers"])
    scaler = _Scaler(m)
    fb = scaler.feature_bounds(n)
    vb = scaler.bounds("value")
    weights = dict(zip(list(m["w_names"]), list(m["w_values"])))
    frames = []
    x = np.stack([np.asarray(f, dtype=np.float64) for f in wdf["features"]]) if len(wdf) else np.zeros((0, n))
    if fb is None or vb is None or x.shape[1] != n:
        scaled_out = np.full((len(wdf), horizon), np.nan)
        preds = np.full((len(wdf), horizon), np.nan)
        ok = False
    else:
        params = lstm.params_from_flat(weights, hidden, layers)
        scaled_out = np.empty((len(wdf), horizon))
        preds = np.empty((len(wdf), horizon))
        window = x.copy()
        for s in range(horizon):
            y = lstm.predict_batched(params, _scale(window, fb[None, :, :]), layers)
            p = _unscale(y, vb)
            scaled_out[:, s] = y
            preds[:, s] = p
            window = np.concatenate([window[:, 1:], p[:, None]], axis=1)
        ok = True
    for s in range(horizon):
        part = wdf[list(id_cols)].copy()
        part["run_id"] = m["run_id"]
        part["step"] = s + 1
        part["scaled_output"] = scaled_out[:, s] if ok else None
        part["prediction"] = preds[:, s] if ok else None
        frames.append(part)
    return pd.concat(frames, ignore_index=True)[cols]


def score_windows(
    windows: DataFrame,
    models: DataFrame,
    id_cols: Sequence[str],
    features: str = "features",
    horizon: int = 1,
    rows_per_task: int = 200_000,
    passthrough: Sequence[str] = (),
    reuse_input: bool = True,
) -> DataFrame:
    """One-step (or ``horizon``-step recursive) forecasts of every window with its model.

    ``windows`` holds ``run_id``, the ``id_cols`` and ``features`` (oldest first, in
    degrees). Each window is scaled with the model's stored scaler (feature j uses
    ``lag_(n+1-j)``, or ``all``), run through the LSTM in double precision, and unscaled
    with the ``value`` entry. For ``horizon`` > 1 each prediction is appended to the
    window (dropping the oldest value) and the next step is predicted from it.
    Returns ``id_cols, passthrough, run_id, step, scaled_output, prediction``; the
    ``passthrough`` columns ride along unchanged, so callers need no join back. With
    ``reuse_input`` the windows are checkpointed first, because they are read twice
    (counted per model, then scored); pass False when they are already cheap to read.
    """
    ship_package(windows.sparkSession)
    keys = list(id_cols)
    carried = [c for c in passthrough if c not in keys]
    id_cols = keys + carried
    # Fresh column identities: windows and models often derive from the same models table.
    staged = windows.select(F.col("run_id").alias("run_id"), *[F.col(c).alias(c) for c in id_cols], F.col(features).alias("features"))
    if reuse_input:
        staged = materialize(staged)
    counts = staged.groupBy("run_id").agg(F.count(F.lit(1)).alias("_n"))
    buckets = counts.select("run_id", F.greatest(F.lit(1), F.ceil(F.col("_n") / F.lit(rows_per_task))).cast("int").alias("_buckets"))
    # Only models with several buckets are looked up, at most one per rows_per_task windows, so windows are never dealt by model alone.
    several = F.broadcast(buckets.where("_buckets > 1"))
    bucket = F.pmod(F.xxhash64(*keys), F.coalesce("_buckets", F.lit(1))).cast("int")
    spread = staged.where("run_id IS NOT NULL").join(several, "run_id", "left").withColumn("_bucket", bucket).drop("_buckets")
    model_rows = flat_models(models).select(*[F.col(c).alias(c) for c in flat_models(models).columns]).join(buckets, "run_id").withColumn("_bucket", F.explode(F.sequence(F.lit(0), F.col("_buckets") - 1))).drop("_buckets")

    id_fields = [f for f in spread.schema.fields if f.name in id_cols]
    out_schema = T.StructType(
        [*id_fields, T.StructField("run_id", T.StringType()), T.StructField("step", T.IntegerType()),
         T.StructField("scaled_output", T.DoubleType()), T.StructField("prediction", T.DoubleType())]
    )

    def run(wdf: pd.DataFrame, mdf: pd.DataFrame) -> pd.DataFrame:
        return _predict_group(wdf, mdf, id_cols, horizon)

    return (
        spread.groupBy("run_id", "_bucket")
        .cogroup(model_rows.groupBy("run_id", "_bucket"))
        .applyInPandas(run, out_schema)
    )
