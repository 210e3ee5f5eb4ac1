"""Series jobs over station readings: clean series, features, samples, splits, scalers, errors.

Each ``*_job(spark, tables_dir)`` reads the raw tables and returns one lazy DataFrame;
the constants ``*_SQL`` state the same results in SQL over the raw tables (as views)
and serve as independent checks.
"""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.functions.scaling import scale
from isotherm.operators import errors, features, long_series, profiling, scalers
from isotherm.session import materialize, work_path
from isotherm.sources import curation, exports
from isotherm.sources import readings as rd
from isotherm.sources.tables import read_table

N_LAGS = 7
KEYS = ["station_id"]
LAGS = features.lag_names(N_LAGS)


def load_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rd.daily_series(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "stations"))


def load_complete(spark: SparkSession, tables_dir: str, n: int = N_LAGS) -> DataFrame:
    return features.drop_incomplete(features.lag_features(load_daily(spark, tables_dir), KEYS, "day", "value", n), "value", n)


def load_samples(spark: SparkSession, tables_dir: str, n: int = N_LAGS, keep_lags: bool = False) -> DataFrame:
    return features.to_supervised(load_complete(spark, tables_dir, n), KEYS, "day", "value", n, keep_lags=keep_lags)


def load_split(spark: SparkSession, tables_dir: str, f1: float = 0.7, f2: float = 0.85, keep_lags: bool = False) -> DataFrame:
    return features.chrono_split(load_samples(spark, tables_dir, keep_lags=keep_lags), KEYS, "day", f1, f2)


# ---------------------------------------------------------------- clean series and ingestion


def daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One value per station and day from raw readings; the latest revision wins."""
    return load_daily(spark, tables_dir)


def quarantine_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw readings rejected by ingestion (bad day, unknown station), written to the quarantine table."""
    rejected = rd.quarantine_readings(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "stations"))
    path = work_path(spark, "quarantine_readings")
    rd.write_quarantine(rejected, path)
    return spark.read.parquet(path).select(*rd.QUARANTINE_COLUMNS)


def ingest_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate readings, quarantine rejects and overwrite the curated table partitioned by year/month."""
    raw = read_table(spark, tables_dir, "readings")
    stations = read_table(spark, tables_dir, "stations")
    rd.write_quarantine(rd.quarantine_readings(raw, stations), work_path(spark, "ingest_readings", "quarantine"))
    path = work_path(spark, "ingest_readings", "curated")
    rd.write_curated(rd.curated_readings(raw, stations), path)
    return spark.read.parquet(path).select(*rd.CURATED_COLUMNS)


def impossible_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stations with daily means outside their own day's bounds, and how far these stretch the range a scaler is fitted on.

    The impossible days are written to a quarantine table with their three temperatures.
    """
    days = materialize(rd.daily_temperatures(read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "stations")))
    rd.write_quarantine(days.where("impossible").drop("impossible"), work_path(spark, "impossible_readings", "quarantine"))
    return profiling.range_stretch(days)


# ---------------------------------------------------------------- features and samples


def lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Previous seven values of each station's series on every row (rows, not days)."""
    return features.lag_features(load_daily(spark, tables_dir), KEYS, "day", "value", N_LAGS)


def drop_incomplete_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag rows whose value and seven lags are all numbers."""
    return load_complete(spark, tables_dir)


def to_supervised_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples: seven past values oldest first, the day's value as label."""
    return load_samples(spark, tables_dir)


def sliding_matrix_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Matrix samples: the previous seven complete lag rows, newest first."""
    return features.sliding_matrix(load_complete(spark, tables_dir), KEYS, "day", "value", N_LAGS)


def chrono_split_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples cut in time order into train/test/val at 0.7 and 0.85."""
    return load_split(spark, tables_dir).select("station_id", "day", "idx", "split")


def assign_batches_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches of 64 samples in time order within each station and split."""
    return features.assign_batches(load_split(spark, tables_dir), 64).select("station_id", "day", "split", "batch")


def latest_window_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each station's last seven daily values, oldest first, as the next forecast's input."""
    return features.latest_window(load_daily(spark, tables_dir), KEYS, "day", "value", N_LAGS)


# ---------------------------------------------------------------- scalers


def fit_minmax_global_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One (0, 1) min-max scaler per station across value and all lags."""
    return scalers.fit_minmax_global(load_complete(spark, tables_dir), KEYS, scalers.scaler_columns("value", N_LAGS))


def fit_minmax_per_column_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A (0, 1) min-max scaler per station and column."""
    return scalers.fit_minmax_per_column(load_complete(spark, tables_dir), KEYS, scalers.scaler_columns("value", N_LAGS))


def scale_minmax_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Samples with features and label scaled by the station's per-column scaler."""
    scaled = scalers.scale_samples_per_column(load_complete(spark, tables_dir), KEYS, "day", "value", N_LAGS)
    return scaled.select("station_id", "day", "features", "label")


def inverse_scale_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled labels mapped back to degrees beside the original label."""
    scaled = scalers.scale_samples_per_column(load_complete(spark, tables_dir), KEYS, "day", "value", N_LAGS)
    restored = scalers.inverse_scale_labels(scaled)
    return restored.select("station_id", "day", F.col("label").alias("scaled"), "restored", F.col("raw_label").alias("label"))


# ---------------------------------------------------------------- stand-in forecasts and errors


def _last_value_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    split = load_split(spark, tables_dir, keep_lags=True)
    return errors.forecast_errors(split.select("station_id", "split", F.col("lag_1").alias("predicted"), F.col("label").alias("actual")), ["station_id", "split"])


def mean_abs_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE per station and split of the last-value forecast."""
    return _last_value_errors(spark, tables_dir).select("station_id", "split", "n_rows", "mae")


def mean_signed_error_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bias per station and split of the last-value forecast."""
    return _last_value_errors(spark, tables_dir).select("station_id", "split", "n_rows", "bias")


def window_mean_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error per station and split of the seven-reading mean forecast, rounded to 2 decimals."""
    split = load_split(spark, tables_dir)
    mean = F.aggregate("features", F.lit(0.0), lambda acc, v: acc + v) / F.lit(float(N_LAGS))
    errs = errors.forecast_errors(split.select("station_id", "split", mean.alias("predicted"), F.col("label").alias("actual")), ["station_id", "split"])
    return errs.select("station_id", "split", "n_rows", errors.round_half_away("mae").alias("mae"), errors.round_half_away("bias").alias("bias"))


def validation_loss_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scaled test loss of the last-value forecast: plain MSE and the mean of batch means."""
    complete = load_complete(spark, tables_dir)
    bounded = scalers.with_window_bounds(complete, KEYS, scalers.scaler_columns("value", N_LAGS), per_column=False)
    samples = bounded.select("station_id", "day", "value", "lag_1", "_min", "_max")
    split = features.assign_batches(features.chrono_split(samples, KEYS, "day", 0.7, 0.85), 64).where(F.col("split") == "test")
    err = scale("lag_1", "_min", "_max") - scale("value", "_min", "_max")
    return errors.batch_mean_loss(split.select("station_id", "batch", err.alias("err")), ["station_id"])


def actual_vs_predicted_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The actual and last-value curves per station and split, as a long table."""
    split = load_split(spark, tables_dir, keep_lags=True)
    position = (F.col("split_pos") + 1).cast("bigint").alias("position")
    curves = F.array(
        F.struct(F.lit("actual").alias("curve"), F.col("label").alias("value")),
        F.struct(F.lit("predicted").alias("curve"), F.col("lag_1").alias("value")),
    )
    return split.select("station_id", "split", position, "day", F.inline(curves))


# ---------------------------------------------------------------- profiles and pooled series


def preview_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First five readings of every station's series with its length."""
    return profiling.preview_series(load_daily(spark, tables_dir), KEYS, "day", "value", 5)


def series_profile_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Span, missing days, missing values and usable samples per station."""
    return profiling.series_profile(load_daily(spark, tables_dir), KEYS, "day", "value", N_LAGS)


def date_gaps_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs of missing calendar days inside each station's series."""
    return profiling.date_gaps(load_daily(spark, tables_dir), KEYS, "day")


def reading_revisions_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Station days delivered with conflicting temperatures and the value that counts."""
    raw = read_table(spark, tables_dir, "readings")
    stations = read_table(spark, tables_dir, "stations")
    return profiling.reading_revisions(rd.valid_readings(raw, stations), rd.daily_series(raw, stations))


def global_daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature across all stations per day."""
    return profiling.pooled_daily_series(load_daily(spark, tables_dir))


def _city_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    daily = load_daily(spark, tables_dir)
    cities = read_table(spark, tables_dir, "stations").select("station_id", "city")
    return profiling.pooled_daily_series(daily.join(cities, "station_id"), ["city"])


def city_daily_series_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean temperature of each city's stations per day."""
    return _city_daily(spark, tables_dir)


def city_lag_features_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven previous values on each city's daily mean series."""
    city = _city_daily(spark, tables_dir).select("city", "day", F.col("mean_value").alias("value"))
    return features.lag_features(city, ["city"], "day", "value", N_LAGS)


def station_coverage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each month's days with a usable reading, per station."""
    return profiling.monthly_coverage(load_daily(spark, tables_dir), read_table(spark, tables_dir, "stations"))


def long_series_lags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seven previous values on every hourly reading of one long series."""
    hourly = read_table(spark, tables_dir, "hourly_readings").select("reading_id", "measured_at", F.col("temp").alias("value"))
    return long_series.ordered_lags(hourly, ["measured_at", "reading_id"], "value", N_LAGS)


def import_csv_exports_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weather exports in CSV loaded into one daily series per place; rejects go to their own table."""
    return exports.import_exports(read_table(spark, tables_dir, "csv_exports"), work_path(spark, "import_csv_exports"))


# ---------------------------------------------------------------- oracle SQL

_LAGS_SQL = ", ".join(f"lag(value, {i}) OVER w AS lag_{i}" for i in range(1, N_LAGS + 1))
_COMPLETE_SQL = " AND ".join(f"{c} IS NOT NULL AND NOT isnan({c})" for c in ["value", *LAGS])
_FEATURES_SQL = "[" + ", ".join(reversed(LAGS)) + "]"

IMPOSSIBLE_READINGS_SQL = f"""
WITH latest AS (
  SELECT *, rank() OVER (PARTITION BY station_id, day ORDER BY ingested_at DESC, temp DESC NULLS LAST) AS place
  FROM ({rd.VALID_READINGS_SQL}) v),
days AS (
  SELECT station_id, day, any_value(temp) AS temp,
         bool_or(coalesce(NOT isnan(tempmin) AND temp < tempmin, false) OR coalesce(NOT isnan(tempmax) AND temp > tempmax, false)) AS impossible
  FROM latest WHERE place = 1 AND temp IS NOT NULL AND NOT isnan(temp) GROUP BY station_id, day),
ranges AS (
  SELECT station_id, count(*) AS n_days, count(*) FILTER (WHERE impossible) AS n_impossible, min(temp) AS data_min, max(temp) AS data_max,
         min(temp) FILTER (WHERE NOT impossible) AS clean_min, max(temp) FILTER (WHERE NOT impossible) AS clean_max
  FROM days GROUP BY station_id)
SELECT *, (data_max - data_min) / nullif(clean_max - clean_min, 0) AS stretch FROM ranges WHERE n_impossible > 0
"""

LAG_FEATURES_SQL = f"""
SELECT station_id, day, value, {_LAGS_SQL}
FROM ({rd.DAILY_SERIES_SQL}) d
WINDOW w AS (PARTITION BY station_id ORDER BY day)
"""

DROP_INCOMPLETE_SQL = f"SELECT * FROM ({LAG_FEATURES_SQL}) l WHERE {_COMPLETE_SQL}"

TO_SUPERVISED_SQL = f"SELECT station_id, day, {_FEATURES_SQL} AS features, value AS label FROM ({DROP_INCOMPLETE_SQL}) c"

_SPLIT_BASE_SQL = f"""
SELECT *, CASE WHEN idx < cut1 THEN 'train' WHEN idx < cut2 THEN 'test' ELSE 'val' END AS split,
       idx - CASE WHEN idx < cut1 THEN 0 WHEN idx < cut2 THEN cut1 ELSE cut2 END AS split_pos
FROM (
  SELECT *, CAST(floor(CAST(0.7 AS DOUBLE) * n) AS BIGINT) AS cut1, CAST(floor(CAST(0.85 AS DOUBLE) * n) AS BIGINT) AS cut2
  FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day) - 1 AS idx,
               count(*) OVER (PARTITION BY station_id) AS n
        FROM ({DROP_INCOMPLETE_SQL}) c) x
) y
"""

CHRONO_SPLIT_SQL = f"SELECT station_id, day, idx, split FROM ({_SPLIT_BASE_SQL}) s"

ASSIGN_BATCHES_SQL = f"SELECT station_id, day, split, CAST(split_pos // 64 AS BIGINT) AS batch FROM ({_SPLIT_BASE_SQL}) s"

SLIDING_MATRIX_SQL = f"""
SELECT station_id, day, [{", ".join(f"lag(r, {i}) OVER w" for i in range(1, N_LAGS + 1))}] AS matrix, r AS label
FROM (SELECT station_id, day, [value, {", ".join(LAGS)}] AS r FROM ({DROP_INCOMPLETE_SQL}) c) x
WINDOW w AS (PARTITION BY station_id ORDER BY day)
QUALIFY row_number() OVER w > {N_LAGS}
"""

FIT_MINMAX_GLOBAL_SQL = f"""
SELECT station_id, min(least(value, {", ".join(LAGS)})) AS data_min, max(greatest(value, {", ".join(LAGS)})) AS data_max,
       CAST(0 AS DOUBLE) AS lo, CAST(1 AS DOUBLE) AS hi
FROM ({DROP_INCOMPLETE_SQL}) c GROUP BY station_id
"""

FIT_MINMAX_PER_COLUMN_SQL = " UNION ALL ".join(
    f"SELECT station_id, '{c}' AS \"column\", min({c}) AS data_min, max({c}) AS data_max, CAST(0 AS DOUBLE) AS lo, CAST(1 AS DOUBLE) AS hi "
    f"FROM ({DROP_INCOMPLETE_SQL}) c GROUP BY station_id"
    for c in ["value", *LAGS]
)


def _scale_sql(c: str) -> str:
    return f"CASE WHEN max({c}) OVER s = min({c}) OVER s THEN 0.0 ELSE ({c} - min({c}) OVER s) / (max({c}) OVER s - min({c}) OVER s) END"


SCALE_MINMAX_SQL = f"""
SELECT station_id, day, [{", ".join(_scale_sql(c) for c in reversed(LAGS))}] AS features, {_scale_sql("value")} AS label
FROM ({DROP_INCOMPLETE_SQL}) c WINDOW s AS (PARTITION BY station_id)
"""

INVERSE_SCALE_SQL = f"""
SELECT station_id, day, scaled,
       CASE WHEN mx = mn THEN mn ELSE mn + scaled * (mx - mn) END AS restored, label
FROM (SELECT station_id, day, {_scale_sql("value")} AS scaled, max(value) OVER s AS mx, min(value) OVER s AS mn, value AS label
      FROM ({DROP_INCOMPLETE_SQL}) c WINDOW s AS (PARTITION BY station_id)) x
"""

MEAN_ABS_ERROR_SQL = f"SELECT station_id, split, count(*) AS n_rows, avg(abs(lag_1 - value)) AS mae FROM ({_SPLIT_BASE_SQL}) s GROUP BY ALL"

MEAN_SIGNED_ERROR_SQL = f"SELECT station_id, split, count(*) AS n_rows, avg(lag_1 - value) AS bias FROM ({_SPLIT_BASE_SQL}) s GROUP BY ALL"

_MEAN_SQL = "(" + " + ".join(reversed(LAGS)) + f") / {float(N_LAGS)}"

WINDOW_MEAN_BACKTEST_SQL = f"""
SELECT station_id, split, count(*) AS n_rows, round(avg(abs({_MEAN_SQL} - value)), 2) AS mae,
       round(avg({_MEAN_SQL} - value), 2) AS bias
FROM ({_SPLIT_BASE_SQL}) s GROUP BY ALL
"""

VALIDATION_LOSS_SQL = f"""
WITH t AS (
  SELECT station_id, split_pos // 64 AS batch,
         CASE WHEN mx = mn THEN 0.0 ELSE (lag_1 - mn) / (mx - mn) END - CASE WHEN mx = mn THEN 0.0 ELSE (value - mn) / (mx - mn) END AS err
  FROM (SELECT *, min(least(value, {", ".join(LAGS)})) OVER (PARTITION BY station_id) AS mn,
               max(greatest(value, {", ".join(LAGS)})) OVER (PARTITION BY station_id) AS mx FROM ({_SPLIT_BASE_SQL}) s) x
  WHERE split = 'test'
), b AS (SELECT station_id, batch, count(*) AS n, sum(err * err) AS sq FROM t GROUP BY ALL)
SELECT station_id, sum(n) AS n_rows, count(*) AS n_batches, sum(sq) / sum(n) AS mse, avg(sq / n) AS mean_batch_mse
FROM b GROUP BY station_id
"""

ACTUAL_VS_PREDICTED_SQL = f"""
SELECT station_id, split, split_pos + 1 AS position, day, 'actual' AS curve, value FROM ({_SPLIT_BASE_SQL}) s
UNION ALL
SELECT station_id, split, split_pos + 1 AS position, day, 'predicted' AS curve, lag_1 AS value FROM ({_SPLIT_BASE_SQL}) s
"""

PREVIEW_SERIES_SQL = f"""
SELECT station_id, row_num, day, value, n_rows FROM (
  SELECT station_id, day, value, row_number() OVER (PARTITION BY station_id ORDER BY day) AS row_num,
         count(*) OVER (PARTITION BY station_id) AS n_rows FROM ({rd.DAILY_SERIES_SQL}) d
) WHERE row_num <= 5
"""

SERIES_PROFILE_SQL = f"""
SELECT d.station_id, count(*) AS n_days, min(day) AS first_day, max(day) AS last_day,
       CAST(date_diff('day', min(day), max(day)) + 1 - count(*) AS BIGINT) AS missing_days,
       count(*) FILTER (WHERE value IS NULL OR isnan(value)) AS missing_values,
       coalesce(any_value(c.n_samples), 0) AS n_samples
FROM ({rd.DAILY_SERIES_SQL}) d
LEFT JOIN (SELECT station_id, count(*) AS n_samples FROM ({DROP_INCOMPLETE_SQL}) x GROUP BY station_id) c USING (station_id)
GROUP BY d.station_id
"""

DATE_GAPS_SQL = f"""
SELECT station_id, day + 1 AS gap_start, nxt - 1 AS gap_end, CAST(date_diff('day', day, nxt) - 1 AS INTEGER) AS gap_days
FROM (SELECT station_id, day, lead(day) OVER (PARTITION BY station_id ORDER BY day) AS nxt FROM ({rd.DAILY_SERIES_SQL}) d) x
WHERE date_diff('day', day, nxt) > 1
"""

READING_REVISIONS_SQL = f"""
SELECT v.station_id, v.day, count(*) AS n_rows,
       count(DISTINCT v.temp) + max(CASE WHEN v.temp IS NULL THEN 1 ELSE 0 END) AS n_values,
       min(v.temp) FILTER (WHERE NOT isnan(v.temp)) AS min_temp, max(v.temp) FILTER (WHERE NOT isnan(v.temp)) AS max_temp,
       any_value(d.value) AS final_temp, any_value(d.ingested_at) AS last_ingested_at
FROM ({rd.VALID_READINGS_SQL}) v JOIN ({rd.DAILY_SERIES_SQL}) d USING (station_id, day)
GROUP BY v.station_id, v.day
HAVING count(DISTINCT v.temp) + max(CASE WHEN v.temp IS NULL THEN 1 ELSE 0 END) >= 2
"""

GLOBAL_DAILY_SERIES_SQL = f"""
SELECT day, count(*) AS n_stations, avg(value) AS mean_value FROM ({rd.DAILY_SERIES_SQL}) d
WHERE value IS NOT NULL AND NOT isnan(value) GROUP BY day
"""

CITY_DAILY_SERIES_SQL = f"""
SELECT s.city, d.day, count(*) AS n_stations, avg(d.value) AS mean_value
FROM ({rd.DAILY_SERIES_SQL}) d JOIN stations s USING (station_id)
WHERE d.value IS NOT NULL AND NOT isnan(d.value) GROUP BY s.city, d.day
"""

CITY_LAG_FEATURES_SQL = f"""
SELECT city, day, mean_value AS value, {_LAGS_SQL.replace("lag(value", "lag(mean_value")}
FROM ({CITY_DAILY_SERIES_SQL}) c WINDOW w AS (PARTITION BY city ORDER BY day)
"""

LONG_SERIES_LAGS_SQL = f"""
SELECT reading_id, measured_at, value, {_LAGS_SQL}
FROM (SELECT reading_id, measured_at, temp AS value FROM hourly_readings) h
WINDOW w AS (ORDER BY measured_at, reading_id)
"""

STATION_COVERAGE_SQL = f"""
WITH d AS (SELECT station_id, day, value FROM ({rd.DAILY_SERIES_SQL}) x),
m AS (SELECT CAST(unnest(generate_series(date_trunc('month', min(day)), date_trunc('month', max(day)), INTERVAL 1 MONTH)) AS DATE) AS month FROM d),
c AS (SELECT s.station_id, m.month, count(d.day) AS usable_days, CAST(day(last_day(m.month)) AS INTEGER) AS calendar_days
      FROM stations s CROSS JOIN m
      LEFT JOIN d ON d.station_id = s.station_id AND date_trunc('month', d.day) = m.month AND d.value IS NOT NULL AND NOT isnan(d.value)
      GROUP BY s.station_id, m.month)
SELECT *, usable_days / calendar_days AS share FROM c
"""

LATEST_WINDOW_SQL = f"""
SELECT station_id, max(day) AS last_day, list(value ORDER BY day) AS window,
       count(*) = {N_LAGS} AND count(*) FILTER (WHERE value IS NULL OR isnan(value)) = 0 AS complete
FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY day DESC) AS r FROM ({rd.DAILY_SERIES_SQL}) d) x
WHERE r <= {N_LAGS} GROUP BY station_id
"""


def upsert_daily_readings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated table built from readings landed before 2023-07-01 UTC, then merged three months of arrivals at a time."""
    start = dt.datetime(2023, 7, 1, tzinfo=dt.timezone.utc)
    # The target persists across runs; one per input folder, so runs over other tables never mix.
    target = work_path(spark, "upsert_daily_readings", hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16])
    return curation.upsert_daily_readings(
        spark, read_table(spark, tables_dir, "readings"), read_table(spark, tables_dir, "stations"), target, start, batch_months=3
    )
