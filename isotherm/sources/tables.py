"""Declared schemas of the service's raw tables and a reader that applies them.

Reading with a declared schema (never inference) keeps jobs stable when a file carries
an extra column or a type drifts, and lets Catalyst prune columns at the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

READINGS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("datetime", T.StringType()),
        T.StructField("temp", T.DoubleType()),
        T.StructField("tempmax", T.DoubleType()),
        T.StructField("tempmin", T.DoubleType()),
        T.StructField("humidity", T.DoubleType()),
        T.StructField("precip", T.DoubleType()),
        T.StructField("conditions", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

STATIONS = T.StructType(
    [
        T.StructField("station_id", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("station_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("elevation_m", T.DoubleType()),
        T.StructField("opened_on", T.DateType()),
        T.StructField("tz", T.StringType()),
    ]
)

FORECAST_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("station_id", T.StringType()),
        T.StructField("text_input", T.StringType()),
    ]
)

REQUEST_FILES = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

REQUEST_LOG = T.StructType(
    [
        T.StructField("request_id", T.StringType()),
        T.StructField("instance", T.StringType()),
        T.StructField("client_ip", T.StringType()),
        T.StructField("handler", T.StringType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("n_values", T.IntegerType()),
        T.StructField("cpu_percent", T.DoubleType()),
        T.StructField("memory_percent", T.DoubleType()),
        T.StructField("bytes_sent", T.LongType()),
        T.StructField("bytes_recv", T.LongType()),
    ]
)

RUN_CONFIGS = T.StructType(
    [
        T.StructField("run_name", T.StringType()),
        T.StructField("n_steps", T.IntegerType()),
        T.StructField("hidden_size", T.IntegerType()),
        T.StructField("num_layers", T.IntegerType()),
        T.StructField("lr", T.DoubleType()),
        T.StructField("epochs", T.IntegerType()),
        T.StructField("step_size", T.IntegerType()),
        T.StructField("gamma", T.DoubleType()),
        T.StructField("batch_size", T.IntegerType()),
        T.StructField("f1", T.DoubleType()),
        T.StructField("f2", T.DoubleType()),
        T.StructField("seed", T.LongType()),
    ]
)

RUNS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("experiment", T.StringType()),
        T.StructField("run_name", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("start_time", T.TimestampType()),
        T.StructField("end_time", T.TimestampType()),
        T.StructField("params", T.MapType(T.StringType(), T.StringType())),
    ]
)

RUN_METRICS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("key", T.StringType()),
        T.StructField("epoch", T.IntegerType()),
        T.StructField("step", T.LongType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("logged_at", T.TimestampType()),
    ]
)

MODEL_CONFIG = T.StructType(
    [
        T.StructField("n_steps", T.IntegerType()),
        T.StructField("hidden_size", T.IntegerType()),
        T.StructField("num_layers", T.IntegerType()),
    ]
)

SCALER_ENTRY = T.StructType(
    [
        T.StructField("column", T.StringType()),
        T.StructField("data_min", T.DoubleType()),
        T.StructField("data_max", T.DoubleType()),
        T.StructField("lo", T.DoubleType()),
        T.StructField("hi", T.DoubleType()),
    ]
)

MODELS = T.StructType(
    [
        T.StructField("run_id", T.StringType()),
        T.StructField("series_id", T.StringType()),
        T.StructField("config", MODEL_CONFIG),
        T.StructField("scaler", T.ArrayType(SCALER_ENTRY)),
        T.StructField("weights", T.MapType(T.StringType(), T.ArrayType(T.FloatType()))),
    ]
)

CSV_EXPORTS = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("kind", T.StringType()),
        T.StructField("body", T.StringType()),
        T.StructField("arrived_at", T.TimestampType()),
    ]
)

SCHEMAS = {
    "csv_exports": CSV_EXPORTS,
    "hourly_readings": T.StructType([T.StructField("reading_id", T.LongType()), T.StructField("measured_at", T.TimestampType()), T.StructField("temp", T.DoubleType())]),
    "readings": READINGS,
    "stations": STATIONS,
    "forecast_requests": FORECAST_REQUESTS,
    "request_files": REQUEST_FILES,
    "request_log": REQUEST_LOG,
    "run_configs": RUN_CONFIGS,
    "runs": RUNS,
    "run_metrics": RUN_METRICS,
    "models": MODELS,
}


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder holding one ``<name>.parquet`` per table."""
    return os.path.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one of the service's tables from ``tables_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(tables_dir, name))


def read_csv(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a CSV export with a header line.

    With ``schema`` the columns are declared (the right choice for production loads);
    without it types are inferred from the data, which costs an extra pass.
    """
    reader = spark.read.option("header", "true")
    if schema is None:
        return reader.option("inferSchema", "true").csv(path)
    return reader.schema(schema).csv(path)
