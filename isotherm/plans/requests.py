"""Request jobs: parse forecast requests, read the scheduled job's inbox, audit the service.

``*_SQL`` constants state the same results over the raw tables, as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.operators import monitoring as mon
from isotherm.operators import requests as rq
from isotherm.sources.tables import read_table

ERROR_KINDS = ["non_numeric", "non_finite", "wrong_length"]


def load_parsed_requests(spark: SparkSession, tables_dir: str, n_steps: int | None = 7) -> DataFrame:
    return rq.parse_requests(rq.distinct_requests(read_table(spark, tables_dir, "forecast_requests")), "text_input", n_steps)


def parse_windows_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed windows per distinct request, with the first error that applies."""
    return load_parsed_requests(spark, tables_dir).select("request_id", "n_values", "values", "error")


def scale_fixed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed windows scaled with the service's fixed bounds 18.4 and 30.6."""
    return rq.scale_fixed(load_parsed_requests(spark, tables_dir)).select("request_id", "scaled")


def read_request_files_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stripped first line of every inbox file."""
    return rq.request_files_text(read_table(spark, tables_dir, "request_files"))


def request_errors_by_client_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Malformed requests per client and kind of error, with their share of the client's requests.

    One aggregate per client counts every kind at once (no join back for the total), so
    a client that sends a large share of all requests is combined map-side.
    """
    parsed = load_parsed_requests(spark, tables_dir)
    counts = parsed.groupBy("client_ip").agg(
        F.count(F.lit(1)).alias("_total"), *[F.count_if(F.col("error") == k).alias(k) for k in ERROR_KINDS]
    )
    stacked = counts.select(
        "client_ip", "_total", F.inline(F.array(*[F.struct(F.lit(k).alias("error"), F.col(k).alias("requests")) for k in ERROR_KINDS]))
    )
    return stacked.where(F.col("requests") > 0).select("client_ip", "error", "requests", (F.col("requests") / F.col("_total")).alias("share"))


def request_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each request's parse result beside the service's logged status and runtime."""
    parsed = load_parsed_requests(spark, tables_dir).select("request_id", "client_ip", "error")
    log = read_table(spark, tables_dir, "request_log").where(F.col("handler") == "/predict").dropDuplicates(["request_id"])
    logged = log.select("request_id", F.col("status").alias("logged_status"), mon.duration_s().alias("runtime_s"))
    joined = parsed.join(logged, "request_id", "left")
    expected = F.when(F.col("error") == "non_numeric", F.lit(500)).otherwise(F.lit(200))
    return joined.select(
        "request_id",
        "client_ip",
        "error",
        "logged_status",
        expected.alias("expected_status"),
        "runtime_s",
        F.when(F.col("logged_status").isNotNull(), F.col("logged_status") == expected).alias("agrees"),
    )


# ---------------------------------------------------------------- oracle SQL

_TOKENS_SQL = "list_transform(string_split(text_input, ','), lambda t: regexp_replace(t, '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g'))"
_VALID_SQL = "(regexp_full_match(t, '(?i)[+-]?([0-9]+(\\.[0-9]+)?|\\.[0-9]+)(e[+-]?[0-9]+)?') OR regexp_full_match(t, '(?i)[+-]?(nan|inf|infinity)'))"

PARSED_REQUESTS_SQL = f"""
WITH r AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM forecast_requests) WHERE rn = 1),
t AS (SELECT request_id, client_ip, station_id, {_TOKENS_SQL} AS toks FROM r),
p AS (SELECT *, len(list_filter(toks, lambda t: NOT {_VALID_SQL})) > 0 AS bad,
             list_transform(toks, lambda t: TRY_CAST(t AS DOUBLE)) AS vals FROM t)
SELECT request_id, client_ip, station_id, CAST(len(toks) AS INTEGER) AS n_values,
       CASE WHEN bad THEN NULL ELSE vals END AS "values",
       CASE WHEN bad THEN 'non_numeric'
            WHEN len(list_filter(vals, lambda v: isnan(v) OR isinf(v))) > 0 THEN 'non_finite'
            WHEN len(toks) <> 7 THEN 'wrong_length' END AS error
FROM p
"""

PARSE_WINDOWS_SQL = f'SELECT request_id, n_values, "values", error FROM ({PARSED_REQUESTS_SQL}) x'

SCALE_FIXED_SQL = f"""
SELECT request_id, list_transform("values", lambda v: (v - CAST(18.4 AS DOUBLE)) / (CAST(30.6 AS DOUBLE) - CAST(18.4 AS DOUBLE))) AS scaled
FROM ({PARSED_REQUESTS_SQL}) x WHERE "values" IS NOT NULL
"""

READ_REQUEST_FILES_SQL = """
SELECT file_path, regexp_replace(CASE WHEN strpos(body, chr(10)) > 0 THEN substr(body, 1, strpos(body, chr(10)) - 1) ELSE body END,
                                 '^[\\s\\x0B\\x{85}\\p{Z}]+|[\\s\\x0B\\x{85}\\p{Z}]+$', '', 'g') AS request_text, arrived_at
FROM request_files
"""

REQUEST_ERRORS_BY_CLIENT_SQL = f"""
SELECT client_ip, error, count(*) AS requests,
       count(*) / any_value(total) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY client_ip) AS total FROM ({PARSED_REQUESTS_SQL}) x) y
WHERE error IS NOT NULL GROUP BY client_ip, error
"""

REQUEST_AUDIT_SQL = f"""
SELECT p.request_id, p.client_ip, p.error, l.status AS logged_status,
       CASE WHEN p.error = 'non_numeric' THEN 500 ELSE 200 END AS expected_status,
       (epoch_us(l.ts) - epoch_us(l.started_at)) / 1e6 AS runtime_s,
       CASE WHEN l.status IS NULL THEN NULL ELSE l.status = CASE WHEN p.error = 'non_numeric' THEN 500 ELSE 200 END END AS agrees
FROM ({PARSED_REQUESTS_SQL}) p
LEFT JOIN (SELECT DISTINCT request_id, status, ts, started_at FROM request_log WHERE handler = '/predict') l USING (request_id)
"""
