"""Request-log jobs: usage counter, per-request measures, gauges, latency and traffic reports.

``*_SQL`` constants state the same results over the raw tables, as independent checks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from isotherm.operators import monitoring as mon
from isotherm.sources.tables import read_table


def load_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "request_log")


def usage_counts_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Successful forecast requests per replica and client."""
    return mon.usage_counts(load_log(spark, tables_dir))


def request_measures_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runtime, per-value times, bytes and byte rate per counted request."""
    return mon.request_measures(load_log(spark, tables_dir).dropDuplicates(["request_id"]))


def latest_gauges_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The seven gauges of each client's latest request, per replica."""
    return mon.latest_gauges(mon.request_measures(load_log(spark, tables_dir)))


def http_request_stats_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Request counts and cumulative latency buckets per route and status."""
    return mon.http_request_stats(load_log(spark, tables_dir))


def hourly_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly forecast traffic per replica and client."""
    return mon.hourly_usage(load_log(spark, tables_dir))


def replicas_needed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forecast requests in flight at once, per hour, against three replicas that handle one at a time."""
    return mon.replicas_needed(load_log(spark, tables_dir))


def approx_latency_quantiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 of request duration per route."""
    return mon.approx_latency_quantiles(load_log(spark, tables_dir))


def approx_distinct_clients_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct requests and approximate distinct clients per replica and day."""
    return mon.approx_distinct_clients(load_log(spark, tables_dir))


# ---------------------------------------------------------------- oracle SQL

_DISTINCT_LOG_SQL = "SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY request_id) AS rn FROM request_log) WHERE rn = 1"
_DUR_SQL = "((epoch_us(ts) - epoch_us(started_at)) / 1e6)"

REPLICAS_NEEDED_SQL = f"""
WITH requests AS (SELECT request_id, started_at, ts FROM ({_DISTINCT_LOG_SQL}) WHERE handler = '/predict' AND ts > started_at),
loads AS (
  SELECT r.request_id, any_value(r.started_at) AS started_at, count(*) AS load
  FROM requests r JOIN requests o ON o.started_at <= r.started_at AND o.ts > r.started_at GROUP BY r.request_id)
SELECT date_trunc('hour', started_at) AS hour, count(*) AS requests, max(load) AS peak, count(*) FILTER (WHERE load > 3) AS over_capacity
FROM loads GROUP BY hour
"""

USAGE_COUNTS_SQL = """
SELECT instance, client_ip, count(DISTINCT request_id) AS requests FROM request_log
WHERE handler = '/predict' AND status = 200 GROUP BY instance, client_ip
"""

REQUEST_MEASURES_SQL = f"""
SELECT request_id, instance, client_ip, ts, d / 1e6 AS runtime_s, d / 1e6 / n_values AS runtime_per_value_s,
       d / n_values AS processing_us_per_value, bytes_sent + bytes_recv AS bytes_total,
       CASE WHEN d / 1e6 > 0 THEN (bytes_sent + bytes_recv) / (d / 1e6) END AS bytes_per_s, cpu_percent, memory_percent
FROM (SELECT *, epoch_us(ts) - epoch_us(started_at) AS d FROM ({_DISTINCT_LOG_SQL}) x
      WHERE handler = '/predict' AND status = 200 AND n_values > 0) y
"""

LATEST_GAUGES_SQL = f"""
SELECT instance, client_ip, ts AS last_ts, request_id AS last_request_id, runtime_s, runtime_per_value_s,
       processing_us_per_value, bytes_total, bytes_per_s, cpu_percent, memory_percent
FROM (SELECT *, row_number() OVER (PARTITION BY instance, client_ip ORDER BY ts DESC, request_id DESC) AS r
      FROM ({REQUEST_MEASURES_SQL}) m) x WHERE r = 1
"""

HTTP_REQUEST_STATS_SQL = f"""
SELECT handler, status, count(*) AS requests, sum({_DUR_SQL}) AS duration_sum_s,
       count(*) FILTER (WHERE {_DUR_SQL} <= 0.1) AS le_0_1, count(*) FILTER (WHERE {_DUR_SQL} <= 0.5) AS le_0_5,
       count(*) FILTER (WHERE {_DUR_SQL} <= 1) AS le_1, count(*) FILTER (WHERE {_DUR_SQL} <= 2.5) AS le_2_5,
       count(*) FILTER (WHERE {_DUR_SQL} <= 5) AS le_5, count(*) FILTER (WHERE {_DUR_SQL} <= 10) AS le_10
FROM ({_DISTINCT_LOG_SQL}) x GROUP BY handler, status
"""

HOURLY_USAGE_SQL = f"""
SELECT instance, client_ip, make_timestamptz(epoch_us(ts) // 3600000000 * 3600000000) AS hour,
       count(*) AS requests, count(*) FILTER (WHERE status <> 200) AS failed, avg({_DUR_SQL}) AS mean_runtime_s
FROM ({_DISTINCT_LOG_SQL}) x WHERE handler = '/predict' GROUP BY ALL
"""

METRIC_SNAPSHOTS_SQL = f"""
WITH m AS ({REQUEST_MEASURES_SQL}),
w AS (SELECT instance, make_timestamptz(epoch_us(ts) // 10000000 * 10000000) AS window_start,
             make_timestamptz(epoch_us(ts) // 10000000 * 10000000 + 10000000) AS window_end,
             count(*) AS requests, arg_max(cpu_percent, (ts, request_id)) AS cpu_percent,
             arg_max(memory_percent, (ts, request_id)) AS memory_percent, arg_max(runtime_s, (ts, request_id)) AS runtime_s
      FROM m GROUP BY instance, epoch_us(ts) // 10000000)
SELECT instance, window_start, window_end, requests,
       CAST(sum(requests) OVER (PARTITION BY instance ORDER BY window_start) AS BIGINT) AS requests_total,
       cpu_percent, memory_percent, runtime_s
FROM w
"""
