"""Service metrics from the request log: usage counters, gauges, latency buckets, traffic.

Each operator works on a batch DataFrame and, where noted, unchanged on a streaming one.
Repeated log rows are exact copies of one request, so every count is of distinct
``request_id``. Aggregates combine map-side before the shuffle, which keeps a client that
sends a large share of the traffic from concentrating rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from isotherm.functions.timeutil import utc_day, utc_floor
from isotherm.session import materialize

# Upper bounds (seconds) of the cumulative latency buckets, with their column names.
LATENCY_BUCKETS = [(0.1, "le_0_1"), (0.5, "le_0_5"), (1.0, "le_1"), (2.5, "le_2_5"), (5.0, "le_5"), (10.0, "le_10")]

GAUGES = ["runtime_s", "runtime_per_value_s", "processing_us_per_value", "bytes_total", "bytes_per_s", "cpu_percent", "memory_percent"]


def duration_us(end: str = "ts", start: str = "started_at") -> Column:
    return F.unix_micros(F.col(end)) - F.unix_micros(F.col(start))


def duration_s(end: str = "ts", start: str = "started_at") -> Column:
    return duration_us(end, start) / F.lit(1e6)


def counted_requests(log: DataFrame) -> DataFrame:
    """Rows the usage counter counts: ``/predict`` requests that parsed (status 200)."""
    return log.where((F.col("handler") == "/predict") & (F.col("status") == 200))


def usage_counts(log: DataFrame) -> DataFrame:
    """Distinct counted requests per (instance, client_ip)."""
    return counted_requests(log).groupBy("instance", "client_ip").agg(F.count_distinct("request_id").alias("requests"))


def replicas_needed(log: DataFrame, replicas: int = 3) -> DataFrame:
    """Per UTC hour: forecast requests that start, the most in flight at once, and those that start above ``replicas``.

    A request is in flight from its start up to, not including, its end; requests without a duration are left out.
    Starts and ends are first counted per instant, so an hour holds at most one row per tick of the log's clock, and
    each hour starts from the requests that earlier hours left open.
    """
    requests = log.where((F.col("handler") == "/predict") & (F.col("ts") > F.col("started_at"))).groupBy("request_id")
    requests = requests.agg(F.min(F.struct("started_at", "ts")).alias("r"))
    moments = requests.select(F.inline(F.array(
        F.struct(F.col("r.started_at").alias("at"), F.lit(1).alias("started"), F.lit(1).alias("change")),
        F.struct(F.col("r.ts").alias("at"), F.lit(0).alias("started"), F.lit(-1).alias("change")),
    )))
    moments = materialize(moments.groupBy("at").agg(F.sum("started").alias("started"), F.sum("change").alias("change")).withColumn("hour", utc_floor("at", 3600)))
    hours = moments.groupBy("hour").agg(F.sum("change").alias("change"))  # one row per hour of the log
    before = F.sum("change").over(Window.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1))
    open_before = hours.select("hour", F.coalesce(before, F.lit(0)).alias("open"))
    so_far = F.sum("change").over(Window.partitionBy("hour").orderBy("at"))
    load = moments.withColumn("so_far", so_far).join(open_before, "hour").withColumn("load", F.col("open") + F.col("so_far")).where("started > 0")
    over = F.sum(F.when(F.col("load") > replicas, F.col("started")).otherwise(0))
    return load.groupBy("hour").agg(F.sum("started").alias("requests"), F.max("load").alias("peak"), over.alias("over_capacity"))


def request_measures(log: DataFrame) -> DataFrame:
    """Per counted request with values: runtime, per-value times, bytes moved and byte rate."""
    rows = counted_requests(log).where(F.col("n_values") > 0)
    d = duration_us()
    runtime = d / F.lit(1e6)
    bytes_total = F.col("bytes_sent") + F.col("bytes_recv")
    return rows.select(
        "request_id",
        "instance",
        "client_ip",
        "ts",
        runtime.alias("runtime_s"),
        (runtime / F.col("n_values")).alias("runtime_per_value_s"),
        (d / F.col("n_values")).alias("processing_us_per_value"),
        bytes_total.alias("bytes_total"),
        F.when(runtime > 0, bytes_total / runtime).alias("bytes_per_s"),
        "cpu_percent",
        "memory_percent",
    )


def latest_by(df: DataFrame, keys: list[str], order: list[str], payload: list[str], prefix: str = "_w") -> DataFrame:
    """Per key, the payload of the row that is greatest in ``order`` (a struct max, map-side combined)."""
    agg = df.groupBy(*keys).agg(F.max(F.struct(*order, *payload)).alias(prefix))
    return agg.select(*keys, *[F.col(f"{prefix}.{c}").alias(c) for c in order + payload])


def latest_gauges(measures: DataFrame) -> DataFrame:
    """The seven gauges of each (instance, client_ip)'s latest request (ts, then request_id)."""
    latest = latest_by(measures, ["instance", "client_ip"], ["ts", "request_id"], GAUGES)
    return latest.select(
        "instance", "client_ip", F.col("ts").alias("last_ts"), F.col("request_id").alias("last_request_id"), *GAUGES
    )


def http_request_stats(log: DataFrame) -> DataFrame:
    """Requests, summed duration and cumulative latency buckets per (handler, status)."""
    d = duration_s()
    buckets = [F.count_if(d <= F.lit(b)).alias(name) for b, name in LATENCY_BUCKETS]
    return log.dropDuplicates(["request_id"]).groupBy("handler", "status").agg(
        F.count(F.lit(1)).alias("requests"), F.sum(d).alias("duration_sum_s"), *buckets
    )


def hourly_usage(log: DataFrame) -> DataFrame:
    """Hourly ``/predict`` traffic per replica and client: requests, failures, mean runtime."""
    rows = log.where(F.col("handler") == "/predict").dropDuplicates(["request_id"])
    return rows.groupBy("instance", "client_ip", utc_floor("ts", 3600).alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(F.col("status") != 200).alias("failed"),
        F.avg(duration_s()).alias("mean_runtime_s"),
    )


def approx_latency_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p90/p99 of request duration per handler (rank error <= n / accuracy)."""
    q = F.percentile_approx(duration_s(), [0.5, 0.9, 0.99], accuracy)
    agg = log.dropDuplicates(["request_id"]).groupBy("handler").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return agg.select("handler", "n", *[F.col("_q")[i].alias(name) for i, name in enumerate(["p50", "p90", "p99"])])


def approx_distinct_clients(log: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact distinct requests and a HyperLogLog++ estimate of distinct clients per (instance, day).

    The two are counted apart: in one aggregation, every distinct request would carry a sketch of its own through the shuffle.
    """
    keys = ["instance", "day"]
    rows = log.withColumn("day", utc_day("ts"))
    requests = rows.groupBy(*keys).agg(F.count_distinct("request_id").alias("requests"), F.lit(None).cast("long").alias("clients"))
    clients = rows.groupBy(*keys).agg(F.lit(None).cast("long").alias("requests"), F.approx_count_distinct("client_ip", rsd).alias("clients"))
    return requests.unionByName(clients).groupBy(*keys).agg(F.max("requests").alias("requests"), F.max("clients").alias("clients"))
