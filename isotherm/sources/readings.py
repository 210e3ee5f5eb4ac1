"""Station readings: validation, the clean daily series, curation and quarantine.

Raw readings arrive dirty: station ids in the wrong case or with stray spaces, days
in other formats or impossible, repeated rows, and revisions of a day that land later.
Everything downstream starts from :func:`daily_series`: one value per station and day,
the latest delivered revision winning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["temp", "tempmax", "tempmin", "humidity", "precip", "conditions"]
CURATED_COLUMNS = ["station_id", "day", *MEASURES, "ingested_at"]
QUARANTINE_COLUMNS = ["station_id", "datetime", "ingested_at", "reason"]

_DAY_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


def station_key(raw: Column | str = "station_id") -> Column:
    """Station id with surrounding white space removed and upper-cased."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.upper(F.regexp_replace(col, r"^\s+|\s+$", ""))


def reading_day(raw: Column | str = "datetime") -> Column:
    """The day a reading names, read strictly as ``yyyy-MM-dd``; null for any other text."""
    col = F.col(raw) if isinstance(raw, str) else raw
    return F.when(col.rlike(_DAY_PATTERN), F.try_to_date(col, "yyyy-MM-dd"))


def _known_stations(stations: DataFrame) -> DataFrame:
    # station_id is unique in the stations table, so no dedup step is needed.
    return stations.select(F.col("station_id").alias("_known_id"))


def valid_readings(readings: DataFrame, stations: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Readings with a real day and a known station, keyed by ``station_id`` and ``day``.

    The day filter runs before the station join, so only parseable rows are shuffled;
    the station table is small and is broadcast by adaptive execution when its measured
    size allows, else joined by sort-merge.
    """
    columns = list(columns if columns is not None else ["temp", "ingested_at"])
    keyed = readings.select(
        station_key().alias("station_id"), reading_day().alias("day"), *columns
    ).where(F.col("day").isNotNull())
    known = _known_stations(stations)
    return keyed.join(known, keyed.station_id == known._known_id, "left_semi")


def _latest_revision(valid: DataFrame, payload: list[str]) -> DataFrame:
    """One row per (station_id, day): latest ``ingested_at``, then greatest ``temp``.

    ``max`` over a struct orders field by field with NaN above every number and null
    below, which is exactly the revision rule; the remaining payload fields only break
    exact ties, so every column of the winner comes from one input row.
    """
    winner = F.max(F.struct("ingested_at", "temp", *[c for c in payload if c != "temp"])).alias("_w")
    return valid.groupBy("station_id", "day").agg(winner)


def daily_series(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Clean daily series: ``station_id, day, value, ingested_at``, one row per station and day.

    The winning row's ``temp`` is kept even when null or NaN; later steps decide what a
    missing value means. Repeated rows and file order cannot change the result.
    """
    best = _latest_revision(valid_readings(readings, stations), ["temp"])
    return best.select("station_id", "day", F.col("_w.temp").alias("value"), F.col("_w.ingested_at").alias("ingested_at"))


def daily_temperatures(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """``station_id, day, temp, tempmin, tempmax, impossible`` of each day's winning reading, where its mean is a number.

    A day is ``impossible`` if its mean lies outside its own minimum and maximum; missing bounds rule nothing out.
    Where readings tie, one that is impossible wins.
    """
    valid = valid_readings(readings, stations, ["temp", "tempmin", "tempmax", "ingested_at"])
    below = F.col("tempmin").isNotNull() & ~F.isnan("tempmin") & (F.col("temp") < F.col("tempmin"))
    above = F.col("tempmax").isNotNull() & ~F.isnan("tempmax") & (F.col("temp") > F.col("tempmax"))
    payload = ["impossible", "tempmin", "tempmax"]
    best = _latest_revision(valid.withColumn("impossible", F.coalesce(below | above, F.lit(False))), payload)
    days = best.select("station_id", "day", "_w.temp", "_w.tempmin", "_w.tempmax", "_w.impossible")
    return days.where(F.col("temp").isNotNull() & ~F.isnan("temp"))


def curated_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """The curated daily table: the winning row's measures per (station_id, day)."""
    valid = valid_readings(readings, stations, MEASURES + ["ingested_at"])
    best = _latest_revision(valid, MEASURES)
    return best.select("station_id", "day", *[F.col(f"_w.{c}").alias(c) for c in MEASURES], F.col("_w.ingested_at").alias("ingested_at"))


def quarantine_readings(readings: DataFrame, stations: DataFrame) -> DataFrame:
    """Every raw row that the daily series drops, with its reason, raw values unchanged.

    ``bad_day`` is checked first, then ``unknown_station``. Repeated input rows appear as
    often as they occur.
    """
    known = _known_stations(stations)
    keyed = readings.select("station_id", "datetime", "ingested_at", station_key().alias("_key"), reading_day().alias("_day"))
    joined = keyed.join(known, keyed._key == known._known_id, "left")
    reason = F.when(F.col("_day").isNull(), F.lit("bad_day")).when(F.col("_known_id").isNull(), F.lit("unknown_station"))
    return joined.select("station_id", "datetime", "ingested_at", reason.alias("reason")).where(F.col("reason").isNotNull())


def write_curated(curated: DataFrame, path: str) -> None:
    """Overwrite the curated table at ``path``, partitioned by year and month of ``day``.

    ``rebalance`` lets adaptive execution cut the write into evenly sized tasks while
    keeping each month's rows together, so files are neither tiny nor skewed.
    """
    (
        curated.withColumn("year", F.year("day"))
        .withColumn("month", F.month("day"))
        .hint("rebalance", "year", "month")
        .write.mode("overwrite")
        .partitionBy("year", "month")
        .parquet(path)
    )


def write_quarantine(rejected: DataFrame, path: str) -> None:
    """Overwrite the quarantine table at ``path`` with the rejected rows."""
    rejected.write.mode("overwrite").parquet(path)


# Oracle SQL (DuckDB, tables registered as views) for the series built above.
VALID_READINGS_SQL = """
SELECT upper(regexp_replace(r.station_id, '^\\s+|\\s+$', '', 'g')) AS station_id,
       CAST(try_strptime(r.datetime, '%Y-%m-%d') AS DATE) AS day,
       r.temp, r.tempmax, r.tempmin, r.humidity, r.precip, r.conditions, r.ingested_at
FROM readings r
WHERE regexp_full_match(r.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
  AND try_strptime(r.datetime, '%Y-%m-%d') IS NOT NULL
  AND upper(regexp_replace(r.station_id, '^\\s+|\\s+$', '', 'g')) IN (SELECT station_id FROM stations)
"""

DAILY_SERIES_SQL = f"""
SELECT station_id, day, temp AS value, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, day
                               ORDER BY ingested_at DESC, temp DESC NULLS LAST) AS rn
  FROM ({VALID_READINGS_SQL}) v
) WHERE rn = 1
"""

CURATED_READINGS_SQL = f"""
SELECT station_id, day, temp, tempmax, tempmin, humidity, precip, conditions, ingested_at FROM (
  SELECT *, row_number() OVER (PARTITION BY station_id, day
                               ORDER BY ingested_at DESC, temp DESC NULLS LAST, tempmax DESC NULLS LAST,
                                        tempmin DESC NULLS LAST, humidity DESC NULLS LAST,
                                        precip DESC NULLS LAST, conditions DESC NULLS LAST) AS rn
  FROM ({VALID_READINGS_SQL}) v
) WHERE rn = 1
"""

QUARANTINE_READINGS_SQL = """
SELECT station_id, datetime, ingested_at,
       CASE WHEN NOT coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
                 OR try_strptime(datetime, '%Y-%m-%d') IS NULL THEN 'bad_day'
            ELSE 'unknown_station' END AS reason
FROM readings
WHERE NOT coalesce(regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}'), false)
   OR try_strptime(datetime, '%Y-%m-%d') IS NULL
   OR upper(regexp_replace(station_id, '^\\s+|\\s+$', '', 'g')) NOT IN (SELECT station_id FROM stations)
"""


def extract_series(raw: DataFrame, date_col: str = "datetime", value_col: str = "temp", keys: list[str] | None = None, lenient: bool = False) -> DataFrame:
    """``keys..., day, value`` from an export: the date read as ``yyyy-MM-dd`` and the value as a double.

    A date that is not a real ``yyyy-MM-dd`` day raises an error, or becomes null when
    ``lenient``; other columns are dropped.
    """
    text = F.col(date_col).cast("string")
    day = reading_day(text) if lenient else F.to_date(text, "yyyy-MM-dd")
    return raw.select(*(keys or []), day.alias("day"), F.col(value_col).cast("double").alias("value"))
