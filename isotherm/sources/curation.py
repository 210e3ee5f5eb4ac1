"""Incremental upkeep of the curated daily readings table.

The target is versioned by month: merging a batch reads the months of ``day`` it touches
and writes them as the next version, so a failed merge never leaves a half-written
table, untouched months are never rewritten, and the lineage of every merge is cut at a
written table. A small state table remembers the last merged ``ingested_at`` and the
current version, so a restart continues after it.
Merging is ``max`` of the revision order (latest ``ingested_at``, then greatest
``temp`` with NaN above numbers and null below), which is associative and idempotent:
merging a batch again leaves the target unchanged.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from isotherm.sources import readings as rd

_ORDER = ["ingested_at", *rd.MEASURES]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p))


def _winners(valid: DataFrame) -> DataFrame:
    best = valid.groupBy("station_id", "day").agg(F.max(F.struct(*_ORDER)).alias("_w"))
    return best.select("station_id", "day", "_w")


def merge_batch(target: DataFrame, batch_valid: DataFrame) -> DataFrame:
    """Upsert a batch of valid readings into a curated table (both keyed by station_id, day)."""
    incoming = _winners(batch_valid).withColumnRenamed("_w", "_b")
    current = target.select("station_id", "day", F.struct(*_ORDER).alias("_t"))
    merged = current.join(incoming, ["station_id", "day"], "full_outer").select("station_id", "day", F.greatest("_t", "_b").alias("_w"))
    return merged.select("station_id", "day", *[F.col(f"_w.{c}").alias(c) for c in rd.MEASURES], F.col("_w.ingested_at").alias("ingested_at"))


class CuratedTable:
    """The persistent curated table: month folders written by versions, a manifest and a state.

    Data of calendar month ``ym`` (year * 100 + month of ``day``) as of version ``k``
    lives in ``data/v=<k>/ym=<ym>``. The manifest of version ``k`` maps every month to
    the version holding it, so a merge rewrites only the months its batch touches.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.state_path = os.path.join(path, "state")

    def state(self) -> tuple[int, int] | None:
        """(current version, ``ingested_at`` bound merged so far in microseconds since the epoch)."""
        if not _exists(self.spark, self.state_path):
            return None
        row = self.spark.read.parquet(self.state_path).orderBy(F.col("version").desc()).first()
        return (int(row.version), int(row.merged_until_us)) if row else None

    def _manifest(self, version: int) -> dict[int, int]:
        rows = self.spark.read.parquet(os.path.join(self.path, "manifest", f"v={version}")).collect()
        return {int(r.ym): int(r.version) for r in rows}

    def read_months(self, version: int, months: list[int] | None = None) -> DataFrame:
        manifest = self._manifest(version)
        wanted = manifest if months is None else {m: manifest[m] for m in months if m in manifest}
        paths = [os.path.join(self.path, "data", f"v={v}", f"ym={m}") for m, v in sorted(wanted.items())]
        if not paths:
            return self.spark.createDataFrame([], _CURATED_DDL)
        return self.spark.read.schema(_CURATED_DDL).parquet(*paths).select(*rd.CURATED_COLUMNS)

    def current(self) -> DataFrame:
        version, _ = self.state()
        return self.read_months(version)

    def commit(self, changed: DataFrame, version: int, months: list[int], merged_until_us: int) -> None:
        """Write the rows of ``months`` as version ``version``, then its manifest, then the state."""
        data = os.path.join(self.path, "data", f"v={version}")
        changed.withColumn("ym", _month_key()).write.mode("overwrite").partitionBy("ym").parquet(data)
        previous = {} if version == 0 else self._manifest(version - 1)
        manifest = {**previous, **{m: version for m in months}}
        rows = [(m, v) for m, v in sorted(manifest.items())]
        self.spark.createDataFrame(rows, "ym int, version int").write.mode("overwrite").parquet(os.path.join(self.path, "manifest", f"v={version}"))
        entry = self.spark.createDataFrame([(version, merged_until_us)], "version int, merged_until_us long")
        entry.write.mode("overwrite").parquet(os.path.join(self.state_path, f"v={version}"))


_CURATED_DDL = (
    "station_id string, day date, temp double, tempmax double, tempmin double, humidity double, precip double, "
    "conditions string, ingested_at timestamp"
)


def _month_key():
    return (F.year("day") * 100 + F.month("day")).cast("int")


def _months(df: DataFrame) -> list[int]:
    """Distinct calendar months of ``day`` (at most a few hundred values)."""
    return sorted(int(r.ym) for r in df.select(_month_key().alias("ym")).distinct().collect())


def merge_micro_batch(spark: SparkSession, target_path: str, valid: DataFrame) -> None:
    """Merge one stream micro-batch of valid readings as the table's next version.

    Versions follow the table, not the stream, so a stream with a new checkpoint goes on from what
    is there. The latest revision of a reading wins, so merging a retried batch again changes
    nothing, and a version that was not completed is not yet in use when it is written anew.
    """
    table = CuratedTable(spark, target_path)
    if table.state() is None:
        table.commit(spark.createDataFrame([], _CURATED_DDL), 0, [], 0)
    version, merged_until = table.state()
    valid = valid.persist()
    months = _months(valid)
    merged = merge_batch(table.read_months(version, months), valid)
    table.commit(merged, version + 1, months, merged_until)
    valid.unpersist()


def upsert_daily_readings(
    spark: SparkSession,
    readings: DataFrame,
    stations: DataFrame,
    target_path: str,
    initial_before: dt.datetime,
    batch_months: int = 1,
) -> DataFrame:
    """Build the curated table from readings before ``initial_before``, then merge later rows batch by batch.

    Batches are calendar months of ``ingested_at``. The table remembers the last merged instant, so a
    later run takes up every reading delivered since. Each merge reads and
    rewrites only the months of ``day`` its batch touches. Rejected rows of every batch
    go to ``<target>/quarantine/batch=<k>``. Returns the final curated table.
    """
    table = CuratedTable(spark, target_path)
    quarantine = os.path.join(target_path, "quarantine")
    at = F.col("ingested_at")
    last_merged = F.unix_micros(F.max(at))
    state = table.state()
    if state is None:
        start = _micros(initial_before)
        first = readings.where(at < _instant(start))
        initial = rd.curated_readings(first, stations).persist()
        merged_until = first.agg(last_merged).first()[0]
        merged_until = start - 1 if merged_until is None else int(merged_until)
        table.commit(initial, 0, _months(initial), merged_until)
        initial.unpersist()
        rd.quarantine_readings(first, stations).write.mode("overwrite").parquet(os.path.join(quarantine, "batch=0"))
        state = (0, merged_until)
    version, merged_until = state
    while True:
        later = readings.where(at > _instant(merged_until))
        following = later.agg(F.unix_micros(F.min(at))).first()[0]
        if following is None:
            break
        batch = later.where(at < _instant(_micros(_add_months(_from_micros(int(following)), batch_months))))
        valid = rd.valid_readings(batch, stations, rd.MEASURES + ["ingested_at"]).persist()
        months = _months(valid)
        merged = merge_batch(table.read_months(version, months), valid)
        rd.quarantine_readings(batch, stations).write.mode("overwrite").parquet(os.path.join(quarantine, f"batch={version + 1}"))
        merged_until = int(batch.agg(last_merged).first()[0])
        table.commit(merged, version + 1, months, merged_until)
        valid.unpersist()
        version += 1
    return table.current()


def _instant(us: int):
    """A timestamp literal, which scans can compare with their column statistics."""
    return F.timestamp_micros(F.lit(us))


def _micros(t: dt.datetime) -> int:
    if t.tzinfo is None:
        raise ValueError("a time zone is required")
    return int((t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) / dt.timedelta(microseconds=1))


def _from_micros(us: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(microseconds=us)


def _add_months(t: dt.datetime, months: int) -> dt.datetime:
    start = dt.datetime(t.year, t.month, 1, tzinfo=t.tzinfo)
    m = start.month - 1 + months
    return start.replace(year=start.year + m // 12, month=m % 12 + 1)
