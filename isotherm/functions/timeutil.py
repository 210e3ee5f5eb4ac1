"""Calendar buckets of timestamps in UTC, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(c) / F.lit(86_400_000_000)).cast("int"))


def utc_floor(ts: Column | str, seconds: int) -> Column:
    """The instant truncated to a multiple of ``seconds`` since 1970-01-01 UTC."""
    c = F.col(ts) if isinstance(ts, str) else ts
    step = F.lit(seconds * 1_000_000)
    return F.timestamp_micros(F.floor(F.unix_micros(c) / step) * step)
