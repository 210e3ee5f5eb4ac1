"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["readings", "stations", "forecast_requests", "request_files", "request_log", "run_configs", "runs", "run_metrics", "models", "hourly_readings"]


def duckdb_frame(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return pd.DataFrame.from_records(cur.fetchall(), columns=names)


def _norm(v):
    import datetime as dt

    if v is None:
        return None
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, (np.floating,)):
        return _norm(float(v))
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, np.ndarray) and v.ndim == 0:
        return _norm(v.item())
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if hasattr(v, "tzinfo") and getattr(v, "tzinfo", None) is not None and hasattr(v, "astimezone"):
        import datetime as dt

        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float) and math.isfinite(v) and v == int(v) and abs(v) < 2**53:
        return float(v)
    return v


def _rows(df: pd.DataFrame, columns):
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _close(a, b, rel=1e-9, abs_=1e-9):
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool) and not isinstance(b, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def _sort_text(v):
    if isinstance(v, float):
        return f"{v:.6e}"
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_text(x) for x in v) + ")"
    return str(v)


def _sort_key(row):
    return tuple((0, "") if v is None else (1, _sort_text(v)) for v in row)


def assert_same(spark_df, tables_dir: str, sql: str, rel: float = 1e-9):
    """Spark DataFrame equals the SQL result as a multiset of rows (floats within ``rel``)."""
    got = pd.DataFrame.from_records([tuple(r) for r in spark_df.collect()], columns=spark_df.columns)
    want = duckdb_frame(tables_dir, sql)
    columns = list(got.columns)
    assert sorted(columns) == sorted(want.columns), (columns, list(want.columns))
    got_rows = sorted(_rows(got, columns), key=_sort_key)
    want_rows = sorted(_rows(want, columns), key=_sort_key)
    assert len(got_rows) == len(want_rows), (len(got_rows), len(want_rows))
    bad = [(g, w) for g, w in zip(got_rows, want_rows) if not _close(g, w, rel)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:3]}"
