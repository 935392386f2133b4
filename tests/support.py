"""Helpers for comparing Spark results with DuckDB independent SQL."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = ("movielog", "movie_fetches", "user_fetches", "ab_trials", "arms",
          "cpu_samples")


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet("
                    f"'{data_dir}/{t}.parquet')")
    return con


def _norm(v, digits):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if v is pd.NaT:
        return None
    return v


def rows(frame: pd.DataFrame, digits: int = 6) -> list[tuple]:
    frame = frame.astype(object).where(frame.notna(), None)
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_norm(v, digits) for v in rec))
    return out


def spark_rows(df, digits: int = 6) -> list[tuple]:
    return rows(df.toPandas(), digits)


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(a: list[tuple], b: list[tuple], limit: int = 5) -> str:
    """Empty string when ``a`` and ``b`` hold the same rows (as multisets)."""
    sa = sorted(a, key=_key)
    sb = sorted(b, key=_key)
    if sa == sb:
        return ""
    from collections import Counter
    ca, cb = Counter(sa), Counter(sb)
    only_a = list((ca - cb).elements())[:limit]
    only_b = list((cb - ca).elements())[:limit]
    return (f"{len(a)} vs {len(b)} rows; only in first: {only_a}; "
            f"only in second: {only_b}")


def compare_with_sql(df, sql: str, data_dir: str, digits: int = 6) -> str:
    con = duck(data_dir)
    expected = rows(con.execute(sql).df(), digits)
    got = spark_rows(df, digits)
    return diff(got, expected)
