"""Row comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("ratings", "movies", "tags", "rating_files", "movie_files", "new_ratings", "new_movies")


def duckdb_rows(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm_value(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v == 0:
            return 0.0
        return float(f"{v:.{digits}g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_datetime64().astype("datetime64[us]").astype("int64").item()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x, digits) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x, digits) for x in v)
    if hasattr(v, "item"):
        return _norm_value(v.item(), digits)
    if isinstance(v, dt.datetime):
        return _norm_value(pd.Timestamp(v), digits)
    if isinstance(v, dt.date):
        return _norm_value(pd.Timestamp(v.year, v.month, v.day), digits)
    return v


def normalise(df: pd.DataFrame, digits: int = 9) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def _close(x, y, tol: float) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(p, q, tol) for p, q in zip(x, y))
    return x == y


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 7, tol: float = 1e-9) -> None:
    """Same multiset of rows, floats equal within ``tol`` (relative or absolute)."""
    got = spark_df.toPandas() if hasattr(spark_df, "toPandas") else spark_df
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = normalise(got, digits), normalise(expected, digits)
    assert len(a) == len(b), f"{len(a)} rows from Spark, {len(b)} from DuckDB"
    exact_a, exact_b = normalise(got, 17), normalise(expected, 17)
    key = {}
    for r, full in zip(normalise(got, digits), exact_a):
        key.setdefault(r, []).append(full)
    for r, full in zip(b, exact_b):
        bucket = key.get(r)
        assert bucket, f"row missing from Spark result: {full}"
        match = next((i for i, cand in enumerate(bucket) if _close(cand, full, tol)), None)
        assert match is not None, f"first difference: spark={bucket[0]} duckdb={full}"
        bucket.pop(match)
