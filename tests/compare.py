"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ("accel_samples", "washer_telemetry", "washer_deletions", "weather_hourly")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{v:.6e}")
        if isinstance(v, tuple):
            return (2, tuple(k(x) for x in v))
        return (3, str(v))

    return tuple(k(v) for v in row)


def _close(a, b, rel: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=rel)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def rows_match(spark_rows, duck_rows, rel: float = 1e-9, ordered: bool = False) -> tuple[bool, str]:
    """True when both row lists hold the same values (as multisets unless ``ordered``)."""
    left = [tuple(_norm(v) for v in r) for r in spark_rows]
    right = [tuple(_norm(v) for v in r) for r in duck_rows]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        left, right = sorted(left, key=_key), sorted(right, key=_key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(_close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs:\n  spark {a}\n  duck  {b}"
    return True, ""


def check(df, base_dir: str, sql: str, rel: float = 1e-9, ordered: bool = False) -> None:
    """Assert that a DataFrame equals the SQL's result (same columns, same values)."""
    con = duck(base_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert [c.lower() for c in df.columns] == [n.lower() for n in names], (df.columns, names)
    ok, msg = rows_match(df.collect(), expected, rel, ordered)
    assert ok, msg
