"""Comparison of Spark results with DuckDB expected-result SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb
import pandas as pd

FEEDS = ["ais_positions", "yard_gate", "crane_ops", "weather_obs", "port_calls", "vessel_costs",
         "risk_requests", "optimization_requests", "weather_payloads", "decisions"]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in FEEDS:
        path = os.path.join(base_dir, f"{name}.parquet")
        if glob.glob(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df) -> list[dict]:
    return [{k: _norm(v) for k, v in r.asDict().items()} for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return [{c: _norm(v) for c, v in zip(cols, row)} for row in cur.fetchall()]


def _close(a, b, tol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, dt.date) and not isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        b = b.date()
    if isinstance(b, dt.date) and not isinstance(b, dt.datetime) and isinstance(a, dt.datetime):
        a = a.date()
    return a == b


def assert_same(spark_rows: list[dict], ref_rows: list[dict], key: list[str] | None, tol: float = 1e-9):
    assert len(spark_rows) == len(ref_rows), f"row count {len(spark_rows)} != {len(ref_rows)}"
    if not spark_rows:
        return
    cols = list(ref_rows[0].keys())
    missing = [c for c in cols if c not in spark_rows[0]]
    assert not missing, f"columns missing: {missing}"

    def sort_key(r):
        ks = key or cols
        return tuple((r[k] is None, str(r[k]) if not isinstance(r[k], (int, float)) else r[k]) for k in ks)
    a = sorted(spark_rows, key=sort_key)
    b = sorted(ref_rows, key=sort_key)
    bad = []
    for ra, rb in zip(a, b):
        for c in cols:
            if not _close(ra[c], rb[c], tol):
                bad.append((c, ra.get(key[0]) if key else None, ra[c], rb[c]))
                break
        if len(bad) > 5:
            break
    assert not bad, f"mismatches (column, key, spark, expected): {bad}"
