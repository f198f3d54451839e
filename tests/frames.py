"""Comparing Spark results with DuckDB results as sorted pandas frames."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb
import pandas as pd

TABLES = [
    "payments", "feed_records", "stored_txns", "api_requests", "upload_lines",
    "profile_messages", "disputes",
]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _cell(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return v
    if hasattr(v, "item"):
        return v.item()
    if isinstance(v, decimal.Decimal):
        return float(v)
    return v


def rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_cell(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_rows(sdf, cols=None) -> list[tuple]:
    cols = cols or sdf.columns
    recs = [tuple(_cell(r[c]) for c in cols) for r in sdf.select(*cols).collect()]
    return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck_rows(con, sql: str, cols: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pos = [names.index(c) for c in cols]
    recs = [tuple(_cell(r[i]) for i in pos) for r in cur.fetchall()]
    return sorted(recs, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(left: list[tuple], right: list[tuple], tol: float = 1e-9) -> None:
    assert len(left) == len(right), f"row counts differ: {len(left)} != {len(right)}"
    for a, b in zip(left, right):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            if isinstance(x, float) and isinstance(y, (float, int)):
                assert math.isclose(x, y, rel_tol=tol, abs_tol=tol), (a, b)
            else:
                assert x == y, (a, b)
