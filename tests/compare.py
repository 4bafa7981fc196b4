"""Order-insensitive comparison of Spark results with DuckDB results."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd

TABLES = ("instruments", "price_bars", "trades", "index_catalog", "index_quotes", "signal_history", "signal_batches", "listing_snapshots", "bar_downloads")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, res.fetchall()


def same_rows(a: list[tuple], b: list[tuple], digits: int = 6) -> tuple[bool, list, list]:
    na = sorted((tuple(_norm(v, digits) for v in r) for r in a), key=repr)
    nb = sorted((tuple(_norm(v, digits) for v in r) for r in b), key=repr)
    if na == nb:
        return True, [], []
    sa, sb = set(map(repr, na)), set(map(repr, nb))
    return False, [r for r in na if repr(r) not in sb][:5], [r for r in nb if repr(r) not in sa][:5]
