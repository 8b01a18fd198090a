"""Comparing Spark results with reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLES = ("user_session_channel", "session_timestamp", "session_transaction",
          "name_gender_files", "price_fetches", "stock_info", "nps", "events")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def bag(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in rows)


def sql_rows(data_dir: str, sql: str):
    con = duck(data_dir)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same_rows(df, data_dir: str, sql: str, ordered: bool = False):
    """The Spark frame holds exactly the rows of ``sql`` (as a bag, or in order)."""
    got = [tuple(r) for r in df.collect()]
    want = sql_rows(data_dir, sql)
    if ordered:
        assert [tuple(_norm(v) for v in r) for r in got] == [tuple(_norm(v) for v in r) for r in want]
        return
    g, w = bag(got), bag(want)
    if g != w:
        missing = list((w - g).items())[:5]
        extra = list((g - w).items())[:5]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; "
                             f"missing {missing}; unexpected {extra}")
