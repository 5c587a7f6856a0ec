"""Test data folders and comparison of Spark results with DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter
from pathlib import Path

import duckdb

from ordermart.sources.tables import SOURCE_TABLES, table_path


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SOURCE_TABLES:
        path = table_path(folder, name)
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize()
    return v


def norm_rows(rows) -> Counter:
    return Counter(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, columns=None):
    cols = columns or df.columns
    return norm_rows(tuple(r) for r in df.select(*cols).collect())


def duck_rows(folder: str, sql: str, columns=None):
    con = duck(folder)
    rel = con.sql(sql)
    names = rel.columns
    rows = rel.fetchall()
    if columns:
        idx = [names.index(c) for c in columns]
        rows = [tuple(r[i] for i in idx) for r in rows]
    return norm_rows(rows)


def assert_same_rows(df, folder: str, sql: str, columns=None):
    cols = columns or df.columns
    got = spark_rows(df, cols)
    want = duck_rows(folder, sql, cols)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"missing e.g. {list(missing)[:3]}, extra e.g. {list(extra)[:3]}")
