"""Comparison of query results with independently written DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

from msgledger.sources.schemas import SCHEMAS


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None)
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, root: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    for name in SCHEMAS:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    rows = Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())
    con.close()
    return cols, rows


def assert_matches_sql(df, sql: str, root: str) -> None:
    cols, expected = duckdb_rows(sql, root)
    assert list(df.columns) == cols, (df.columns, cols)
    got = spark_rows(df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} rows extra, e.g. {list(extra)[:3]}")
