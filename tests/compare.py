"""Order-insensitive comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

RAW_TABLES = ("adjacency_lines", "profile_lines", "friendship_changes", "pair_lookups")


def _norm(value, digits: int):
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if hasattr(value, "tolist"):
        return _norm(value.tolist(), digits)
    return value


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in RAW_TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def sorted_rows(rows, digits=9):
    normed = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(normed, key=lambda r: repr(r))


def assert_same(df, sql: str, data_dir: str, digits: int = 9) -> int:
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(sql, data_dir)
    assert s_cols == d_cols, (s_cols, d_cols)
    a, b = sorted_rows(s_rows, digits), sorted_rows(d_rows, digits)
    if a != b:
        only_s = [r for r in a if r not in set(b)][:5]
        only_d = [r for r in b if r not in set(a)][:5]
        raise AssertionError(f"{len(a)} vs {len(b)} rows; spark only {only_s}; duckdb only {only_d}")
    return len(a)
