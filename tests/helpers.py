"""Comparison helpers: run independent SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ("patients", "billing", "appointments", "doctors", "departments", "query_requests")


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """An in-process DuckDB connection with one view per table in ``base_dir``."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canonical(value):
    """A comparable, hashable form of one cell."""
    if value is None:
        return None
    if isinstance(value, float) and value != value:
        return "NaN"
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value.isoformat())
    if isinstance(value, dt.date):
        return ("date", value.isoformat())
    if isinstance(value, bool):
        return ("bool", value)
    if isinstance(value, int):
        return ("num", decimal.Decimal(value))
    return value


def canon_rows(rows) -> list[tuple]:
    return [tuple(canonical(v) for v in row) for row in rows]


def sort_key(row: tuple):
    return tuple((v is None, repr(v)) for v in row)


def spark_rows(df) -> list[tuple]:
    return canon_rows(tuple(r) for r in df.collect())


def duck_rows(con, sql: str) -> list[tuple]:
    return canon_rows(con.execute(sql).fetchall())


def assert_same_rows(df, con, sql: str, ordered: bool = False) -> None:
    """Spark's rows equal DuckDB's as a multiset (and in order when asked)."""
    got = spark_rows(df)
    want = duck_rows(con, sql)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, f"row {i}: {g} != {w}"
    else:
        got_sorted, want_sorted = sorted(got, key=sort_key), sorted(want, key=sort_key)
        for g, w in zip(got_sorted, want_sorted):
            assert g == w, f"{g} != {w}"
