"""Comparison helpers: run DuckDB SQL over the same Parquet tables and compare bags of rows."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ("business_feed", "tip_feed", "tip_messages", "business_lines")


def duck_rows(source_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(r) for r in con.execute(sql).fetchall()]


def _norm(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(t):
    return tuple((x is None, repr(x)) for x in t)


def bag(rows) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def assert_same_bag(df, expected_rows, columns=None):
    got = bag(spark_rows(df.select(*columns) if columns else df))
    want = bag(expected_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    for a, b in zip(got, want):
        assert a == b, f"{a} != {b}"
