"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = ["books", "users", "ratings", "export_lines", "rec_requests", "ranked_lists", "relevant_sets"]


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalize(rows, digits=6):
    return sorted((tuple(_norm(v, digits) for v in r) for r in rows),
                  key=lambda t: tuple((x is None, str(type(x)), x if x is not None else 0) for x in t))


def spark_rows(df, columns=None):
    if columns:
        df = df.select(*columns)
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql, columns=None):
    rel = con.sql(sql)
    if columns:
        names = rel.columns
        idx = [names.index(c) for c in columns]
        return [tuple(r[i] for i in idx) for r in rel.fetchall()]
    return rel.fetchall()


def assert_same(actual, expected, digits=6):
    a, e = normalize(actual, digits), normalize(expected, digits)
    assert len(a) == len(e), f"row counts differ: {len(a)} vs {len(e)}"
    for x, y in zip(a, e):
        assert x == y, f"first difference: {x} != {y}"
