"""Comparison helpers: multiset equality of rows, with a tolerance for floats."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

TABLES = ("observations_raw", "api_responses", "locations", "location_fixes")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return "nan" if math.isnan(v) else float(v)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 4)) if isinstance(v, float)
                 else (2, str(v)) for v in row)


def _same(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def rows_of(df) -> list[tuple]:
    cols = df.columns
    return [tuple(norm(r[c]) for c in cols) for r in df.collect()]


def assert_same_rows(got: list[tuple], want: list[tuple]) -> None:
    if Counter(got) == Counter(want):
        return
    g, w = sorted(got, key=_key), sorted(want, key=_key)
    assert len(g) == len(w), f"{len(g)} rows vs {len(w)}"
    bad = [(x, y) for x, y in zip(g, w) if not _same(x, y)]
    assert not bad, f"{len(bad)} rows differ, e.g. {bad[:2]}"


def assert_matches_sql(df, con, sql: str) -> None:
    rel = con.sql(sql)
    assert [c.lower() for c in rel.columns] == [c.lower() for c in df.columns]
    assert_same_rows(rows_of(df), [tuple(norm(v) for v in r) for r in rel.fetchall()])
