"""DuckDB views of a folder of tables, and comparison of rows from two engines."""

from __future__ import annotations

import datetime as dt
import decimal
import math

TABLES = (
    "contact_feed", "company_pages", "contact_snapshot", "company_snapshot", "contacts", "companies", "sync_metadata",
)


def duck_views(folder: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _sortable(x):
    if isinstance(x, float):
        return repr(round(x, 3))
    if isinstance(x, tuple):
        return repr(tuple(_sortable(y) for y in x))
    return repr(x)


def _key(row):
    return tuple((x is None, _sortable(x)) for x in row)


def _same(a, e) -> bool:
    if isinstance(a, float) and isinstance(e, float):
        return math.isclose(a, e, rel_tol=1e-9, abs_tol=1e-6)
    if isinstance(a, tuple) and isinstance(e, tuple):
        return len(a) == len(e) and all(_same(x, y) for x, y in zip(a, e))
    return a == e


def spark_rows(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql: str) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same_rows(actual: list[tuple], expected: list[tuple], ordered: bool = False):
    if not ordered:
        actual, expected = sorted(actual, key=_key), sorted(expected, key=_key)
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for i, (a, e) in enumerate(zip(actual, expected)):
        assert _same(a, e), f"row {i}: {a} != {e}"
