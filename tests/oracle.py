"""Compare a Spark result with a DuckDB query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TICKETING = (
    "cities", "stops", "users", "vehicles", "seats", "trips", "trip_seats", "reservations",
    "payments", "notification_queue", "ticket_requests", "reservation_changes",
)


def duck(path: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TICKETING:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(path, name)}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, (dt.datetime, dt.date, str)):
        return v
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(x) for x in r) for r in con.execute(sql).fetchall()]


def assert_same(df, con, sql, columns=None):
    got = rows_of_spark(df)
    cur = con.execute(sql)
    want_cols = [d[0] for d in cur.description]
    want = [tuple(_norm(x) for x in r) for r in cur.fetchall()]
    if columns is not None:
        assert df.columns == list(columns), (df.columns, columns)
    assert df.columns == want_cols, (df.columns, want_cols)
    g, w = Counter(got), Counter(want)
    if g != w and _close(got, want):
        return
    if g != w:
        missing = list((w - g).elements())[:5]
        extra = list((g - w).elements())[:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; missing {missing}; unexpected {extra}"
        )


def _strip(row):
    return tuple(None if isinstance(x, float) else x for x in row)


def _close(got, want):
    """Rows equal up to float rounding: same non-float values, floats within 1e-9 relative."""
    if len(got) != len(want):
        return False
    key = lambda r: repr(_strip(r))
    for a, b in zip(sorted(got, key=key), sorted(want, key=key)):
        if _strip(a) != _strip(b):
            return False
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                if x is None or y is None or not math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9):
                    return False
    return True
