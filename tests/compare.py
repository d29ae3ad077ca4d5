"""Row-multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return (2, round(float(v), 6))
    if isinstance(v, float):
        if math.isnan(v):
            return (3, "nan")
        return (2, round(v, 6))
    if isinstance(v, dt.datetime):
        return (4, v.replace(tzinfo=None).isoformat())
    if isinstance(v, dt.date):
        return (5, v.isoformat())
    if isinstance(v, (list, tuple)):
        return (6, tuple(_norm(x) for x in v))
    return (7, str(v))


def rows_of_spark(df, columns):
    return sorted(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def rows_of_duck(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted(tuple(_norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, con, sql, columns=None, ignore=()):
    columns = [c for c in (columns or df.columns) if c not in ignore]
    left = rows_of_spark(df, columns)
    right = rows_of_duck(con, sql, columns)
    assert len(left) == len(right), f"row counts differ: spark {len(left)} vs sql {len(right)}"
    for a, b in zip(left, right):
        assert a == b, f"first difference:\n spark {a}\n sql   {b}"
