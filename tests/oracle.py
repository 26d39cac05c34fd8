"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("review_export", "review_export_archive", "review_predictions", "prediction_updates",
          "scoring_requests")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, float):
        if math.isnan(v):
            return (1, "nan")
        return (2, f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return (2, f"{float(v):.9g}")
    if isinstance(v, bool):
        return (3, str(v))
    if isinstance(v, int):
        return (2, f"{float(v):.9g}")
    if isinstance(v, (dt.datetime, dt.date)):
        return (4, v.isoformat()[:19])
    if isinstance(v, (list, tuple)):
        return (5, tuple(_norm(x) for x in v))
    return (6, str(v))


def normalized(rows) -> list:
    return sorted(tuple(_norm(v) for v in row) for row in rows)


def assert_matches_sql(df, sql: str, tables_dir: str) -> None:
    """Same columns, same multiset of rows (floats to 9 significant digits)."""
    con = duck(tables_dir)
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    expected = res.fetchall()
    assert list(df.columns) == names, (df.columns, names)
    actual = [tuple(r) for r in df.collect()]
    assert len(actual) == len(expected), (len(actual), len(expected))
    a, e = normalized(actual), normalized(expected)
    for x, y in zip(a, e):
        assert x == y, (x, y)
