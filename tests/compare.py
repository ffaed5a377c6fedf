"""Compare a Spark result with a DuckDB reference query over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ("order_headers", "order_lines", "products", "channels", "channel_snapshots", "channel_versions",
          "order_line_changes", "channel_targets")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return v.normalize() if v != 0 else decimal.Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of_spark(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql):
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def assert_same(spark_df, sql: str, source_dir: str, float_tol: float = 1e-6):
    con = duck(source_dir)
    expected = rows_of_duck(con, sql)
    got = rows_of_spark(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    got_s = sorted(got, key=_key)
    exp_s = sorted(expected, key=_key)
    for g, e in zip(got_s, exp_s):
        assert len(g) == len(e), f"column count {len(g)} != {len(e)}"
        for a, b in zip(g, e):
            if isinstance(a, float) and isinstance(b, float):
                assert abs(a - b) <= float_tol * max(1.0, abs(b)), f"{g} != {e}"
            else:
                assert a == b, f"{g} != {e}"
