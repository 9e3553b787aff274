"""Compare a Spark result with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb

from rxloom.sources.tables import SCHEMAS


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        if name in SCHEMAS:
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v + 0.0, 8)
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v else None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def _sorted(rows):
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(spark_df, sql: str, base_dir: str) -> int:
    """Assert the Spark result equals the SQL result; returns the row count."""
    con = duck(base_dir)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    expected = [tuple(_norm(x) for x in r) for r in rel.fetchall()]
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = rows_of(spark_df)
    g, e = _sorted(got), _sorted(expected)
    if g != e:
        extra = [r for r in g if r not in e][:5]
        missing = [r for r in e if r not in g][:5]
        raise AssertionError(f"{len(g)} vs {len(e)} rows; spark-only {extra}; sql-only {missing}")
    return len(g)
