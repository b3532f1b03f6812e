"""Helpers to compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB with every ``<name>.parquet`` of ``data_dir`` as view ``name``."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((1, repr(v)))
    return out


def _same(a, b, rel_tol=1e-9, abs_tol=1e-6) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=rel_tol, abs_tol=abs_tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df, data_dir: str, sql: str, ordered: bool = False) -> int:
    """Assert that the Spark DataFrame and the DuckDB statement give the same bag of rows.

    Column names must match; floats compare with a small tolerance. Returns the row count.
    """
    exp_cols, exp_rows = duckdb_rows(data_dir, sql)
    got_cols = spark_df.columns
    assert got_cols == exp_cols, f"columns differ: {got_cols} != {exp_cols}"
    got = [tuple(_norm(v) for v in r) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in r) for r in exp_rows]
    assert len(got) == len(exp), f"row counts differ: {len(got)} != {len(exp)}"
    if not ordered:
        got = sorted(got, key=_sort_key)
        exp = sorted(exp, key=_sort_key)
    for g, e in zip(got, exp):
        assert len(g) == len(e) and all(_same(x, y) for x, y in zip(g, e)), f"{g} != {e}"
    return len(got)
