"""Comparison helpers for Spark results against DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from claimlens import sql
from claimlens.schemas import SOURCE_TABLES


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(source_dir, t)}.parquet')")
    return con


def reference_rows(source_dir: str, name: str) -> list[tuple]:
    return duck(source_dir).execute(sql.statement(name)).fetchall()


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("num", float(v))
    if isinstance(v, float):
        return ("num", None if math.isnan(v) else v)
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v))
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    return ("v", v)


def close(a, b, rel=1e-9) -> bool:
    if a[0] == "num" and b[0] == "num":
        if a[1] is None or b[1] is None:
            return a[1] is b[1]
        return math.isclose(a[1], b[1], rel_tol=rel, abs_tol=1e-9)
    return a == b


def rows_equal(spark_rows, ref_rows, ordered: bool = False, rel: float = 1e-9) -> tuple[bool, str]:
    left = [tuple(norm(v) for v in r) for r in spark_rows]
    right = [tuple(norm(v) for v in r) for r in ref_rows]
    if len(left) != len(right):
        return False, f"row counts differ: {len(left)} vs {len(right)}"
    if not ordered:
        key = lambda r: tuple((x[0], "" if x[1] is None else str(x[1])) for x in r)
        left, right = sorted(left, key=key), sorted(right, key=key)
    for i, (a, b) in enumerate(zip(left, right)):
        if len(a) != len(b) or not all(close(x, y, rel) for x, y in zip(a, b)):
            return False, f"row {i} differs: {a} vs {b}"
    return True, ""
