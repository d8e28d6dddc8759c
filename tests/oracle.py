"""Helpers that run DuckDB SQL over a folder's tables and compare results with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os
import re

import duckdb

TABLES = ("yellow_2024_01", "yellow_2024_02", "yellow_2024_02_rev", "taxi_zones")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "as_integer_ratio") and not isinstance(v, (int, float)):
        return float(v)
    return v


def normalized(rows, in_order=False):
    out = [tuple(_norm(v) for v in r) for r in rows]
    return out if in_order else sorted(out, key=lambda r: tuple((v is None, str(v)) for v in r))


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(con, sql):
    return con.execute(sql).fetchall()


# Spark's names of DuckDB's types.
TYPES = {
    "INTEGER": "int",
    "BIGINT": "bigint",
    "DOUBLE": "double",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "TIMESTAMP": "timestamp_ntz",
}


def duck_columns(con, sql):
    """Names and (Spark) types of a statement's columns."""
    return [(name, TYPES.get(kind, kind)) for name, kind, *_ in con.execute(f"DESCRIBE {sql}").fetchall()]


def is_sorted(sql):
    """Whether a statement sorts its result: an ORDER BY stands outside all parentheses."""
    return bool(re.search(r"ORDER BY[^)]*(\([^()]*\)[^)]*)*$", sql, re.IGNORECASE))


def diff(expected, actual, limit=5, in_order=False):
    e, a = normalized(expected, in_order), normalized(actual, in_order)
    if e == a:
        return None
    missing = [r for r in e if r not in set(a)][:limit]
    extra = [r for r in a if r not in set(e)][:limit]
    order = "" if missing or extra else "; the order or the copies differ"
    return f"{len(e)} expected vs {len(a)} actual rows; missing {missing}; unexpected {extra}{order}"
