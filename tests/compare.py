"""Helpers to compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("feed_polls", "archive_lines", "extraction_rules", "stats_store", "means_store", "center_store")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def norm(v, digits: int = 6):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, digits)) for k, x in v.items()))
    return v


def rows(values, ordered: bool = False):
    out = [tuple(norm(x) for x in r) for r in values]
    return out if ordered else sorted(out, key=repr)


def diff(got, expected, limit: int = 5) -> str:
    g, e = set(got), set(expected)
    return f"only in spark: {sorted(g - e, key=repr)[:limit]}\nonly in sql: {sorted(e - g, key=repr)[:limit]}"
