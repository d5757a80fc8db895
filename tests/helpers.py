"""Helpers for comparing DataFrames and DuckDB results as multisets."""

from __future__ import annotations

import decimal
import os
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, decimal.Decimal):
        return float(value)
    if hasattr(value, "asDict"):
        return tuple(sorted((k, norm(v)) for k, v in value.asDict().items()))
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def rows(df) -> Counter:
    cols = df.columns
    return Counter(tuple(norm(r[c]) for c in cols) for r in df.collect())


def duck_rows(tables_dir: str, sql: str, columns) -> Counter:
    con = duckdb.connect()
    for name in os.listdir(tables_dir):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{tables_dir}/{name}')")
    rel = con.sql(sql)
    lower = [c.lower() for c in rel.columns]
    idx = [lower.index(c.lower()) for c in columns]
    return Counter(tuple(norm(r[i]) for i in idx) for r in rel.fetchall())


def assert_same(df, tables_dir: str, sql: str) -> None:
    got, want = rows(df), duck_rows(tables_dir, sql, df.columns)
    extra, missing = got - want, want - got
    assert not extra and not missing, (
        f"{sum(extra.values())} rows only in Spark, e.g. {list(extra)[:2]}; "
        f"{sum(missing.values())} only in DuckDB, e.g. {list(missing)[:2]}"
    )
