"""Helpers for comparing Spark results with DuckDB reference SQL."""

from __future__ import annotations

import os
from collections import Counter

import duckdb


def duck_views(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per Parquet table of ``data_dir``."""
    con = duckdb.connect()
    for name in sorted(os.listdir(data_dir)):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM '{os.path.join(data_dir, name)}'")
    return con


def _norm(v):
    return round(v, 9) if isinstance(v, float) else v


def row_bag(rows) -> Counter:
    return Counter(tuple(_norm(x) for x in r) for r in rows)


def assert_same_rows(df, con, sql: str) -> None:
    """The DataFrame and the SQL give the same multiset of rows."""
    got = row_bag(df.collect())
    want = row_bag(con.sql(sql).fetchall())
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, e.g. {list(missing)[:3]}; "
        f"{sum(extra.values())} unexpected, e.g. {list(extra)[:3]}")
