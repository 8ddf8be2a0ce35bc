"""Helpers for tests: run reference SQL in DuckDB and compare row multisets with Spark."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

INPUT_TABLES = ["registered_rentals", "direct_rentals", "weather", "holidays", "passengers"]


def data_root() -> str:
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR; no default)."""
    return os.environ["TEST_DATA_DIR"]


def duckdb_rows(sql: str, data_dir: str, tables=INPUT_TABLES) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, cur.fetchall()


def _key(v):
    if isinstance(v, float):
        return (1, "NaN" if math.isnan(v) else round(v, 4))
    if v is None:
        return (0, "")
    if isinstance(v, dt.datetime):
        return (2, v.replace(tzinfo=None).isoformat())
    return (3, str(v))


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        if math.isnan(a) or math.isnan(b):
            return math.isnan(a) and math.isnan(b)
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a.replace(tzinfo=None) == b.replace(tzinfo=None)
    return a == b


def assert_same_rows(spark_df, sql: str, data_dir: str) -> None:
    """Spark rows equal the reference rows as multisets (doubles to ~1e-9 relative)."""
    names, ref = duckdb_rows(sql, data_dir)
    assert list(spark_df.columns) == names, (spark_df.columns, names)
    got = sorted((tuple(r) for r in spark_df.collect()), key=lambda r: [_key(v) for v in r])
    want = sorted(ref, key=lambda r: [_key(v) for v in r])
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), f"row {g} differs from {w}"
