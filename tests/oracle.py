"""Runs check SQL in DuckDB over the stored tables and compares row multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("snapshot_rows", "snapshot_files", "locpoints_2024", "locpoints_2025")


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    return con.sql(sql).fetchall()


def _norm(v, places=9):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def normalized(rows, places=9):
    return sorted((tuple(_norm(x, places) for x in r) for r in rows), key=_key)


def assert_same_rows(spark_df, tables_dir: str, sql: str, places: int = 9):
    got = normalized([tuple(r) for r in spark_df.collect()], places)
    want = normalized(duck_rows(tables_dir, sql), places)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    assert got == want
