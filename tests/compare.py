"""Comparing a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime
import decimal
import math

import duckdb

TABLES = ["feed_messages", "publish_log", "observations", "journey_deltas", "journey_plans", "feed_registry"]


def normalize(value):
    """A comparable form: floats to 9 significant digits, NaN as text, arrays as tuples."""
    if value is None:
        return None
    if isinstance(value, float):
        return "NaN" if math.isnan(value) else float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return bytes(value)
    if isinstance(value, datetime.datetime) and value.tzinfo is not None:
        return value.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    return value


def duckdb_rows(tables_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    idx = [names.index(c) for c in columns]
    return sorted((tuple(normalize(r[i]) for i in idx) for r in rel.fetchall()), key=repr)


def spark_rows(df) -> list[tuple]:
    return sorted((tuple(normalize(v) for v in r) for r in df.collect()), key=repr)


def assert_same(df, tables_dir: str, sql: str) -> None:
    got = spark_rows(df)
    want = duckdb_rows(tables_dir, sql, df.columns)
    if got != want:
        extra = [r for r in got if r not in want][:3]
        missing = [r for r in want if r not in got][:3]
        raise AssertionError(f"{len(got)} rows vs {len(want)} expected; unexpected {extra}; missing {missing}")
