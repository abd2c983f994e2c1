"""Comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("registrations", "landing_files", "audit_ledger", "movies", "reviews", "user_profiles", "file_versions", "version_rows")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(value):
    """A hashable, engine-neutral form of one value."""
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return float(f"{value:.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, Row):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((norm(k), norm(v)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    return value


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(norm(v) for v in r) for r in df.collect()]


def sql_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    return cols, [tuple(norm(v) for v in r) for r in rel.fetchall()]


def assert_same(df: DataFrame, data_dir: str, sql: str, ordered: bool = False) -> None:
    cols, expected = sql_rows(data_dir, sql)
    got = spark_rows(df)
    assert list(df.columns) == list(cols), (df.columns, cols)
    if ordered:
        assert got == expected
    else:
        missing = Counter(expected) - Counter(got)
        extra = Counter(got) - Counter(expected)
        assert not missing and not extra, (
            f"missing {list(missing.items())[:5]} extra {list(extra.items())[:5]}"
        )


def canon(value):
    """Nested values compared by content: records and maps by key, lists in order."""
    if isinstance(value, Row):
        value = value.asDict(recursive=True)
    if isinstance(value, dict):
        return tuple(sorted(((k, canon(v)) for k, v in value.items()), key=repr))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v) for v in value)
    return norm(value)


def assert_same_nested(df: DataFrame, data_dir: str, sql: str) -> None:
    con = duck(data_dir)
    rel = con.sql(sql)
    cols = rel.columns
    expected = Counter(canon(dict(zip(cols, r))) for r in rel.fetchall())
    got = Counter(canon(r.asDict(recursive=True)) for r in df.collect())
    assert list(df.columns) == list(cols), (df.columns, cols)
    missing, extra = expected - got, got - expected
    assert not missing and not extra, (
        f"missing {list(missing.items())[:2]} extra {list(extra.items())[:2]}"
    )
