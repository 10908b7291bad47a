"""Compare a Spark result with DuckDB running reference SQL over the same files."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from usagepulse.sources.schemas import SCHEMAS


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def _norm(value):
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value
    if isinstance(value, float):
        if math.isinf(value) or math.isnan(value):
            return value
        return round(value, 6)
    if isinstance(value, dict):
        return tuple(sorted(value.items()))
    return value


def _key(row):
    return tuple((v is None, str(type(v)), v) if not isinstance(v, tuple) else (False, "t", v)
                 for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(root: str, sql: str) -> list[tuple]:
    rows = duck(root).execute(sql).fetchall()
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, root: str, sql: str) -> None:
    got = rows_of_spark(df)
    want = rows_of_sql(root, sql)
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    for g, w in zip(got, want):
        assert g == w, f"{g} != {w}"
