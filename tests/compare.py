"""Order-insensitive comparison of Spark results with DuckDB answers."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = (
    "genre_list", "movie_catalog", "movie_ratings", "movie_tags", "rating_feed",
    "landing_lines", "movie_factors", "user_factors",
)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        return round(value, digits)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(_norm(v, digits) for v in value.values())
    if hasattr(value, "asDict"):
        return tuple(_norm(v, digits) for v in value)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v, digits) for v in value)
    return value


def normalise(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in row) for row in rows]
    return sorted(out, key=repr)


def assert_same(spark_df, data_dir: str, sql: str, digits: int = 9) -> None:
    cols, expected = duckdb_rows(data_dir, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = normalise(spark_df.collect(), digits)
    want = normalise(expected, digits)
    assert len(got) == len(want), (len(got), len(want))
    if got != want:
        diff = [(g, w) for g, w in zip(got, want) if g != w][:5]
        raise AssertionError(f"rows differ, first differences: {diff}")
