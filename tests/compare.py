"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

import collections
import datetime as dt
import math
import os

import duckdb

TABLES = ["locations", "api_responses", "landed_files", "report_history", "csv_exports", "api_calls", "history_loads"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the tables registered as views, clocks in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 9) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall()]


def diff(spark_rows: list[tuple], duck_rows: list[tuple]) -> tuple[list, list]:
    """Rows only in Spark's result and rows only in DuckDB's (as multisets)."""
    a, b = collections.Counter(spark_rows), collections.Counter(duck_rows)
    return list((a - b).elements()), list((b - a).elements())
