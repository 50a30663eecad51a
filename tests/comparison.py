"""Order-insensitive comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb

INPUT_TABLES = ("activity_export", "export_files", "video_items", "channel_items", "sync_state",
                "category_list", "category_updates")


def duckdb_over(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with the input tables of ``root`` as views."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in INPUT_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{root}/{name}.parquet')")
    return con


def canonical(value):
    """A hashable, engine-neutral form of one value."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return float(f"{value:.9g}")
    if isinstance(value, decimal.Decimal):
        return float(f"{float(value):.9g}")
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.strftime("%Y-%m-%d %H:%M:%S.%f")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(canonical(v) for v in value.values())
    if isinstance(value, (list, tuple)):
        return tuple(canonical(v) for v in value)
    if hasattr(value, "asDict"):
        return tuple(canonical(v) for v in value.asDict().values())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in df.collect())


def duckdb_rows(con, sql: str) -> Counter:
    return Counter(tuple(canonical(v) for v in row) for row in con.execute(sql).fetchall())


def differences(spark_df, con, sql: str, limit: int = 5) -> str:
    """Empty when both sides hold the same rows; otherwise a short description."""
    left, right = spark_rows(spark_df), duckdb_rows(con, sql)
    if left == right:
        return ""
    only_spark = list((left - right).elements())[:limit]
    only_sql = list((right - left).elements())[:limit]
    return (f"spark {sum(left.values())} rows, sql {sum(right.values())} rows\n"
            f"only in spark: {only_spark}\nonly in sql: {only_sql}")
