"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import collections
import datetime as dt
import decimal
import os

import duckdb
import pytest

TABLES = ("persons", "employees", "departments", "posts", "allowed_posts", "person_san",
          "department_san", "post_san", "dir_entries")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root.rstrip("/")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every input table of ``folder`` as a view."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (dt.date, dt.datetime)):
        return v.isoformat()
    if isinstance(v, decimal.Decimal):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float) and v.is_integer():
        return int(v)
    if isinstance(v, bool):
        return v
    return v


def rows_of_spark(df) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in df.collect())


def rows_of_sql(con, sql: str) -> collections.Counter:
    return collections.Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())


def differences(spark_df, con, sql: str, limit: int = 5):
    """``(only in Spark, only in SQL)`` samples; both empty when the results agree."""
    cols = spark_df.columns
    sql_cols = [d[0] for d in con.execute(f"SELECT * FROM ({sql}) LIMIT 0").description]
    if [c.lower() for c in cols] != [c.lower() for c in sql_cols]:
        return [("columns", tuple(cols))], [("columns", tuple(sql_cols))]
    a = rows_of_spark(spark_df)
    b = rows_of_sql(con, sql)
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return only_a, only_b
