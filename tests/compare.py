"""Helpers for comparing a Spark result with reference SQL run on DuckDB."""

from __future__ import annotations

import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

TABLES = ["ad_accounts", "report_catalog", "campaign_performance_report",
          "adgroup_performance_report", "ad_performance_report",
          "budget_performance_report", "keywords_performance_report",
          "search_query_performance_report"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every raw table of ``folder`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM "
                    f"read_parquet('{folder}/{table}.parquet')")
    return con


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value == value else value
    return value


def rows_of(records) -> Counter:
    return Counter(tuple(_norm(v) for v in row) for row in records)


def spark_rows(df) -> Counter:
    return rows_of(tuple(r) for r in df.collect())


def sql_rows(con, sql: str) -> Counter:
    return rows_of(con.execute(sql).fetchall())


def assert_same(df, con, sql: str) -> None:
    """Multiset equality of a Spark result and a SQL result, column order
    as in the Spark result."""
    got, want = spark_rows(df), sql_rows(con, sql)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]} extra {list(extra)[:2]}")
