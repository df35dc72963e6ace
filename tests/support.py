"""Shared helpers for the tests: DuckDB views over a folder and order-free row comparison."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SHOP_TABLES = (
    "website_sessions",
    "website_pageviews",
    "store_orders",
    "order_items",
    "order_item_refunds",
    "products",
    "marketing_spend",
)


def data_dir() -> str:
    """The folder holding sf0.001, sf0.01, sf0.1 and odd, from TEST_DATA_DIR."""
    return os.environ["TEST_DATA_DIR"]


def duck_views(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with one view per shop table of `folder`."""
    con = duckdb.connect()
    for name in SHOP_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v + 0.0:.9g}")  # no negative zero
    if isinstance(v, (int, decimal.Decimal)):
        return (2, f"{float(v):.9g}") if isinstance(v, decimal.Decimal) and v != v.to_integral() else (2, str(int(v)))
    if isinstance(v, dt.datetime):
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalize(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def assert_same(spark_df, con: duckdb.DuckDBPyConnection, sql: str) -> None:
    scols, srows = spark_rows(spark_df)
    dcols, drows = duck_rows(con, sql)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    assert len(srows) == len(drows), f"row counts differ: {len(srows)} vs {len(drows)}"
    ns, nd = normalize(srows), normalize(drows)
    for a, b in zip(ns, nd):
        assert a == b, f"first differing row: spark {a} vs sql {b}"
