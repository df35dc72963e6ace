"""Headline figures for an executive view, and ad hoc SQL over the shop tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio


def executive_kpis(sessions: DataFrame, orders: DataFrame, items: DataFrame) -> DataFrame:
    """One row: sessions, orders, revenue, conversion, revenue per session, item gross profit.

    The three tables are stacked as narrow rows and summed by one aggregation, so each scan
    folds into a partial aggregate in its own tasks and only one row per task is shuffled.
    """
    session_rows = sessions.select(F.lit(1).alias("session_row"))
    order_rows = orders.select(F.lit(1).alias("order_row"), F.col("price_usd").alias("order_price"))
    item_rows = items.select((F.col("price_usd") - F.col("cogs_usd")).alias("item_profit"))
    rows = session_rows.unionByName(order_rows, allowMissingColumns=True).unionByName(
        item_rows, allowMissingColumns=True
    )
    totals = rows.agg(
        F.count("session_row").alias("sessions"),
        F.count("order_row").alias("orders"),
        F.sum("order_price").cast(MONEY_TYPE).alias("revenue"),
        F.sum("item_profit").cast(MONEY_TYPE).alias("gross_profit"),
    )
    return totals.select(
        "sessions",
        "orders",
        "revenue",
        ratio("orders", "sessions").alias("conversion_rate"),
        ratio("revenue", "sessions").alias("revenue_per_session"),
        "gross_profit",
    )


def register_views(tables: Mapping[str, DataFrame]) -> None:
    """Register DataFrames as temporary views under their names, for ad hoc `spark.sql`."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
EXECUTIVE_KPIS_SQL = """
WITH s AS (SELECT CAST(COUNT(*) AS BIGINT) AS sessions FROM website_sessions),
o AS (SELECT CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(price_usd) AS DECIMAL(18,2)) AS revenue FROM store_orders),
i AS (SELECT CAST(SUM(price_usd - cogs_usd) AS DECIMAL(18,2)) AS gross_profit FROM order_items)
SELECT sessions, orders, revenue,
       CAST(orders AS DOUBLE) / NULLIF(sessions, 0) AS conversion_rate,
       CAST(revenue AS DOUBLE) / NULLIF(sessions, 0) AS revenue_per_session,
       gross_profit
FROM s, o, i
"""
