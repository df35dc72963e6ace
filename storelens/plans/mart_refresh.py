"""Keeping the session mart current: only the months that new and late rows touch are rebuilt.

The mart is stored by month. A new row touches the month of the session it leads to: page views
and orders name their session, items lead there through their order, refunds through their item.
The links may run over rows of any load.
"""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import month_of
from storelens.plans.session_mart import session_rows, spread_by_session
from storelens.sources.tables import ShopTables


def publish_monthly_mart(shop: ShopTables, path: str) -> None:
    """Write the whole mart to `path`, one folder per month, replacing an earlier one."""
    # One writer per month and slice of sessions, so that a large month has several files, of one month each.
    _by_month(session_rows(shop)).write.mode("overwrite").partitionBy("month").parquet(path)


def touched_months(shop: ShopTables, new: ShopTables) -> DataFrame:
    """month: the months of the sessions that the rows of `new` lead to; `shop` has all rows, the new ones too."""
    items = new.order_items.select("order_id").unionByName(
        shop.order_items.join(new.order_item_refunds.select("order_item_id"), "order_item_id", "left_semi").select("order_id")
    )
    through_orders = shop.store_orders.join(items, "order_id", "left_semi")
    sources = (new.website_sessions, new.website_pageviews, new.store_orders, through_orders)
    touched = reduce(DataFrame.unionByName, [rows.select("website_session_id") for rows in sources]).distinct()
    return shop.website_sessions.join(touched, "website_session_id", "left_semi").select(month_of("created_at").alias("month")).distinct()


def refresh_monthly_mart(shop: ShopTables, new: ShopTables, path: str) -> list:
    """Rebuild the months that `new` touches in the mart at `path`, and return them.

    `shop` has all rows, the new ones too. The files of all other months stay as they are. A month
    is replaced as a whole when its rows are complete, so a rerun after a stop gives the same table.
    """
    months = sorted(row["month"] for row in touched_months(shop, new).collect())
    if months:
        sessions = shop.website_sessions.where(month_of("created_at").isin(months))
        ids = spread_by_session(sessions.select("website_session_id"))
        own = lambda rows: rows.join(ids, "website_session_id", "left_semi")
        affected = replace(
            shop, website_sessions=sessions, website_pageviews=own(shop.website_pageviews), store_orders=own(shop.store_orders)
        )
        writer = _by_month(session_rows(affected)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("month").parquet(path)
    return months


def _by_month(rows: DataFrame) -> DataFrame:
    return rows.repartition("month", F.pmod("website_session_id", F.lit(8)))


def monthly_totals(mart: DataFrame) -> DataFrame:
    """month, sessions, pageviews, revenue and refunds of a stored mart."""
    return mart.groupBy("month").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("pageviews").alias("pageviews"),
        *(F.sum(c).cast("decimal(18,2)").alias(c) for c in ("revenue", "refunds")),
    )
