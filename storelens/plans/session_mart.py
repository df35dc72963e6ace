"""The session mart: one wide row per visit with its page views, orders and refunds.

Every child table is summed to its parent's key before it is joined: refunds to items, to orders,
to sessions. So all joins are one to one, whatever share of the rows one session holds.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE
from storelens.functions.periods import month_of
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import distinct_refunds, refunds_per_item
from storelens.session import new_work_folder
from storelens.sources.publish import publish_tables
from storelens.sources.tables import ShopTables

MART, LEFT_OUT = "session_mart", "session_mart_left_out"


@dataclass(frozen=True)
class SessionMart:
    """The published mart, and how many page views, orders and refunds belong to none of its visits."""

    sessions: DataFrame
    left_out: DataFrame


def spread_by_session(rows: DataFrame) -> DataFrame:
    """The rows in a fixed number of partitions, which Spark doesn't merge into few large ones.

    Steps by session that follow, which sort their rows, keep these partitions.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "website_session_id")


def _views(pageviews: DataFrame) -> DataFrame:
    first = F.min(F.struct("created_at", "website_pageview_id", "pageview_url"))
    return spread_by_session(pageviews).groupBy("website_session_id").agg(
        F.count_distinct("website_pageview_id").alias("pageviews"), first.alias("first_view")
    )


def _sales(shop: ShopTables) -> DataFrame:
    """Orders, money and refunds per session id, known or not."""
    per_order = (
        shop.order_items.select("order_item_id", "order_id")
        .join(refunds_per_item(shop.order_item_refunds), "order_item_id")
        .groupBy("order_id")
        .agg(F.sum("refund_amount").alias("refunds"), F.sum("refund_count").alias("refund_count"))
    )
    return shop.store_orders.join(per_order, "order_id", "left").groupBy("website_session_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("price_usd").alias("revenue"),
        F.sum("cogs_usd").alias("cost"),
        F.sum("refunds").alias("refunds"),
        F.sum("refund_count").alias("refund_count"),
    )


def session_activity(shop: ShopTables) -> DataFrame:
    """What each session id did, one row per id that page views or orders name, known or not."""
    return _views(shop.website_pageviews).join(_sales(shop), "website_session_id", "full")


def session_rows(shop: ShopTables, activity: DataFrame | None = None) -> DataFrame:
    """One row per session, with or without page views and orders; sums are 0 over nothing.

    `activity` is the shop's `session_activity`, if it is stored already.
    """
    money = lambda c: F.coalesce(c, F.lit(0)).cast(MONEY_TYPE)
    count = lambda c: F.coalesce(c, F.lit(0)).cast("long")
    activity = session_activity(shop) if activity is None else activity
    return shop.website_sessions.join(activity, "website_session_id", "left").select(
        "website_session_id",
        month_of("created_at").alias("month"),
        channel_group_from_raw().alias("channel_group"),
        "device_type",
        count("pageviews").alias("pageviews"),
        F.col("first_view.pageview_url").alias("landing_page"),
        count("orders").alias("orders"),
        money("revenue").alias("revenue"),
        (money("revenue") - money("cost")).cast(MONEY_TYPE).alias("gross_profit"),
        money("refunds").alias("refunds"),
    )


def left_out_rows(shop: ShopTables, activity: DataFrame) -> DataFrame:
    """kind and left_out: distinct page views, orders and refunds that lead to no session."""
    known = shop.website_sessions.select("website_session_id", F.lit(True).alias("known")).distinct()
    total = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long")
    astray = F.col("known").isNull()
    sums = activity.join(known, "website_session_id", "left").agg(
        total(F.when(astray, F.col("pageviews"))).alias("pageviews"),
        total(F.when(astray, F.col("orders"))).alias("orders"),
        total(F.when(~astray, F.col("refund_count"))).alias("refunds_kept"),
    )
    # Refunds also go astray when their item or its order is missing, so they are those not kept.
    refunds = distinct_refunds(shop.order_item_refunds).agg(F.count(F.lit(1)).alias("refunds"))
    kinds = {"pageviews": F.col("pageviews"), "orders": F.col("orders"), "refunds": F.col("refunds") - F.col("refunds_kept")}
    rows = F.array(*[F.struct(F.lit(kind).alias("kind"), n.alias("left_out")) for kind, n in kinds.items()])
    return sums.crossJoin(refunds).select(F.inline(rows))  # one row each


def build_session_mart(shop: ShopTables, target: str) -> SessionMart:
    """Write the mart and the counts of left-out rows under `target`, replacing earlier ones.

    Both are written whole, so a rerun after a stop leaves the same tables. Page views and orders
    are summed per session once, into a table below the session's shared folder that both read.
    """
    spark = shop.website_sessions.sparkSession
    folder, summed = new_work_folder(spark, "session-activity"), session_activity(shop)
    summed.write.parquet(folder)
    activity = spark.read.schema(summed.schema).parquet(folder)
    publish_tables({MART: session_rows(shop, activity), LEFT_OUT: left_out_rows(shop, activity)}, target, drop=())
    read = lambda name: spark.read.parquet(f"{target.rstrip('/')}/{name}")
    return SessionMart(read(MART), read(LEFT_OUT))


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
SESSION_MART_SQL = """
WITH views AS (
  SELECT website_session_id AS id, COUNT(DISTINCT website_pageview_id) AS n,
         arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
  FROM website_pageviews GROUP BY 1
), back AS (
  SELECT o.website_session_id AS id, SUM(r.refund_amount_usd) AS refunds
  FROM (SELECT DISTINCT * FROM order_item_refunds) r JOIN order_items i USING (order_item_id)
  JOIN store_orders o ON o.order_id = i.order_id GROUP BY 1
), bought AS (
  SELECT website_session_id AS id, COUNT(*) AS orders, SUM(price_usd) AS revenue, SUM(price_usd - cogs_usd) AS profit
  FROM store_orders GROUP BY 1
)
SELECT website_session_id, date_trunc('month', created_at)::DATE AS month,
       CASE WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN utm_source = 'socialbook' THEN 'paid_social'
            WHEN COALESCE(utm_source, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct'
            ELSE 'other' END AS channel_group,
       device_type, COALESCE(v.n, 0) AS pageviews, v.landing_page, COALESCE(b.orders, 0) AS orders,
       COALESCE(b.revenue, 0)::DECIMAL(18,2) AS revenue, COALESCE(b.profit, 0)::DECIMAL(18,2) AS gross_profit,
       COALESCE(back.refunds, 0)::DECIMAL(18,2) AS refunds
FROM website_sessions s LEFT JOIN views v ON v.id = website_session_id LEFT JOIN bought b ON b.id = website_session_id
LEFT JOIN back ON back.id = website_session_id
"""
