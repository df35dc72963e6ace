"""Refunds and their effect on revenue.

Refund rows arrive with exact copies, and an item can be refunded more than once. Every
analysis removes the copies, then sums refunds per item (the item fact) before meeting items,
so an item refunded twice still counts once as sold. Per-channel views aggregate items per
order first and only then join orders and sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio, rounded_money_ratio, rounded_ratio
from storelens.functions.periods import period_start
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import distinct_refunds, item_fact, item_refund_rows


def refund_loss(items: DataFrame, refunds: DataFrame, as_written: bool = False) -> DataFrame:
    """One row: matched refunds, item revenue and the fraction lost to refunds (4 places).

    `as_written=True` reproduces the legacy query, which matched items to the refund's own
    id instead of the refunded item's id, so most refunds vanish from the total.
    """
    fact = item_refund_rows(items, refunds, "order_item_refund_id") if as_written else item_fact(items, refunds)
    totals = fact.agg(
        F.sum("refund_amount").cast(MONEY_TYPE).alias("total_refund_usd"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("total_item_revenue_usd"),
    )
    return totals.withColumn(
        "pct_revenue_lost_to_refunds",
        rounded_money_ratio("total_refund_usd", "total_item_revenue_usd", 4),
    )


def _item_rows(items: DataFrame, refunds: DataFrame, as_written: bool, keep=()) -> DataFrame:
    return item_refund_rows(items, refunds, keep=keep) if as_written else item_fact(items, refunds, keep=keep)


def refund_amount_by_product(items: DataFrame, refunds: DataFrame, as_written: bool = False) -> DataFrame:
    """Refunded against sold amount per product; NULL refund and rate when never refunded.

    `as_written=True` joins items to raw refund rows, so an item refunded twice counts twice in
    revenue, as the legacy query did.
    """
    per_product = _item_rows(items, refunds, as_written).groupBy("product_id").agg(
        F.sum("refund_amount").cast(MONEY_TYPE).alias("total_refund_usd"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("total_revenue_usd"),
    )
    return per_product.withColumn(
        "refund_rate", rounded_money_ratio("total_refund_usd", "total_revenue_usd", 4)
    ).orderBy(F.desc_nulls_first("refund_rate"), "product_id")


def refund_rate_by_product(items: DataFrame, refunds: DataFrame, as_written: bool = False) -> DataFrame:
    """Share of sold items refunded at least once, per product, to 4 places.

    `as_written=True` counts joined rows, so an item refunded twice counts twice as sold and
    twice as refunded, as the legacy query did.
    """
    per_product = _item_rows(items, refunds, as_written).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("is_refunded").cast("long").alias("items_refunded"),
    )
    out = per_product.withColumn("refund_rate", rounded_ratio("items_refunded", "items_sold", 4))
    return out.orderBy(F.desc("refund_rate"), "product_id")


def refund_trend(refunds: DataFrame, grain: str = "month") -> DataFrame:
    """Refunded amount per period of refund time, every refund counted once."""
    return (
        distinct_refunds(refunds)
        .select(period_start("created_at", grain).alias(grain), "refund_amount_usd")
        .groupBy(grain)
        .agg(F.sum("refund_amount_usd").cast(MONEY_TYPE).alias("refund_amount_usd"))
        .orderBy(grain)
    )


def net_revenue_trend(
    orders: DataFrame, refunds: DataFrame, grain: str = "month", keep_refund_only: bool = False
) -> DataFrame:
    """Order revenue per period less the refunds issued in that period.

    Periods come from orders; refunds in a period without orders are left out unless
    `keep_refund_only` is set, which adds them with zero gross revenue.
    """
    gross = (
        orders.select(period_start("created_at", grain).alias(grain), "price_usd")
        .groupBy(grain)
        .agg(F.sum("price_usd").cast(MONEY_TYPE).alias("gross_revenue"))
    )
    refunded = (
        distinct_refunds(refunds)
        .select(period_start("created_at", grain).alias(grain), "refund_amount_usd")
        .groupBy(grain)
        .agg(F.sum("refund_amount_usd").cast(MONEY_TYPE).alias("refunds"))
    )
    how = "full" if keep_refund_only else "left"
    joined = gross.join(refunded, grain, how)
    g = F.coalesce(F.col("gross_revenue"), F.lit(0).cast(MONEY_TYPE))
    r = F.coalesce(F.col("refunds"), F.lit(0).cast(MONEY_TYPE))
    return joined.select(
        grain,
        g.cast(MONEY_TYPE).alias("gross_revenue"),
        r.cast(MONEY_TYPE).alias("refunds"),
        (g - r).cast(MONEY_TYPE).alias("net_revenue"),
    ).orderBy(grain)


def _items_by_channel(
    sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame, as_written: bool = False
) -> DataFrame:
    """Per channel group: items sold, items refunded, gross item revenue and refunds.

    Items are reduced to one row per order before the order and session joins.
    """
    per_order = _item_rows(items, refunds, as_written).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items_sold"),
        F.sum("is_refunded").alias("items_refunded"),
        F.sum("price_usd").alias("gross_revenue"),
        F.sum("refund_amount").alias("refunds"),
    )
    order_sessions = orders.select("order_id", "website_session_id")
    narrow = sessions.select("website_session_id", channel_group_from_raw().alias("channel_group"))
    joined = per_order.join(order_sessions, "order_id", "inner").join(narrow, "website_session_id", "inner")
    return joined.groupBy("channel_group").agg(
        F.sum("items_sold").cast("long").alias("items_sold"),
        F.sum("items_refunded").cast("long").alias("items_refunded"),
        F.sum("gross_revenue").cast(MONEY_TYPE).alias("gross_revenue"),
        F.coalesce(F.sum("refunds"), F.lit(0)).cast(MONEY_TYPE).alias("refunds"),
    )


def refund_rate_by_channel(
    sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame, as_written: bool = False
) -> DataFrame:
    """Share of sold items refunded per channel group of the ordering session, unrounded.

    `as_written=True` counts item-refund rows as the legacy query did (see
    `refund_rate_by_product`).
    """
    per_channel = _items_by_channel(sessions, orders, items, refunds, as_written)
    return per_channel.select(
        "channel_group",
        "items_sold",
        "items_refunded",
        ratio("items_refunded", "items_sold").alias("refund_rate"),
    ).orderBy(F.desc("refund_rate"), "channel_group")


def net_revenue_by_channel(sessions: DataFrame, orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Gross item revenue, refunds, net revenue and refund share per channel group."""
    per_channel = _items_by_channel(sessions, orders, items, refunds)
    return per_channel.select(
        "channel_group",
        "gross_revenue",
        "refunds",
        (F.col("gross_revenue") - F.col("refunds")).cast(MONEY_TYPE).alias("net_revenue"),
        ratio("refunds", "gross_revenue").alias("refund_share"),
    ).orderBy(F.desc("net_revenue"), "channel_group")


def product_refund_trend(items: DataFrame, refunds: DataFrame, grain: str = "month") -> DataFrame:
    """Per period of sale and product: items sold, refunded, refund amount and item refund rate."""
    fact = item_fact(items, refunds, keep=["created_at"])
    per_cell = (
        fact.select(period_start("created_at", grain).alias(grain), "product_id", "is_refunded", "refund_amount")
        .groupBy(grain, "product_id")
        .agg(
            F.count(F.lit(1)).alias("items_sold"),
            F.sum("is_refunded").cast("long").alias("items_refunded"),
            F.coalesce(F.sum("refund_amount"), F.lit(0)).cast(MONEY_TYPE).alias("refund_amount_usd"),
        )
    )
    out = per_cell.withColumn("refund_rate", rounded_ratio("items_refunded", "items_sold", 4))
    return out.orderBy(grain, "product_id")


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
def _round_sql(num: str, den: str, places: int) -> str:
    scale = 10**places
    return (
        f"CASE WHEN ({den}) = 0 THEN NULL ELSE sign({num}) * sign({den}) * "
        f"CAST((2 * abs(CAST({num} AS HUGEINT)) * {scale} + abs(CAST({den} AS HUGEINT))) "
        f"// (2 * abs(CAST({den} AS HUGEINT))) AS DOUBLE) / {scale} END"
    )


_DISTINCT_REFUNDS = "(SELECT DISTINCT * FROM order_item_refunds)"

REFUND_LOSS_SQL = f"""
WITH r AS (SELECT CAST(SUM(r.refund_amount_usd) AS DECIMAL(18,2)) AS total_refund_usd
           FROM {_DISTINCT_REFUNDS} r WHERE r.order_item_id IN (SELECT order_item_id FROM order_items)),
i AS (SELECT CAST(SUM(price_usd) AS DECIMAL(18,2)) AS total_item_revenue_usd FROM order_items)
SELECT total_refund_usd, total_item_revenue_usd,
       {_round_sql('total_refund_usd * 100', 'total_item_revenue_usd * 100', 4)} AS pct_revenue_lost_to_refunds
FROM r, i
"""

_ITEM_FACT = f"""
(SELECT i.*, r.refund_amount, r.order_item_id IS NOT NULL AS refunded
 FROM order_items i
 LEFT JOIN (SELECT order_item_id, SUM(refund_amount_usd) AS refund_amount FROM {_DISTINCT_REFUNDS}
            GROUP BY 1) r ON r.order_item_id = i.order_item_id)
"""

REFUND_AMOUNT_BY_PRODUCT_SQL = f"""
WITH g AS (SELECT product_id, CAST(SUM(refund_amount) AS DECIMAL(18,2)) AS total_refund_usd,
                  CAST(SUM(price_usd) AS DECIMAL(18,2)) AS total_revenue_usd
           FROM {_ITEM_FACT} GROUP BY 1)
SELECT *, {_round_sql('total_refund_usd * 100', 'total_revenue_usd * 100', 4)} AS refund_rate FROM g
"""

REFUND_RATE_BY_PRODUCT_SQL = f"""
WITH g AS (SELECT i.product_id, CAST(COUNT(DISTINCT i.order_item_id) AS BIGINT) AS items_sold,
                  CAST(COUNT(DISTINCT r.order_item_id) AS BIGINT) AS items_refunded
           FROM order_items i LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
           GROUP BY 1)
SELECT *, {_round_sql('items_refunded', 'items_sold', 4)} AS refund_rate FROM g
"""

REFUND_TREND_SQL = f"""
SELECT CAST(date_trunc('month', created_at) AS DATE) AS month,
       CAST(SUM(refund_amount_usd) AS DECIMAL(18,2)) AS refund_amount_usd
FROM {_DISTINCT_REFUNDS} GROUP BY 1
"""

NET_REVENUE_TREND_SQL = f"""
WITH g AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(price_usd) AS gross
           FROM store_orders GROUP BY 1),
r AS (SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, SUM(refund_amount_usd) AS refunds
      FROM {_DISTINCT_REFUNDS} GROUP BY 1)
SELECT g.month, CAST(g.gross AS DECIMAL(18,2)) AS gross_revenue,
       CAST(COALESCE(r.refunds, 0) AS DECIMAL(18,2)) AS refunds,
       CAST(g.gross - COALESCE(r.refunds, 0) AS DECIMAL(18,2)) AS net_revenue
FROM g LEFT JOIN r ON r.month = g.month
"""

_CHANNEL_CASE = """
    CASE
      WHEN s.utm_source IS NULL OR s.utm_source IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
           OR s.utm_source = 'direct' THEN 'direct'
      WHEN s.utm_source IN ('gsearch', 'bsearch') THEN 'paid_search'
      WHEN s.utm_source = 'socialbook' THEN 'paid_social'
      ELSE 'other'
    END"""

REFUND_RATE_BY_CHANNEL_SQL = f"""
SELECT {_CHANNEL_CASE} AS channel_group,
       CAST(COUNT(DISTINCT i.order_item_id) AS BIGINT) AS items_sold,
       CAST(COUNT(DISTINCT r.order_item_id) AS BIGINT) AS items_refunded,
       CAST(COUNT(DISTINCT r.order_item_id) AS DOUBLE) / COUNT(DISTINCT i.order_item_id) AS refund_rate
FROM order_items i
JOIN store_orders o ON o.order_id = i.order_id
JOIN website_sessions s ON s.website_session_id = o.website_session_id
LEFT JOIN order_item_refunds r ON r.order_item_id = i.order_item_id
GROUP BY 1
"""

NET_REVENUE_BY_CHANNEL_SQL = f"""
WITH g AS (
  SELECT {_CHANNEL_CASE} AS channel_group, SUM(f.price_usd) AS gross, COALESCE(SUM(f.refund_amount), 0) AS refunds
  FROM {_ITEM_FACT} f
  JOIN store_orders o ON o.order_id = f.order_id
  JOIN website_sessions s ON s.website_session_id = o.website_session_id
  GROUP BY 1)
SELECT channel_group, CAST(gross AS DECIMAL(18,2)) AS gross_revenue, CAST(refunds AS DECIMAL(18,2)) AS refunds,
       CAST(gross - refunds AS DECIMAL(18,2)) AS net_revenue,
       CAST(refunds AS DOUBLE) / NULLIF(CAST(gross AS DOUBLE), 0) AS refund_share
FROM g
"""

PRODUCT_REFUND_TREND_SQL = f"""
WITH g AS (
  SELECT CAST(date_trunc('month', created_at) AS DATE) AS month, product_id,
         CAST(COUNT(*) AS BIGINT) AS items_sold,
         CAST(SUM(CASE WHEN refunded THEN 1 ELSE 0 END) AS BIGINT) AS items_refunded,
         CAST(COALESCE(SUM(refund_amount), 0) AS DECIMAL(18,2)) AS refund_amount_usd
  FROM {_ITEM_FACT} GROUP BY 1, 2)
SELECT *, {_round_sql('items_refunded', 'items_sold', 4)} AS refund_rate FROM g
"""
