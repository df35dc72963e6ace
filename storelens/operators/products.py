"""Product revenue, basket value, monthly product mix, margin and cross-sell.

Items are aggregated per product before the product list is joined, so the join is between
two small per-product tables. The distinct order count per product is planned by Spark as an
aggregation on (product, order) first: a product that carries most items is spread over many
tasks by its order ids instead of landing in one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio, rounded_money_ratio
from storelens.functions.periods import period_start


def _per_product(items: DataFrame, with_cost: bool = False) -> DataFrame:
    aggs = [
        F.count_distinct("order_id").alias("orders_with_product"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("product_revenue"),
    ]
    if with_cost:
        aggs.append(F.sum("cogs_usd").cast(MONEY_TYPE).alias("product_cost"))
    return items.groupBy("product_id").agg(*aggs)


def _with_names(per_product: DataFrame, products: DataFrame) -> DataFrame:
    names = products.select("product_id", "product_name")
    return per_product.join(names, "product_id", "left")


def product_revenue(items: DataFrame, products: DataFrame) -> DataFrame:
    """Distinct orders and item revenue per sold product; unknown products keep a NULL name."""
    out = _with_names(_per_product(items), products)
    out = out.select("product_id", "product_name", "orders_with_product", "product_revenue")
    return out.orderBy(F.desc("product_revenue"), "product_id")


def product_revenue_per_order(items: DataFrame, products: DataFrame) -> DataFrame:
    """product_revenue plus item revenue per order containing the product (not per unit)."""
    out = product_revenue(items, products)
    return out.withColumn(
        "revenue_per_order_with_product", ratio("product_revenue", "orders_with_product")
    ).orderBy(F.desc("revenue_per_order_with_product"), "product_id")


def product_mix_trend(orders: DataFrame, items: DataFrame, grain: str = "month") -> DataFrame:
    """Each product's share of item revenue per period of order time, to 2 places.

    Items whose order is absent are left out. The period total is a window over the
    aggregated (period, product) rows, not a second pass over items.
    """
    order_period = orders.select("order_id", period_start("created_at", grain).alias(grain))
    joined = items.select("order_id", "product_id", "price_usd").join(order_period, "order_id", "inner")
    per_product = joined.groupBy(grain, "product_id").agg(F.sum("price_usd").cast(MONEY_TYPE).alias("product_revenue"))
    total = F.sum("product_revenue").over(Window.partitionBy(grain)).cast(MONEY_TYPE)
    return (
        per_product.withColumn("total_revenue", total)
        .withColumn("revenue_share", rounded_money_ratio("product_revenue", "total_revenue", 2))
        .orderBy(grain, F.desc_nulls_last("revenue_share"), "product_id")
    )


def product_margin(items: DataFrame, products: DataFrame, cost: str = "cogs_usd") -> DataFrame:
    """Volume against profit per product: orders, revenue, gross profit, margin rate (4 places)."""
    per_product = items.groupBy("product_id").agg(
        F.count_distinct("order_id").alias("orders_with_product"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("revenue"),
        F.sum(cost).cast(MONEY_TYPE).alias("cost"),
    )
    out = _with_names(per_product, products).select(
        "product_id",
        "product_name",
        "orders_with_product",
        "revenue",
        (F.col("revenue") - F.col("cost")).cast(MONEY_TYPE).alias("gross_profit"),
    )
    out = out.withColumn("margin_rate", rounded_money_ratio("gross_profit", "revenue", 4))
    return out.orderBy(F.desc("orders_with_product"), "product_id")



def product_cross_sell(orders: DataFrame, items: DataFrame) -> DataFrame:
    """How often each product is added to orders of each primary product.

    One row per (primary_product_id, cross_sell_product_id) that occurs: primary_orders (orders
    whose primary product it is), cross_sell_orders (those orders holding the cross-sell product
    as a non-primary item, each order once) and cross_sell_rate, their ratio. A product added
    again as a non-primary item of its own primary order counts as its own cross-sell.

    Non-primary items are first reduced to distinct (order, product) pairs, with a partial
    aggregate before the shuffle, so an order with very many items becomes at most one row per
    product before it meets the orders. Each item row yields at most one pair: the work grows
    with the items, never with pairs of items.
    """
    added = items.where(F.col("is_primary_item") == 0).select("order_id", "product_id").distinct()
    primary = orders.select("order_id", "primary_product_id")
    pairs = (
        added.join(primary, "order_id", "inner")
        .groupBy("primary_product_id", F.col("product_id").alias("cross_sell_product_id"))
        .agg(F.count(F.lit(1)).alias("cross_sell_orders"))
    )
    primary_orders = primary.groupBy("primary_product_id").agg(F.count(F.lit(1)).alias("primary_orders"))
    return (
        pairs.join(primary_orders, "primary_product_id", "inner")
        .select(
            "primary_product_id",
            "cross_sell_product_id",
            "primary_orders",
            "cross_sell_orders",
            ratio("cross_sell_orders", "primary_orders").alias("cross_sell_rate"),
        )
        .orderBy("primary_product_id", F.desc("cross_sell_orders"), "cross_sell_product_id")
    )

# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
PRODUCT_REVENUE_SQL = """
SELECT i.product_id, p.product_name,
       CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders_with_product,
       CAST(SUM(i.price_usd) AS DECIMAL(18,2)) AS product_revenue
FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
GROUP BY 1, 2
"""

PRODUCT_REVENUE_PER_ORDER_SQL = f"""
SELECT *, CAST(product_revenue AS DOUBLE) / orders_with_product AS revenue_per_order_with_product
FROM ({PRODUCT_REVENUE_SQL})
"""

PRODUCT_MIX_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', o.created_at) AS DATE) AS month, i.product_id,
         CAST(SUM(i.price_usd) AS DECIMAL(18,2)) AS product_revenue
  FROM order_items i JOIN store_orders o ON o.order_id = i.order_id
  GROUP BY 1, 2),
t AS (SELECT month, CAST(SUM(product_revenue) AS DECIMAL(18,2)) AS total_revenue FROM m GROUP BY 1)
SELECT m.month, m.product_id, m.product_revenue, t.total_revenue,
       CASE WHEN t.total_revenue = 0 THEN NULL
            ELSE sign(m.product_revenue) * sign(t.total_revenue)
                 * CAST((2 * abs(CAST(m.product_revenue * 100 AS HUGEINT)) * 100
                         + abs(CAST(t.total_revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(t.total_revenue * 100 AS HUGEINT))) AS DOUBLE) / 100 END AS revenue_share
FROM m JOIN t ON t.month = m.month
"""

PRODUCT_MARGIN_SQL = """
WITH g AS (
  SELECT i.product_id, p.product_name,
         CAST(COUNT(DISTINCT i.order_id) AS BIGINT) AS orders_with_product,
         CAST(SUM(i.price_usd) AS DECIMAL(18,2)) AS revenue,
         CAST(SUM(i.price_usd) - SUM(i.cogs_usd) AS DECIMAL(18,2)) AS gross_profit
  FROM order_items i LEFT JOIN products p ON p.product_id = i.product_id
  GROUP BY 1, 2)
SELECT *,
       CASE WHEN revenue = 0 THEN NULL
            ELSE sign(gross_profit) * sign(revenue)
                 * CAST((2 * abs(CAST(gross_profit * 100 AS HUGEINT)) * 10000 + abs(CAST(revenue * 100 AS HUGEINT)))
                        // (2 * abs(CAST(revenue * 100 AS HUGEINT))) AS DOUBLE) / 10000 END AS margin_rate
FROM g
"""

PRODUCT_CROSS_SELL_SQL = """
WITH added AS (SELECT DISTINCT order_id, product_id FROM order_items WHERE is_primary_item = 0),
p AS (SELECT primary_product_id, CAST(COUNT(*) AS BIGINT) AS primary_orders FROM store_orders GROUP BY 1)
SELECT o.primary_product_id, a.product_id AS cross_sell_product_id, p.primary_orders,
       CAST(COUNT(*) AS BIGINT) AS cross_sell_orders,
       CAST(COUNT(*) AS DOUBLE) / p.primary_orders AS cross_sell_rate
FROM added a JOIN store_orders o USING (order_id) JOIN p ON p.primary_product_id = o.primary_product_id
GROUP BY o.primary_product_id, a.product_id, p.primary_orders
"""
