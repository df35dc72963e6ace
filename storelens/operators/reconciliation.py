"""Auditing orders against their items and refunds, since analyses take revenue from both."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE

FLAGS = ("missing_order", "price_differs", "cost_differs", "count_differs", "over_refunded")


def reconcile_order_records(orders: DataFrame, items: DataFrame, refunds: DataFrame) -> DataFrame:
    """Every order id whose records disagree, with what was found and a flag per kind of fault.

    missing_order: items or refunds name an order that does not exist. price_differs, cost_differs,
    count_differs: the order disagrees with the sum of its items; false without an order.
    over_refunded: an item got back more than its price in that order.
    """
    sold = items.select(
        "order_id", "order_item_id", F.col("price_usd").alias("price"), F.col("cogs_usd").alias("cost"), F.lit(1).alias("item")
    )
    returned = refunds.dropDuplicates(["order_item_refund_id"]).select(
        "order_id", "order_item_id", F.col("refund_amount_usd").alias("refund")
    )
    zero = F.lit(0).cast(MONEY_TYPE)
    total = lambda c: F.coalesce(F.sum(c), zero).cast(MONEY_TYPE)
    per_item = (
        sold.unionByName(returned, allowMissingColumns=True)
        .groupBy("order_id", "order_item_id")
        .agg(total("price").alias("price"), total("cost").alias("cost"), F.count("item").alias("items"), total("refund").alias("refund"))
    )
    per_order = per_item.groupBy("order_id").agg(
        total("price").alias("price"),
        total("cost").alias("cost"),
        F.sum("items").alias("items"),
        total("refund").alias("refund"),
        F.bool_or(F.col("refund") > F.col("price")).alias("over_refunded"),
    )
    known = orders.select("order_id", F.lit(True).alias("known"), "price_usd", "cogs_usd", "items_purchased")
    found = {"item_price": F.coalesce("price", zero), "item_cost": F.coalesce("cost", zero), "items_found": F.coalesce("items", F.lit(0))}
    differs = lambda stated, counted: F.col("known").isNotNull() & ~F.col(stated).eqNullSafe(F.col(counted))
    return (
        known.join(per_order, "order_id", "full")
        .withColumns(found)
        .select(
            "order_id",
            F.col("price_usd").cast(MONEY_TYPE).alias("order_price"),
            "item_price",
            F.col("items_found").cast("long").alias("items_found"),
            F.coalesce("refund", zero).alias("refunds"),
            F.col("known").isNull().alias("missing_order"),
            differs("price_usd", "item_price").alias("price_differs"),
            differs("cogs_usd", "item_cost").alias("cost_differs"),
            differs("items_purchased", "items_found").alias("count_differs"),
            F.coalesce("over_refunded", F.lit(False)).alias("over_refunded"),
        )
        .where(" or ".join(FLAGS))
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
RECONCILE_ORDER_RECORDS_SQL = """
WITH back AS (SELECT DISTINCT ON (order_item_refund_id) * FROM order_item_refunds),
ids AS (SELECT order_id FROM store_orders UNION SELECT order_id FROM order_items UNION SELECT order_id FROM back),
audit AS (
  SELECT ids.order_id, o.price_usd::DECIMAL(18,2) AS order_price,
         COALESCE((SELECT SUM(price_usd) FROM order_items i WHERE i.order_id = ids.order_id), 0)::DECIMAL(18,2) AS item_price,
         (SELECT COUNT(*) FROM order_items i WHERE i.order_id = ids.order_id) AS items_found,
         COALESCE((SELECT SUM(refund_amount_usd) FROM back b WHERE b.order_id = ids.order_id), 0)::DECIMAL(18,2) AS refunds,
         o.order_id IS NULL AS missing_order,
         COALESCE((SELECT SUM(cogs_usd) FROM order_items i WHERE i.order_id = ids.order_id), 0) AS item_cost,
         o.cogs_usd, o.items_purchased
  FROM ids LEFT JOIN store_orders o USING (order_id)
), too_much AS (
  SELECT DISTINCT b.order_id FROM (SELECT order_id, order_item_id, SUM(refund_amount_usd) AS got FROM back GROUP BY ALL) b
  LEFT JOIN order_items i ON i.order_id = b.order_id AND i.order_item_id = b.order_item_id
  WHERE got > COALESCE(i.price_usd, 0)
), flags AS (
  SELECT order_id, order_price, item_price, items_found, refunds, missing_order,
         NOT missing_order AND order_price <> item_price AS price_differs,
         NOT missing_order AND cogs_usd <> item_cost AS cost_differs,
         NOT missing_order AND items_purchased <> items_found AS count_differs,
         order_id IN (SELECT order_id FROM too_much) AS over_refunded
  FROM audit
)
SELECT * REPLACE (COALESCE(price_differs, FALSE) AS price_differs, COALESCE(cost_differs, FALSE) AS cost_differs,
                  COALESCE(count_differs, FALSE) AS count_differs)
FROM flags WHERE missing_order OR price_differs OR cost_differs OR count_differs OR over_refunded
"""
