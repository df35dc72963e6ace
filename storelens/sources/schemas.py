"""Declared schemas of the six raw shop tables and of the ad spend ledger.

Money is decimal(10,2) as the shop writes it; analyses widen sums to decimal(18,2). Timestamps
carry no zone. Extra columns in a source are passed through by the readers.
"""

from __future__ import annotations

from pyspark.sql import types as T

TS = T.TimestampNTZType()
MONEY = T.DecimalType(10, 2)

WEBSITE_SESSIONS = T.StructType(
    [
        T.StructField("website_session_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("user_id", T.LongType()),
        T.StructField("is_repeat_session", T.IntegerType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("device_type", T.StringType()),
        T.StructField("http_referer", T.StringType()),
    ]
)

WEBSITE_PAGEVIEWS = T.StructType(
    [
        T.StructField("website_pageview_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("pageview_url", T.StringType()),
    ]
)

STORE_ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("website_session_id", T.LongType()),
        T.StructField("user_id", T.LongType()),
        T.StructField("primary_product_id", T.LongType()),
        T.StructField("items_purchased", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("is_primary_item", T.IntegerType()),
        T.StructField("price_usd", MONEY),
        T.StructField("cogs_usd", MONEY),
    ]
)

ORDER_ITEM_REFUNDS = T.StructType(
    [
        T.StructField("order_item_refund_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("refund_amount_usd", MONEY),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("created_at", TS),
        T.StructField("product_name", T.StringType()),
    ]
)

MARKETING_SPEND = T.StructType(
    [
        T.StructField("marketing_spend_id", T.LongType()),
        T.StructField("spend_date", T.DateType()),
        T.StructField("utm_source", T.StringType()),
        T.StructField("utm_campaign", T.StringType()),
        T.StructField("utm_content", T.StringType()),
        T.StructField("spend_usd", MONEY),
    ]
)

# Table name -> (schema, primary key column).
SHOP_TABLES: dict[str, tuple[T.StructType, str]] = {
    "website_sessions": (WEBSITE_SESSIONS, "website_session_id"),
    "website_pageviews": (WEBSITE_PAGEVIEWS, "website_pageview_id"),
    "store_orders": (STORE_ORDERS, "order_id"),
    "order_items": (ORDER_ITEMS, "order_item_id"),
    "order_item_refunds": (ORDER_ITEM_REFUNDS, "order_item_refund_id"),
    "products": (PRODUCTS, "product_id"),
}
