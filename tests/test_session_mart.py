"""Page views, orders and refunds that the session mart has to leave out."""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark.sql import functions as F
from support import duck_views

from storelens.plans.session_mart import build_session_mart
from storelens.sources.tables import read_shop_tables

LEFT_OUT = """
WITH known AS (SELECT website_session_id FROM website_sessions WHERE website_session_id % 7 <> 0),
orders AS (SELECT * FROM store_orders WHERE order_id % 5 <> 0), items AS (SELECT * FROM order_items WHERE order_item_id % 3 <> 0)
SELECT (SELECT COUNT(DISTINCT website_pageview_id) FROM website_pageviews WHERE website_session_id NOT IN (FROM known)) AS pageviews,
       (SELECT COUNT(*) FROM orders WHERE website_session_id NOT IN (FROM known)) AS orders,
       (SELECT COUNT(DISTINCT order_item_refund_id) FROM order_item_refunds WHERE order_item_id NOT IN (
          SELECT order_item_id FROM items JOIN orders USING (order_id) WHERE website_session_id IN (FROM known))) AS refunds
"""


def test_counts_all_kinds_of_left_out_rows(spark, data_dir, tmp_path):
    """Some sessions, orders and items are taken away, so that their rows lead nowhere."""
    folder = os.path.join(data_dir, "sf0.01")
    shop = read_shop_tables(spark, folder)
    shop = replace(
        shop,
        website_sessions=shop.website_sessions.where(F.col("website_session_id") % 7 != 0),
        store_orders=shop.store_orders.where(F.col("order_id") % 5 != 0),
        order_items=shop.order_items.where(F.col("order_item_id") % 3 != 0),
    )
    mart = build_session_mart(shop, str(tmp_path))
    expected = duck_views(folder).sql(LEFT_OUT)
    assert {r["kind"]: r["left_out"] for r in mart.left_out.collect()} == dict(zip(expected.columns, expected.fetchall()[0]))
    assert mart.left_out.where("left_out = 0").count() == 0
    assert mart.sessions.count() == shop.website_sessions.count()
