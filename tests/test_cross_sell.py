"""Product cross-sell on small hand-built orders and items with odd rows."""

from __future__ import annotations

from pyspark.sql import types as T

from storelens.operators import products

ORDERS = T.StructType(
    [T.StructField("order_id", T.LongType()), T.StructField("primary_product_id", T.LongType())]
)
ITEMS = T.StructType(
    [
        T.StructField("order_item_id", T.LongType()),
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("is_primary_item", T.IntegerType()),
    ]
)


def test_cross_sell_counts_each_order_once(spark):
    orders = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (13, 2)], ORDERS)
    items = spark.createDataFrame(
        [
            (1, 10, 1, 1),
            (2, 10, 2, 0),
            (3, 10, 2, 0),  # the same product added twice to one order
            (4, 10, 3, 0),
            (5, 11, 1, 1),
            (6, 11, 3, 0),
            (7, 12, 1, 1),  # an order with no added product
            (8, 13, 2, 1),
            (9, 13, 1, 0),
            (10, 99, 3, 0),  # item of an order that is absent
        ],
        ITEMS,
    )
    got = [tuple(r) for r in products.product_cross_sell(orders, items).collect()]
    assert got == [
        (1, 3, 3, 2, 2 / 3),
        (1, 2, 3, 1, 1 / 3),
        (2, 1, 1, 1, 1.0),
    ]
