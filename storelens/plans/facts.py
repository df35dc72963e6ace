"""Shared facts that most analyses start from.

Facts aggregate the child table to its join key *before* the join. A session's page views or an
order's items are never joined row by row to their parent, so a hot key (one session holding a
tenth of all page views, one product holding most items) is collapsed by map-side partial
aggregation instead of landing whole in one join task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio

# Purchase funnel: step name -> the exact page URLs that count as reaching it.
FUNNEL_STEPS: dict[str, tuple[str, ...]] = {
    "product": ("/products",),
    "cart": ("/cart",),
    "checkout": ("/shipping", "/billing", "/checkout"),
    "thankyou": ("/thank-you-for-your-order",),
}


def orders_per_session(orders: DataFrame) -> DataFrame:
    """website_session_id, orders, revenue: each session's order count and exact revenue.

    Order ids are distinct within the order table, so a count equals a distinct count; the
    per-session pre-aggregation keeps the later join one-to-one.
    """
    return orders.groupBy("website_session_id").agg(
        F.count("order_id").alias("orders"),
        F.sum("price_usd").cast(MONEY_TYPE).alias("revenue"),
    )


def session_fact(sessions: DataFrame, orders: DataFrame, keep: Sequence[str]) -> DataFrame:
    """Sessions (with the columns in `keep`) and their orders and revenue, 0 where none.

    Orders whose session is absent fall away in the left join.
    """
    per_session = orders_per_session(orders)
    base = sessions.select("website_session_id", *[c for c in keep if c != "website_session_id"])
    return base.join(per_session, "website_session_id", "left").select(
        *base.columns,
        F.coalesce(F.col("orders"), F.lit(0).cast("long")).alias("orders"),
        F.coalesce(F.col("revenue"), F.lit(0).cast(MONEY_TYPE)).alias("revenue"),
    )


def scorecard(fact: DataFrame, by: Sequence[str]) -> DataFrame:
    """sessions, orders, revenue, conversion_rate and revenue_per_session per group of `by`."""
    agg = fact.groupBy(*by).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("orders").cast("long").alias("orders"),
        F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
    )
    return agg.select(
        *by,
        "sessions",
        "orders",
        "revenue",
        ratio("orders", "sessions").alias("conversion_rate"),
        ratio("revenue", "sessions").alias("revenue_per_session"),
    )


def distinct_refunds(refunds: DataFrame) -> DataFrame:
    """Refund rows with exact repeats removed (rows sharing a refund id are copies)."""
    return refunds.select("order_item_refund_id", "order_item_id", "created_at", "refund_amount_usd").distinct()


def refunds_per_item(refunds: DataFrame) -> DataFrame:
    """order_item_id, refund_amount, refund_count: refunds summed per item after de-duplication."""
    return distinct_refunds(refunds).groupBy("order_item_id").agg(
        F.sum("refund_amount_usd").cast(MONEY_TYPE).alias("refund_amount"),
        F.count(F.lit(1)).alias("refund_count"),
    )


def item_fact(items: DataFrame, refunds: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Items with their summed refund amount (NULL when never refunded) and a refunded flag.

    Refunds naming no existing item fall away in the left join.
    """
    cols = ["order_item_id", "order_id", "product_id", "price_usd", *[c for c in keep]]
    base = items.select(*dict.fromkeys(cols))
    return base.join(refunds_per_item(refunds), "order_item_id", "left").select(
        *base.columns,
        F.col("refund_amount"),
        F.col("refund_amount").isNotNull().cast("int").alias("is_refunded"),
    )


def item_refund_rows(
    items: DataFrame, refunds: DataFrame, refund_key: str = "order_item_id", keep: Sequence[str] = ()
) -> DataFrame:
    """Items left-joined to raw refund rows, the way the legacy refund queries joined them.

    An item refunded twice appears twice, so its revenue and its sold count double; repeated
    refund rows are not removed. `refund_key` names the refund column matched to the item id;
    'order_item_refund_id' reproduces the legacy loss query, which matched the refund's own
    id. Only the `as_written` variants of the refund analyses use this.
    """
    r = refunds.select(F.col(refund_key).alias("order_item_id"), F.col("refund_amount_usd").alias("refund_amount"))
    base = items.select(*dict.fromkeys(["order_item_id", "order_id", "product_id", "price_usd", *keep]))
    return base.join(r, "order_item_id", "left").withColumn(
        "is_refunded", F.col("refund_amount").isNotNull().cast("int")
    )


def session_step_flags(pageviews: DataFrame, steps: dict[str, tuple[str, ...]] = FUNNEL_STEPS) -> DataFrame:
    """website_session_id and one 0/1 `reached_<step>` column per funnel step.

    A max over a 0/1 flag aggregates partially on the map side, so a session with millions of
    page views costs one row per task before the shuffle.
    """
    flags = [
        F.max(F.when(F.col("pageview_url").isin(list(urls)), 1).otherwise(0)).cast("int").alias(f"reached_{step}")
        for step, urls in steps.items()
    ]
    return pageviews.groupBy("website_session_id").agg(*flags)


def pageviews_per_session(pageviews: DataFrame) -> DataFrame:
    """website_session_id, pageviews: distinct page view ids per session (copies count once)."""
    return pageviews.groupBy("website_session_id").agg(F.count_distinct("website_pageview_id").alias("pageviews"))


def landing_pages(pageviews: DataFrame) -> DataFrame:
    """website_session_id, landing_page: URL of the earliest view, ties broken by smallest id.

    Written as an aggregate (min over a struct ordered by time, then id) rather than a
    row_number window, so it combines partially before the shuffle and a huge session does not
    have to be sorted in a single task.
    """
    first = F.min(F.struct("created_at", "website_pageview_id", "pageview_url"))
    return pageviews.groupBy("website_session_id").agg(first.alias("first_view")).select(
        "website_session_id", F.col("first_view.pageview_url").alias("landing_page")
    )
