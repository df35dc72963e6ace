"""Crediting revenue to all visits that led to an order, and explaining how revenue changes.

A visitor's earlier visits are counted in two steps, within each day and over the days before it.
So even a visitor with a large share of all visits is spread over many tasks, and no visit is ever
paired with another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio
from storelens.functions.tags import CHANNEL_DEFAULT, CHANNEL_MAPPING, channel_group_from_raw
from storelens.functions.periods import month_of
from storelens.operators.channels import channel_fact
from storelens.plans.facts import orders_per_session


def channel_attribution(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Revenue per channel group by first, last and every touch, and the orders each one assisted.

    An order's touches are the visit that placed it and the same visitor's earlier ones. Each model
    hands out the same total. An order is assisted by a channel if a touch before the last was in it.
    """
    groups = sorted({*CHANNEL_MAPPING.values(), CHANNEL_DEFAULT})
    visits = sessions.select(
        "user_id", "website_session_id", "created_at", F.col("created_at").cast("date").alias("day"),
        channel_group_from_raw().alias("channel"),
    )
    so_far = Window.partitionBy("user_id", "day").orderBy("created_at", "website_session_id").rowsBetween(Window.unboundedPreceding, 0)
    today = visits.join(orders_per_session(orders), "website_session_id", "left").select(
        "user_id", "day", "channel", "orders", "revenue",
        *[F.count_if(F.col("channel") == g).over(so_far).alias(f"today_{g}") for g in groups],
    )
    earlier_days = Window.partitionBy("user_id").orderBy("day")
    days = (
        visits.groupBy("user_id", "day")
        .agg(
            F.min(F.struct("created_at", "website_session_id", "channel")).alias("first"),
            *[F.count_if(F.col("channel") == g).alias(g) for g in groups],
        )
        .select(
            "user_id", "day", F.first("first.channel").over(earlier_days).alias("first_channel"),
            *[(F.sum(g).over(earlier_days) - F.col(g)).alias(f"before_{g}") for g in groups],
        )
    )
    sold = today.where("orders > 0").join(days, ["user_id", "day"])
    touches = {g: F.col(f"today_{g}") + F.col(f"before_{g}") for g in groups}
    all_touches = sum(touches.values(), F.lit(0))
    credit = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(g).alias("channel_group"),
                    F.when(F.col("first_channel") == g, F.col("revenue")).alias("first_touch"),
                    F.when(F.col("channel") == g, F.col("revenue")).alias("last_touch"),
                    (F.col("revenue").cast("double") * touches[g] / all_touches).alias("linear"),
                    F.when(touches[g] > (F.col("channel") == g).cast("int"), F.col("orders")).alias("assisted"),
                )
                for g in groups
            ]
        )
    )
    credits = sold.select(credit.alias("c")).groupBy("c.channel_group").agg(
        F.sum("c.first_touch").alias("first_touch"),
        F.sum("c.last_touch").alias("last_touch"),
        F.sum("c.linear").alias("linear"),
        F.sum("c.assisted").alias("assisted"),
    )
    present = visits.select(F.col("channel").alias("channel_group")).distinct()
    return present.join(credits, "channel_group", "left").select(
        "channel_group",
        F.coalesce("first_touch", F.lit(0)).cast(MONEY_TYPE).alias("first_touch_revenue"),
        F.coalesce("last_touch", F.lit(0)).cast(MONEY_TYPE).alias("last_touch_revenue"),
        F.coalesce("linear", F.lit(0.0)).alias("linear_revenue"),
        F.coalesce("assisted", F.lit(0)).cast("long").alias("assisted_orders"),
    ).orderBy("channel_group")


def revenue_growth_drivers(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each month's revenue change, split into traffic, channel mix, conversion and order value.

    Each effect asks what the month would have earned had only that much changed since the month
    before: more visits, then other channels, then other conversion, then other order values. They
    add up to the change. Orders count in the month of their session.
    """
    dated = sessions.select("*", month_of("created_at").alias("month"))
    now = F.struct("sessions", "orders", F.col("revenue").cast("double").alias("revenue"))
    months = (
        channel_fact(dated, orders, extra=["month"])
        .groupBy("month", "channel_group")
        .agg(F.count(F.lit(1)).alias("sessions"), F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"))
        .groupBy("month")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
            F.map_from_entries(F.collect_list(F.struct("channel_group", now))).alias("channels"),
        )
    )
    # From here on there is one row per month.
    before = F.lag(F.struct("sessions", "orders", "revenue", "channels")).over(Window.orderBy("month"))
    channels = months.withColumn("before", before).select("*", F.explode("channels").alias("channel", "is"))
    was = F.col("before.channels")[F.col("channel")]
    channels = channels.withColumns(
        {
            "conversion": F.coalesce(ratio(was["orders"], was["sessions"]), ratio("before.orders", "before.sessions")),
            "order_value": F.coalesce(ratio(was["revenue"], was["orders"]), ratio("before.revenue", "before.orders")),
        }
    )
    expected_orders = F.col("is.sessions") * F.col("conversion")
    per_visit = ratio("before.revenue", "before.sessions")
    sums = channels.groupBy("month").agg(
        F.first("revenue").alias("revenue"),
        F.first(F.col("revenue") - F.col("before.revenue").cast(MONEY_TYPE)).cast(MONEY_TYPE).alias("revenue_change"),
        F.first(F.col("before.orders") > 0).alias("comparable"),
        F.first((F.col("sessions") - F.col("before.sessions")) * per_visit).alias("traffic"),
        (F.sum(expected_orders * F.col("order_value")) - F.first(F.col("sessions") * per_visit)).alias("mix"),
        F.sum((F.col("is.orders") - expected_orders) * F.col("order_value")).alias("conversion"),
        F.sum(F.col("is.revenue") - F.col("is.orders") * F.col("order_value")).alias("order_value"),
    )
    effects = [
        F.when(F.col("comparable"), F.round(name, 2) + F.lit(0.0)).alias(f"{name}_effect")
        for name in ("traffic", "mix", "conversion", "order_value")
    ]
    return sums.select("month", "revenue", "revenue_change", *effects).orderBy("month")


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
_CHANNEL_SQL = """CASE WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN utm_source = 'socialbook' THEN 'paid_social'
    WHEN COALESCE(utm_source, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END"""

CHANNEL_ATTRIBUTION_SQL = f"""
WITH v AS (SELECT *, {_CHANNEL_SQL} AS channel_group FROM website_sessions),
touches AS (
  SELECT o.order_id, o.price_usd, t.channel_group, t.website_session_id = o.website_session_id AS placed,
         ROW_NUMBER() OVER (PARTITION BY o.order_id ORDER BY t.created_at, t.website_session_id) AS nth,
         COUNT(*) OVER (PARTITION BY o.order_id) AS n
  FROM store_orders o JOIN v l USING (website_session_id)
  JOIN v t ON t.user_id = l.user_id AND (t.created_at, t.website_session_id) <= (l.created_at, l.website_session_id)
)
SELECT channel_group, COALESCE(SUM(price_usd) FILTER (nth = 1), 0)::DECIMAL(18,2) AS first_touch_revenue,
       COALESCE(SUM(price_usd) FILTER (placed), 0)::DECIMAL(18,2) AS last_touch_revenue,
       COALESCE(SUM(price_usd::DOUBLE / n), 0) AS linear_revenue,
       COUNT(DISTINCT order_id) FILTER (NOT placed) AS assisted_orders
FROM (SELECT DISTINCT channel_group FROM v) LEFT JOIN touches USING (channel_group) GROUP BY 1
"""

REVENUE_GROWTH_DRIVERS_SQL = f"""
WITH cells AS (
  SELECT date_trunc('month', s.created_at)::DATE AS month, {_CHANNEL_SQL} AS c, COUNT(DISTINCT s.website_session_id) AS n,
         COUNT(o.order_id) AS o, COALESCE(SUM(o.price_usd), 0) AS r
  FROM website_sessions s LEFT JOIN store_orders o USING (website_session_id) GROUP BY ALL
), totals AS (
  SELECT month, LAG(month) OVER (ORDER BY month) AS earlier, SUM(n) AS n, SUM(o) AS o, SUM(r) AS r FROM cells GROUP BY 1
), parts AS (
  SELECT t.month, x.n, x.o, x.r::DOUBLE AS r,
         CASE WHEN y.n > 0 THEN y.o / y.n ELSE p.o / p.n END AS k,
         CASE WHEN y.o > 0 THEN y.r::DOUBLE / y.o ELSE p.r::DOUBLE / NULLIF(p.o, 0) END AS v
  FROM totals t JOIN cells x USING (month) LEFT JOIN totals p ON p.month = t.earlier
  LEFT JOIN cells y ON y.month = t.earlier AND y.c = x.c
), sums AS (
  SELECT month, SUM(n * k * v) AS mixed, SUM((o - n * k) * v) AS conversion, SUM(r - o * v) AS order_value FROM parts GROUP BY 1
)
SELECT t.month, t.r::DECIMAL(18,2) AS revenue, (t.r - p.r)::DECIMAL(18,2) AS revenue_change,
       CASE WHEN p.o > 0 THEN ROUND((t.n - p.n) * p.r::DOUBLE / p.n, 2) END AS traffic_effect,
       CASE WHEN p.o > 0 THEN ROUND(mixed - t.n * p.r::DOUBLE / p.n, 2) END AS mix_effect,
       CASE WHEN p.o > 0 THEN ROUND(conversion, 2) END AS conversion_effect,
       CASE WHEN p.o > 0 THEN ROUND(order_value, 2) END AS order_value_effect
FROM totals t JOIN sums USING (month) LEFT JOIN totals p ON p.month = t.earlier
"""
