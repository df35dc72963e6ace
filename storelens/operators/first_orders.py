"""How long new visitors take to order, allowing for those who may still do so."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.tags import channel_group_from_raw


def time_to_first_order(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The share of each channel's visitors that has ordered after so many days, by the Kaplan-Meier estimate.

    A visitor without an order is watched until the last event of either table. They count as at
    risk up to then, and drop out afterwards without having ordered.
    """
    first = F.min(F.struct("created_at", "website_session_id", channel_group_from_raw().alias("channel_group")))
    visitors = sessions.groupBy("user_id").agg(first.alias("first"))
    ordered = orders.groupBy("user_id").agg(F.min("created_at").alias("ordered_at"))
    last = sessions.select("created_at").unionAll(orders.select("created_at")).agg(F.max("created_at").alias("last_at"))
    until = F.expr("extract(DAY FROM coalesce(ordered_at, last_at) - first.created_at)")
    waits = visitors.join(ordered, "user_id", "left").crossJoin(F.broadcast(last)).select(
        F.col("first.channel_group").alias("channel_group"), F.greatest(until, F.lit(0)).cast("int").alias("days"), "ordered_at"
    )
    # One row per channel and day from here on.
    per_day = waits.groupBy("channel_group", "days").agg(F.count(F.lit(1)).alias("visitors"), F.count("ordered_at").alias("first_orders"))
    by_days = Window.partitionBy("channel_group").orderBy("days")
    later = by_days.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    so_far = by_days.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    left = per_day.withColumn("at_risk", F.sum("visitors").over(later))
    share = 1 - F.product(1 - F.col("first_orders") / F.col("at_risk")).over(so_far)
    return left.withColumn("share_ordered", share).where("first_orders > 0").select(
        "channel_group", "days", "at_risk", "first_orders", "share_ordered"
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
TIME_TO_FIRST_ORDER_SQL = """
WITH began AS (
  SELECT user_id, MIN(created_at) AS start,
         arg_min(COALESCE(utm_source, ''), (created_at, website_session_id)) AS source
  FROM website_sessions GROUP BY 1
), visitors AS (
  SELECT CASE WHEN source IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN source = 'socialbook' THEN 'paid_social'
              WHEN source IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END AS channel_group,
         o.at IS NOT NULL AS ordered,
         greatest(0, floor(epoch(COALESCE(o.at, (SELECT MAX(created_at) FROM (FROM website_sessions SELECT created_at UNION ALL
           FROM store_orders SELECT created_at))) - start) / 86400))::INT AS days
  FROM began LEFT JOIN (SELECT user_id, MIN(created_at) AS at FROM store_orders GROUP BY 1) o USING (user_id)
), steps AS (
  SELECT channel_group, days, COUNT(*) AS first_orders,
         (SELECT COUNT(*) FROM visitors w WHERE w.channel_group = v.channel_group AND w.days >= v.days) AS at_risk
  FROM visitors v WHERE ordered GROUP BY channel_group, days
)
SELECT channel_group, days, at_risk, first_orders,
       1 - product(1 - first_orders / at_risk) OVER (PARTITION BY channel_group ORDER BY days) AS share_ordered
FROM steps
"""
