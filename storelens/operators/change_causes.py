"""Which channels, campaigns and devices stand behind each month's revenue change."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio
from storelens.functions.periods import month_of
from storelens.functions.tags import TAG_DEFAULT, channel_group_from_raw, fill_missing
from storelens.plans.facts import session_fact

SEGMENT = ("channel_group", "utm_campaign", "device_type")


def _wider_segments() -> Column:
    """The row's segment and all that leave more columns open (NULL), each once."""
    choices = product(*[(F.col(c), F.lit(None).cast("string")) for c in SEGMENT])
    return F.array_distinct(F.array(*[F.struct(*[v.alias(c) for c, v in zip(SEGMENT, values)]) for values in choices]))


def revenue_change_causes(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The narrowest segments that account for at least half of a month's revenue change, in its direction.

    Revenue counts in the month and segment of its session, and each month is compared with the last
    one before it that has sessions. Revenue is summed per month and full segment first, so only those
    sums are spread over the wider segments.
    """
    known = sessions.select(
        "website_session_id", month_of("created_at").alias("month"), channel_group_from_raw().alias("channel_group"),
        fill_missing("utm_campaign", TAG_DEFAULT).alias("utm_campaign"), F.coalesce("device_type", F.lit("unknown")).alias("device_type"),
    )
    sums = session_fact(known, orders, ["month", *SEGMENT]).groupBy("month", *SEGMENT).agg(F.sum("revenue").alias("revenue"))

    # A month's revenue adds to its own change and lessens that of the next month.
    months = sums.select("month").distinct()
    in_order = Window.orderBy("month")  # one row per month of data
    months = months.select("month", F.lag("month").over(in_order).isNotNull().alias("compared"), F.lead("month").over(in_order).alias("next"))
    effects = F.array(
        F.struct(F.when(F.col("compared"), F.col("month")).alias("month"), F.col("revenue").alias("change")),
        F.struct(F.col("next").alias("month"), (-F.col("revenue")).alias("change")),
    )
    changes = (
        sums.join(F.broadcast(months), "month")
        .select(*SEGMENT, F.inline(effects)).where(F.col("month").isNotNull())
        .groupBy("month", *SEGMENT).agg(F.sum("change").alias("change"))
        .select("month", "change", F.explode(_wider_segments()).alias("segment"))
        .groupBy("month", "segment").agg(F.sum("change").cast(MONEY_TYPE).alias("revenue_change"))
    )
    total = F.max(F.when(F.coalesce(*[F.col(f"segment.{c}") for c in SEGMENT]).isNull(), F.col("revenue_change")))
    totals = changes.groupBy("month").agg(total.alias("total")).where("total <> 0")
    causes = changes.join(F.broadcast(totals), "month").where(2 * F.col("revenue_change") * F.signum("total") >= F.abs("total"))

    # Each cause rules out the wider segments around it.
    own = F.col("wider") == F.col("segment")
    return (
        causes.select("month", "segment", "revenue_change", "total", "segment.*")
        .select("month", "segment", "revenue_change", "total", F.explode(_wider_segments()).alias("wider"))
        .groupBy("month", "wider")
        .agg(
            F.count_if(~own).alias("narrower"),
            F.max(F.when(own, F.col("revenue_change"))).alias("revenue_change"), F.max("total").alias("total"),
        )
        .where("narrower = 0")
        .select("month", "wider.*", "revenue_change", ratio("revenue_change", "total").alias("share"))
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
REVENUE_CHANGE_CAUSES_SQL = """
WITH visits AS (
  SELECT website_session_id, date_trunc('month', created_at)::DATE AS month,
         CASE WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN utm_source = 'socialbook' THEN 'paid_social'
              WHEN COALESCE(utm_source, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END AS c,
         CASE WHEN COALESCE(utm_campaign, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None') THEN 'none' ELSE utm_campaign END AS p,
         COALESCE(device_type, 'unknown') AS d
  FROM website_sessions
), months AS (
  SELECT month, lag(month) OVER (ORDER BY month) AS earlier FROM (SELECT DISTINCT month FROM visits)
), earned AS (
  SELECT month, c, p, d, SUM(price_usd) AS revenue FROM visits JOIN store_orders USING (website_session_id) GROUP BY CUBE (c, p, d), month
), segments AS (SELECT DISTINCT c, p, d FROM earned), changes AS (
  SELECT m.month, s.c, s.p, s.d, COALESCE(a.revenue, 0) - COALESCE(b.revenue, 0) AS change
  FROM months m CROSS JOIN segments s
  LEFT JOIN earned a ON a.month = m.month AND (a.c, a.p, a.d) IS NOT DISTINCT FROM (s.c, s.p, s.d)
  LEFT JOIN earned b ON b.month = m.earlier AND (b.c, b.p, b.d) IS NOT DISTINCT FROM (s.c, s.p, s.d)
  WHERE m.earlier IS NOT NULL
), causes AS (
  SELECT x.*, t.change AS total FROM changes x JOIN changes t ON x.month = t.month AND t.c IS NULL AND t.p IS NULL AND t.d IS NULL
  WHERE t.change <> 0 AND x.change * sign(t.change) * 2 >= abs(t.change)
)
SELECT month, c AS channel_group, p AS utm_campaign, d AS device_type, change::DECIMAL(18, 2) AS revenue_change, change::DOUBLE / total::DOUBLE AS share
FROM causes x
WHERE NOT EXISTS (
  SELECT 1 FROM causes y
  WHERE y.month = x.month AND (x.c IS NULL OR x.c = y.c) AND (x.p IS NULL OR x.p = y.p) AND (x.d IS NULL OR x.d = y.d)
    AND (y.c IS NOT NULL)::INT + (y.p IS NOT NULL)::INT + (y.d IS NOT NULL)::INT > (x.c IS NOT NULL)::INT + (x.p IS NOT NULL)::INT + (x.d IS NOT NULL)::INT
)
"""
