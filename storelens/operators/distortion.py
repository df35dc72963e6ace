"""Sessions with so many page views, such as monitoring robots, that they distort the averages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import pageviews_per_session

LEAST_SHARE = 0.001


def distorting_sessions(sessions: DataFrame, pageviews: DataFrame, least_share: float = LEAST_SHARE) -> DataFrame:
    """Each session with at least `least_share` of all page views, and its group's mean with and without it.

    A group is a channel and device type. There are at most 1 / `least_share` such sessions, and few groups.
    """
    counts = pageviews_per_session(pageviews)
    total = counts.agg(F.sum("pageviews").alias("total"))
    heavy = counts.crossJoin(F.broadcast(total)).where(F.col("pageviews") >= least_share * F.col("total"))
    known = sessions.select("website_session_id", channel_group_from_raw().alias("channel_group"), "device_type")
    groups = counts.join(known, "website_session_id").groupBy("channel_group", "device_type").agg(
        F.sum("pageviews").alias("views"), F.count(F.lit(1)).alias("members")
    )
    mine, its = heavy.join(known, "website_session_id", "left").alias("mine"), groups.alias("its")
    same = F.col("mine.channel_group").eqNullSafe(F.col("its.channel_group")) & F.col("mine.device_type").eqNullSafe(F.col("its.device_type"))
    return mine.join(its, same, "left").select(
        "website_session_id", "pageviews", ratio("pageviews", "total").alias("share"), "mine.channel_group", "mine.device_type",
        ratio("views", "members").alias("mean_with"),
        ratio(F.col("views") - F.col("pageviews"), F.col("members") - 1).alias("mean_without"),
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
DISTORTING_SESSIONS_SQL = """
WITH counted AS (
  SELECT v.website_session_id, s.website_session_id IS NOT NULL AS known, device_type, COUNT(DISTINCT website_pageview_id) AS n,
         CASE WHEN s.website_session_id IS NULL THEN NULL WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search'
              WHEN utm_source = 'socialbook' THEN 'paid_social'
              WHEN COALESCE(utm_source, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END AS channel_group
  FROM website_pageviews v LEFT JOIN website_sessions s USING (website_session_id) GROUP BY ALL
), grouped AS (
  SELECT *, SUM(n) OVER () AS total, SUM(n) OVER (PARTITION BY known, channel_group, device_type) AS views,
         COUNT(*) OVER (PARTITION BY known, channel_group, device_type) AS members FROM counted
)
SELECT website_session_id, n AS pageviews, n / total AS share, channel_group, device_type,
       CASE WHEN known THEN views / members END AS mean_with,
       CASE WHEN known AND members > 1 THEN (views - n) / (members - 1) END AS mean_without
FROM grouped WHERE n >= 0.001 * total
"""
