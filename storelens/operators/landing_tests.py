"""Comparing landing pages with the main one: a real difference in conversion, or chance?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.plans.facts import landing_pages, orders_per_session

# The interval relies on the normal approximation, which needs so many sessions of either kind.
LEAST_SESSIONS = 30
Z_95 = 1.96


def landing_page_lift(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Each landing page's conversion against that of the most visited one, with 95% confidence bounds.

    Sessions count as independent, and two orders of one count once. The bounds are NULL if either
    page has fewer than LEAST_SESSIONS converting or other sessions.
    """
    converted = orders_per_session(orders).select("website_session_id", F.lit(1).alias("converted"))
    pages = landing_pages(pageviews).join(converted, "website_session_id", "left").groupBy("landing_page").agg(
        F.count(F.lit(1)).alias("sessions"), F.count("converted").alias("orders")
    )
    # A single row: the most sessions, of equals the first by code points.
    control = pages.agg(F.min(F.struct((-F.col("sessions")).alias("less"), "landing_page", "sessions", "orders")).alias("control"))
    rated = pages.crossJoin(F.broadcast(control)).where(F.col("landing_page") != F.col("control.landing_page")).withColumns(
        {"conversion_rate": ratio("orders", "sessions"), "control_rate": ratio("control.orders", "control.sessions")}
    )
    variance = lambda rate, n: F.col(rate) * (1 - F.col(rate)) / F.col(n)
    enough = F.lit(True)
    for page in ("", "control."):
        converting, all_of_them = F.col(f"{page}orders"), F.col(f"{page}sessions")
        enough = enough & (converting >= LEAST_SESSIONS) & (all_of_them - converting >= LEAST_SESSIONS)
    difference = F.col("conversion_rate") - F.col("control_rate")
    margin = F.when(enough, Z_95 * F.sqrt(variance("conversion_rate", "sessions") + variance("control_rate", "control.sessions")))
    return rated.select(
        "landing_page", F.col("control.landing_page").alias("control_page"), "sessions", "orders", "conversion_rate",
        difference.alias("difference"), (difference - margin).alias("lower"), (difference + margin).alias("upper"),
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
LANDING_PAGE_LIFT_SQL = """
WITH landed AS (
  SELECT website_session_id, arg_min(pageview_url, (created_at, website_pageview_id)) AS landing_page
  FROM website_pageviews GROUP BY 1
), pages AS (
  SELECT landing_page, COUNT(*) AS n, COUNT(*) FILTER (WHERE website_session_id IN (SELECT website_session_id FROM store_orders)) AS k
  FROM landed GROUP BY 1
), main AS (SELECT landing_page AS page, n AS m, k AS j FROM pages ORDER BY n DESC, landing_page LIMIT 1),
both_pages AS (
  SELECT *, k / n AS p, j / m AS q, sqrt(k / n * (1 - k / n) / n + j / m * (1 - j / m) / m) AS s,
         least(k, n - k, j, m - j) >= 30 AS enough
  FROM pages, main WHERE landing_page <> page
)
SELECT landing_page, page AS control_page, n AS sessions, k AS orders, p AS conversion_rate, p - q AS difference,
       CASE WHEN enough THEN p - q - 1.96 * s END AS lower, CASE WHEN enough THEN p - q + 1.96 * s END AS upper
FROM both_pages
"""
