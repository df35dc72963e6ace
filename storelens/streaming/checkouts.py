"""A live list of visits that reached checkout and then went quiet without an order.

Page views and orders arrive as two streams, in any order and however late. Both are reduced to one
state row per visit. Each micro-batch writes only the visits that it changed, to a folder of its own,
so a replayed batch replaces its own rows. The list takes the newest row of each visit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.plans.facts import FUNNEL_STEPS
from storelens.streaming.common import await_all, prefer_rocksdb_state, start_update

QUIET = "30 minutes"


def visit_states(pageviews: DataFrame, orders: DataFrame) -> DataFrame:
    """Per visit: its first checkout view, its last view and whether it ordered.

    Maxima and minima don't change with repeated rows. The URL in the maximum makes Spark sort the rows it
    sums, so page views are first spread evenly: by visit and hour, as one visit can have a large share of them.
    """
    view = F.struct("created_at", "website_pageview_id", "pageview_url")
    at_checkout = F.col("pageview_url").isin(list(FUNNEL_STEPS["checkout"]))
    spread = pageviews.where("website_session_id IS NOT NULL").repartition("website_session_id", F.date_trunc("hour", "created_at"))
    views = spread.select(
        "website_session_id",
        F.when(at_checkout, F.col("created_at")).alias("checkout_at"), view.alias("view"), F.lit(False).alias("ordered"),
    )
    bought = orders.where("website_session_id IS NOT NULL").select("website_session_id", F.lit(True).alias("ordered"))
    return views.unionByName(bought, allowMissingColumns=True).groupBy("website_session_id").agg(
        F.min("checkout_at").alias("checkout_at"), F.max("view").alias("last_view"), F.max("ordered").alias("ordered")
    )


def start_abandoned_checkouts(pageviews: DataFrame, orders: DataFrame, work: str, every: str | None = None) -> StreamingQuery:
    """Keep the visits' states below `work` current; without `every` it stops once it has caught up."""
    prefer_rocksdb_state(pageviews.sparkSession)
    return start_update(visit_states(pageviews, orders), f"{work}/visits", f"{work}/checkpoint", every)


def read_abandoned_checkouts(spark: SparkSession, work: str, quiet: str = QUIET) -> DataFrame:
    """The visits without an order whose last view is at least `quiet` older than the last one of all."""
    visits = spark.read.parquet(f"{work}/visits")
    newest = visits.groupBy("website_session_id").agg(
        F.max_by(F.struct("checkout_at", "last_view", "ordered"), "batch").alias("visit")
    ).select("website_session_id", "visit.*")
    last_of_all = visits.agg(F.max("last_view.created_at").alias("now"))
    waiting = newest.where("website_session_id IS NOT NULL AND checkout_at IS NOT NULL AND NOT ordered")
    quiet_since = F.col("now") - F.expr(f"INTERVAL {quiet}")
    return waiting.crossJoin(F.broadcast(last_of_all)).where(F.col("last_view.created_at") <= quiet_since).select(
        "website_session_id", "checkout_at",
        F.col("last_view.created_at").alias("last_view_at"), F.col("last_view.pageview_url").alias("last_url"),
    )


def run_abandoned_checkouts(pageviews: DataFrame, orders: DataFrame, work: str) -> DataFrame:
    """Bring the list up to date with all available files and return it."""
    await_all([start_abandoned_checkouts(pageviews, orders, work)])
    return read_abandoned_checkouts(pageviews.sparkSession, work)


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests.
ABANDONED_CHECKOUTS_SQL = """
SELECT website_session_id, MIN(created_at) FILTER (WHERE pageview_url IN ('/shipping', '/billing', '/checkout')) AS checkout_at,
       MAX(created_at) AS last_view_at, arg_max(pageview_url, (created_at, website_pageview_id)) AS last_url
FROM website_pageviews WHERE website_session_id NOT IN (SELECT website_session_id FROM store_orders)
GROUP BY 1 HAVING checkout_at IS NOT NULL
AND last_view_at <= (SELECT MAX(created_at) FROM website_pageviews) - INTERVAL 30 MINUTE
"""
