"""Approximate measures that stay cheap on the full history.

A HyperLogLog sketch (`hll_sketch_agg`) and the Greenwald-Khanna sketch (`percentile_approx`)
keep a bounded buffer per group and merge across tasks, so neither needs the full set of
values of a group in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import period_start
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import pageviews_per_session

# log2 of the HyperLogLog register count: 2^14 registers give a relative standard error of
# about 0.8%, so a 5% error bound sits more than six deviations out.
VISITOR_LG_K = 14
# Rank accuracy of the quantile sketch: the rank error is at most 1/accuracy of the group.
QUANTILE_ACCURACY = 10_000


def approx_monthly_visitors(sessions: DataFrame, grain: str = "month", lg_k: int = VISITOR_LG_K) -> DataFrame:
    """Exact sessions and approximate distinct visitors per period of session start."""
    return (
        sessions.select(period_start("created_at", grain).alias(grain), "user_id")
        .groupBy(grain)
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("long").alias("visitors"),
        )
        .orderBy(grain)
    )


def approx_pageview_depth_quantiles(
    sessions: DataFrame,
    pageviews: DataFrame,
    quantiles: tuple[float, float, float] = (0.5, 0.9, 0.99),
    accuracy: int = QUANTILE_ACCURACY,
) -> DataFrame:
    """Sessions, approximate p50/p90/p99 and exact max of page views per session per channel."""
    narrow = sessions.select("website_session_id", channel_group_from_raw().alias("channel_group"))
    joined = narrow.join(pageviews_per_session(pageviews), "website_session_id", "inner")
    qs = F.percentile_approx("pageviews", list(quantiles), accuracy)
    return (
        joined.groupBy("channel_group")
        .agg(F.count(F.lit(1)).alias("sessions"), qs.alias("q"), F.max("pageviews").alias("max"))
        .select(
            "channel_group",
            "sessions",
            F.col("q")[0].cast("long").alias("p50"),
            F.col("q")[1].cast("long").alias("p90"),
            F.col("q")[2].cast("long").alias("p99"),
            F.col("max").cast("long").alias("max"),
        )
        .orderBy("channel_group")
    )
