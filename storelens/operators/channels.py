"""Marketing-channel analyses: traffic, orders, revenue, conversion and efficiency per group.

All of them start from the session fact: orders are first summed per session, then joined one
to one onto the sessions' narrow projection, so a breakdown is a plain count and two sums. The
grouping keys have few values, so partial aggregation leaves a handful of rows per task before
the final shuffle; the ranking and share windows run only over those aggregated rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import rounded_money_ratio
from storelens.functions.periods import period_start
from storelens.functions.tags import (
    CHANNEL_DEFAULT,
    CHANNEL_MAPPING,
    SOURCE_DEFAULT,
    TAG_DEFAULT,
    channel_group_of,
    fill_missing,
)
from storelens.plans.facts import scorecard, session_fact


def _channel(mapping: Mapping[str, str], default: str):
    return channel_group_of(fill_missing("utm_source", SOURCE_DEFAULT), mapping, default)


def channel_fact(
    sessions: DataFrame,
    orders: DataFrame,
    by: str = "channel_group",
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
    extra: Sequence[str] = (),
) -> DataFrame:
    """Session fact with the session's channel group (or the column `by`) and `extra` columns."""
    cols = [F.col("website_session_id")]
    if by == "channel_group":
        cols.append(_channel(mapping, default).alias("channel_group"))
    else:
        cols.append(F.col(by))
    cols += [F.col(c) for c in extra]
    narrow = sessions.select(*cols)
    return session_fact(narrow, orders, keep=[by, *extra])


def channel_summary(
    sessions: DataFrame,
    orders: DataFrame,
    by: str = "channel_group",
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
) -> DataFrame:
    """The channel scorecard: sessions, orders, revenue, conversion_rate, revenue_per_session."""
    return _summary(sessions, orders, by, mapping, default).orderBy(F.desc("sessions"), F.asc(by))


def _summary(
    sessions: DataFrame,
    orders: DataFrame,
    by: str = "channel_group",
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
) -> DataFrame:
    return scorecard(channel_fact(sessions, orders, by, mapping, default), [by])


def channel_traffic(sessions: DataFrame, by: str = "channel_group") -> DataFrame:
    """Sessions per channel group, most first. Session ids are unique, so rows are sessions."""
    key = _channel(CHANNEL_MAPPING, CHANNEL_DEFAULT).alias(by) if by == "channel_group" else F.col(by)
    return (
        sessions.select(key)
        .groupBy(by)
        .agg(F.count(F.lit(1)).alias("sessions"))
        .orderBy(F.desc("sessions"), F.asc(by))
    )


def channel_orders(sessions: DataFrame, orders: DataFrame, by: str = "channel_group") -> DataFrame:
    """Orders placed by each channel group's sessions, 0 where none, most first."""
    return _summary(sessions, orders, by).select(by, "orders").orderBy(F.desc("orders"), F.asc(by))


def channel_revenue(sessions: DataFrame, orders: DataFrame, by: str = "channel_group") -> DataFrame:
    """Revenue of each channel group's orders, 0 where none, largest first."""
    return _summary(sessions, orders, by).select(by, "revenue").orderBy(F.desc("revenue"), F.asc(by))


def channel_conversion(sessions: DataFrame, orders: DataFrame, by: str = "channel_group") -> DataFrame:
    """Orders per session for each channel group, unrounded, highest first."""
    return (
        _summary(sessions, orders, by)
        .select(by, "orders", "sessions", "conversion_rate")
        .orderBy(F.desc("conversion_rate"), F.asc(by))
    )


def channel_revenue_per_session(sessions: DataFrame, orders: DataFrame, by: str = "channel_group") -> DataFrame:
    """Revenue and revenue per session of each channel group, most efficient first."""
    return (
        _summary(sessions, orders, by)
        .select(by, "revenue", "revenue_per_session")
        .orderBy(F.desc("revenue_per_session"), F.asc(by))
    )


def channel_leaders(
    sessions: DataFrame, orders: DataFrame, by: str = "channel_group", as_written: bool = False
) -> DataFrame:
    """One row: the channel with most sessions and the one with the best revenue per session.

    A channel without orders has revenue 0. Ties go to the name first in byte order; both are
    NULL when there are no sessions. `as_written=True` reproduces the legacy query, where a
    channel without orders had NULL revenue and, NULL sorting first in a descending order, was
    named the most valuable.
    """
    summary = _summary(sessions, orders, by)
    value = F.col("revenue_per_session")
    if as_written:
        value = F.when(F.col("orders") > 0, value)
        value_key = F.struct(value.isNotNull(), -value, F.col(by))
    else:
        value_key = F.struct(-value, F.col(by))
    return summary.agg(
        F.min_by(F.col(by), F.struct(-F.col("sessions"), F.col(by))).alias("top_traffic_channel"),
        F.min_by(F.col(by), value_key).alias("top_value_channel"),
    )


def channel_revenue_share(sessions: DataFrame, orders: DataFrame, by: str = "channel_group") -> DataFrame:
    """Each group's rounded revenue over the sum of all rounded revenues, to 2 places.

    Shares are rounded one by one and need not add up to 1; NULL when total revenue is 0.
    """
    summary = _summary(sessions, orders, by).select(by, "revenue")
    total = F.sum("revenue").over(Window.partitionBy())
    return summary.select(
        by, "revenue", rounded_money_ratio(F.col("revenue"), total, 2).alias("revenue_share")
    ).orderBy(F.desc("revenue_share"), F.desc("revenue"), F.asc(by))


def channel_underperformance(
    sessions: DataFrame, orders: DataFrame, by: str = "channel_group", as_written: bool = False
) -> DataFrame:
    """Sum of ascending ranks on sessions, conversion and revenue per session; weakest first.

    `as_written=True` keeps the scores but lists the highest score (the strongest channel)
    first, as the legacy query did.
    """
    summary = _summary(sessions, orders, by)

    def rank_of(c: str):
        return F.rank().over(Window.orderBy(F.asc_nulls_first(c)))

    scored = summary.select(
        by,
        "sessions",
        "conversion_rate",
        "revenue_per_session",
        (rank_of("sessions") + rank_of("conversion_rate") + rank_of("revenue_per_session"))
        .cast("long")
        .alias("underperformance_score"),
    )
    order = F.desc("underperformance_score") if as_written else F.asc("underperformance_score")
    return scored.orderBy(order, F.asc(by))


def campaign_scorecard(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The scorecard per filled (utm_source, utm_campaign, utm_content)."""
    narrow = sessions.select(
        "website_session_id",
        fill_missing("utm_source", SOURCE_DEFAULT).alias("utm_source"),
        fill_missing("utm_campaign", TAG_DEFAULT).alias("utm_campaign"),
        fill_missing("utm_content", TAG_DEFAULT).alias("utm_content"),
    )
    keys = ["utm_source", "utm_campaign", "utm_content"]
    fact = session_fact(narrow, orders, keep=keys)
    return scorecard(fact, keys).orderBy(F.desc("sessions"), *keys)


def monthly_channel_scorecard(sessions: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """The scorecard per session period and channel group."""
    narrow = sessions.select(
        "website_session_id",
        period_start("created_at", grain).alias(grain),
        _channel(CHANNEL_MAPPING, CHANNEL_DEFAULT).alias("channel_group"),
    )
    fact = session_fact(narrow, orders, keep=[grain, "channel_group"])
    return scorecard(fact, [grain, "channel_group"]).orderBy(grain, "channel_group")


def device_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The scorecard per device type; a missing device is its own group."""
    fact = session_fact(sessions.select("website_session_id", "device_type"), orders, keep=["device_type"])
    return scorecard(fact, ["device_type"]).orderBy(F.desc("sessions"), F.asc_nulls_last("device_type"))


def repeat_session_conversion(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """The scorecard for first visits (0) against repeat visits (1)."""
    fact = session_fact(
        sessions.select("website_session_id", "is_repeat_session"), orders, keep=["is_repeat_session"]
    )
    return scorecard(fact, ["is_repeat_session"]).orderBy("is_repeat_session")


# Check SQL (DuckDB) over the raw tables, written join-then-count-distinct so that it checks
# the pre-aggregating Spark plans independently.
_CHANNEL_CASE = """
    CASE
      WHEN s.utm_source IS NULL OR s.utm_source IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
           OR s.utm_source = 'direct' THEN 'direct'
      WHEN s.utm_source IN ('gsearch', 'bsearch') THEN 'paid_search'
      WHEN s.utm_source = 'socialbook' THEN 'paid_social'
      ELSE 'other'
    END"""

CHANNEL_SUMMARY_SQL = f"""
SELECT channel_group,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / COUNT(DISTINCT website_session_id) AS conversion_rate,
       CAST(COALESCE(SUM(price_usd), 0) AS DOUBLE) / COUNT(DISTINCT website_session_id) AS revenue_per_session
FROM (SELECT s.website_session_id, {_CHANNEL_CASE} AS channel_group, o.order_id, o.price_usd
      FROM website_sessions s LEFT JOIN store_orders o ON o.website_session_id = s.website_session_id)
GROUP BY channel_group
"""

CHANNEL_TRAFFIC_SQL = f"""
SELECT {_CHANNEL_CASE} AS channel_group, CAST(COUNT(DISTINCT s.website_session_id) AS BIGINT) AS sessions
FROM website_sessions s GROUP BY 1
"""

CHANNEL_ORDERS_SQL = f"SELECT channel_group, orders FROM ({CHANNEL_SUMMARY_SQL})"
CHANNEL_REVENUE_SQL = f"SELECT channel_group, revenue FROM ({CHANNEL_SUMMARY_SQL})"
CHANNEL_CONVERSION_SQL = f"SELECT channel_group, orders, sessions, conversion_rate FROM ({CHANNEL_SUMMARY_SQL})"
CHANNEL_REVENUE_PER_SESSION_SQL = f"SELECT channel_group, revenue, revenue_per_session FROM ({CHANNEL_SUMMARY_SQL})"

CHANNEL_LEADERS_SQL = f"""
SELECT (SELECT channel_group FROM ({CHANNEL_SUMMARY_SQL}) ORDER BY sessions DESC, channel_group LIMIT 1)
         AS top_traffic_channel,
       (SELECT channel_group FROM ({CHANNEL_SUMMARY_SQL}) ORDER BY revenue_per_session DESC, channel_group LIMIT 1)
         AS top_value_channel
"""

CHANNEL_REVENUE_SHARE_SQL = f"""
WITH c AS (SELECT channel_group, revenue, CAST(revenue * 100 AS HUGEINT) AS rc FROM ({CHANNEL_SUMMARY_SQL})),
t AS (SELECT SUM(rc) AS tc FROM c)
SELECT channel_group, revenue,
       CASE WHEN tc = 0 THEN NULL
            ELSE CAST((2 * rc * 100 + tc) // (2 * tc) AS DOUBLE) / 100 END AS revenue_share
FROM c, t
"""

CHANNEL_UNDERPERFORMANCE_SQL = f"""
SELECT channel_group, sessions, conversion_rate, revenue_per_session,
       CAST(RANK() OVER (ORDER BY sessions) + RANK() OVER (ORDER BY conversion_rate)
            + RANK() OVER (ORDER BY revenue_per_session) AS BIGINT) AS underperformance_score
FROM ({CHANNEL_SUMMARY_SQL})
"""

_FILLED_TAGS = """
    CASE WHEN s.utm_source IS NULL OR s.utm_source IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
         THEN 'direct' ELSE s.utm_source END AS utm_source,
    CASE WHEN s.utm_campaign IS NULL OR s.utm_campaign IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
         THEN 'none' ELSE s.utm_campaign END AS utm_campaign,
    CASE WHEN s.utm_content IS NULL OR s.utm_content IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
         THEN 'none' ELSE s.utm_content END AS utm_content"""


def _scorecard_sql(keys: str, inner_cols: str) -> str:
    return f"""
SELECT {keys},
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS orders,
       CAST(COALESCE(SUM(price_usd), 0) AS DECIMAL(18,2)) AS revenue,
       CAST(COUNT(DISTINCT order_id) AS DOUBLE) / COUNT(DISTINCT website_session_id) AS conversion_rate,
       CAST(COALESCE(SUM(price_usd), 0) AS DOUBLE) / COUNT(DISTINCT website_session_id) AS revenue_per_session
FROM (SELECT s.website_session_id, {inner_cols}, o.order_id, o.price_usd
      FROM website_sessions s LEFT JOIN store_orders o ON o.website_session_id = s.website_session_id)
GROUP BY {keys}
"""


CAMPAIGN_SCORECARD_SQL = _scorecard_sql("utm_source, utm_campaign, utm_content", _FILLED_TAGS)
MONTHLY_CHANNEL_SCORECARD_SQL = _scorecard_sql(
    "month, channel_group",
    f"CAST(date_trunc('month', s.created_at) AS DATE) AS month, {_CHANNEL_CASE} AS channel_group",
)
DEVICE_CONVERSION_SQL = _scorecard_sql("device_type", "s.device_type")
REPEAT_SESSION_CONVERSION_SQL = _scorecard_sql("is_repeat_session", "s.is_repeat_session")
