"""Streaming channel scorecard: sessions and orders arrive as two streams.

An order may arrive before or long after its session, so orders are matched to sessions with a
stream-stream inner join that keeps both sides in state (no watermark) and emits each order once
when its session is known; orders of sessions that never arrive are never emitted. The matched
orders land in an append-only table. A second query unions the session stream and the matched
orders and keeps per-channel totals in complete mode; the scorecard's ratios are computed from
those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from storelens.functions.numeric import MONEY_TYPE, ratio
from storelens.functions.tags import channel_group_from_raw
from storelens.streaming.common import (
    await_all,
    newest_result,
    prefer_rocksdb_state,
    read_stream,
    start_append,
    start_complete,
)

MATCHED_ORDER_SCHEMA = "website_session_id bigint, order_id bigint, price_usd decimal(10,2), channel_group string"


def match_orders(sessions: DataFrame, orders: DataFrame, work: str, every: str | None = None) -> StreamingQuery:
    """Append each order, with its session's channel group, once the session has arrived."""
    prefer_rocksdb_state(sessions.sparkSession)
    s = sessions.select("website_session_id", channel_group_from_raw().alias("channel_group"))
    o = orders.select("website_session_id", "order_id", "price_usd")
    matched = o.join(s, "website_session_id", "inner").select(
        "website_session_id", "order_id", "price_usd", "channel_group"
    )
    return start_append(matched, f"{work}/matched_orders", f"{work}/checkpoints/match", every)


def channel_totals_stream(sessions: DataFrame, matched_orders: DataFrame) -> DataFrame:
    """Running sessions, orders and revenue per channel group from the two inputs."""
    s = sessions.select(
        channel_group_from_raw().alias("channel_group"),
        F.lit(1).cast("long").alias("sessions"),
        F.lit(0).cast("long").alias("orders"),
        F.lit(0).cast(MONEY_TYPE).alias("revenue"),
    )
    o = matched_orders.select(
        "channel_group",
        F.lit(0).cast("long").alias("sessions"),
        F.lit(1).cast("long").alias("orders"),
        F.col("price_usd").cast(MONEY_TYPE).alias("revenue"),
    )
    return (
        s.unionByName(o)
        .groupBy("channel_group")
        .agg(
            F.sum("sessions").alias("sessions"),
            F.sum("orders").alias("orders"),
            F.sum("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def scorecard_table(totals: DataFrame) -> DataFrame:
    """The channel scorecard from the per-channel totals; channels without sessions drop out."""
    return totals.where(F.col("sessions") > 0).select(
        "channel_group",
        F.col("sessions").cast("long").alias("sessions"),
        F.col("orders").cast("long").alias("orders"),
        F.col("revenue").cast(MONEY_TYPE).alias("revenue"),
        ratio("orders", "sessions").alias("conversion_rate"),
        ratio("revenue", "sessions").alias("revenue_per_session"),
    )


def keep_totals(sessions: DataFrame, work: str, every: str | None = None) -> StreamingQuery:
    """Keep the totals per channel current, from the sessions and the orders matched so far."""
    matched = read_stream(sessions.sparkSession, f"{work}/matched_orders", StructType.fromDDL(MATCHED_ORDER_SCHEMA))
    return start_complete(channel_totals_stream(sessions, matched), f"{work}/channel_totals", f"{work}/checkpoints/totals", every)


def start_channel_scorecard(sessions: DataFrame, orders: DataFrame, work: str, every: str = "1 minute") -> list[StreamingQuery]:
    """Match orders and update the scorecard side by side, for as long as both queries run."""
    return [match_orders(sessions, orders, work, every), keep_totals(sessions, work, every)]


def read_channel_scorecard(spark: SparkSession, work: str) -> DataFrame:
    return scorecard_table(newest_result(spark, f"{work}/channel_totals"))


def run_channel_scorecard(sessions: DataFrame, orders: DataFrame, work: str) -> DataFrame:
    """Bring the scorecard up to date with all available files and return it.

    The totals stop at what is there when they start, so all orders are matched before.
    """
    await_all([match_orders(sessions, orders, work)])
    await_all([keep_totals(sessions, work)])
    return read_channel_scorecard(sessions.sparkSession, work)
