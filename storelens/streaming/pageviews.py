"""Streaming jobs over the page-view log: ingest, daily traffic and the live funnel.

The log arrives as files; repeated rows (same page view id) must count once and late rows,
however late, must still count in their own day. De-duplication therefore keeps its keys with
no watermark, in the state store, and every aggregate downstream of it is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from storelens.operators.funnels import funnel_report
from storelens.plans.facts import FUNNEL_STEPS
from storelens.streaming.common import (
    await_all,
    newest_result,
    prefer_rocksdb_state,
    start_append,
    start_complete,
)

ANY_STEP = "_any"


def ingest_pageviews(stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Append each distinct page view (by id) to `table`, exactly once across restarts."""
    prefer_rocksdb_state(stream.sparkSession)
    distinct = stream.dropDuplicates(["website_pageview_id"])
    return start_append(distinct, table, checkpoint, every)


def daily_traffic_stream(stream: DataFrame) -> DataFrame:
    """Running per-day counts of distinct page views and distinct sessions.

    Each view yields two keys for its day: its own id (kind 'pageview') and its session (kind
    'session'). One de-duplication over (day, kind, key) and one count per (day, kind) give both
    measures in a single stateful pass.
    """
    day = F.col("created_at").cast("date")
    keys = stream.select(
        day.alias("day"),
        F.explode(
            F.array(
                F.struct(F.lit("pageview").alias("kind"), F.col("website_pageview_id").alias("key")),
                F.struct(F.lit("session").alias("kind"), F.col("website_session_id").alias("key")),
            )
        ).alias("k"),
    ).select("day", "k.kind", "k.key")
    return keys.dropDuplicates(["day", "kind", "key"]).groupBy("day", "kind").agg(F.count(F.lit(1)).alias("n"))


def daily_traffic_table(counts: DataFrame) -> DataFrame:
    """day, pageviews, sessions from the (day, kind, n) result of the stream."""
    return counts.groupBy("day").agg(
        F.sum(F.when(F.col("kind") == "pageview", F.col("n"))).cast("long").alias("pageviews"),
        F.sum(F.when(F.col("kind") == "session", F.col("n"))).cast("long").alias("sessions"),
    )


def funnel_stream(stream: DataFrame, steps: dict[str, tuple[str, ...]] = FUNNEL_STEPS) -> DataFrame:
    """Running count of distinct sessions per funnel step (plus all sessions, as '_any')."""
    tags = [F.lit(ANY_STEP)] + [
        F.when(F.col("pageview_url").isin(list(urls)), F.lit(step)) for step, urls in steps.items()
    ]
    reached = stream.select("website_session_id", F.explode(F.array(*tags)).alias("step")).where(
        F.col("step").isNotNull()
    )
    return (
        reached.dropDuplicates(["website_session_id", "step"])
        .groupBy("step")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def funnel_table(counts: DataFrame, steps: dict[str, tuple[str, ...]] = FUNNEL_STEPS) -> DataFrame:
    """The one-row funnel (counts, drops, drop rates) from the per-step result of the stream."""

    def count_of(step: str):
        return F.coalesce(F.sum(F.when(F.col("step") == step, F.col("sessions"))), F.lit(0)).cast("long")

    row = counts.agg(count_of(ANY_STEP).alias("sessions"), *[count_of(s).alias(f"to_{s}") for s in steps])
    return funnel_report(row, steps)


def start_daily_traffic(stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the daily counts below `table` current; `read_daily_traffic` reads them at any time."""
    prefer_rocksdb_state(stream.sparkSession)
    return start_complete(daily_traffic_stream(stream), table, checkpoint, every)


def read_daily_traffic(spark: SparkSession, table: str) -> DataFrame:
    return daily_traffic_table(newest_result(spark, table))


def run_daily_traffic(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Bring the daily traffic table up to date with all available files and return it."""
    await_all([start_daily_traffic(stream, table, checkpoint)])
    return read_daily_traffic(stream.sparkSession, table)


def start_funnel(stream: DataFrame, table: str, checkpoint: str, every: str | None = None) -> StreamingQuery:
    """Keep the funnel's step counts below `table` current; `read_funnel` reads them at any time."""
    prefer_rocksdb_state(stream.sparkSession)
    return start_complete(funnel_stream(stream), table, checkpoint, every)


def read_funnel(spark: SparkSession, table: str) -> DataFrame:
    return funnel_table(newest_result(spark, table))


def run_funnel(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Bring the funnel up to date with all available files and return its one row."""
    await_all([start_funnel(stream, table, checkpoint)])
    return read_funnel(stream.sparkSession, table)


def run_ingest(stream: DataFrame, table: str, checkpoint: str) -> DataFrame:
    """Ingest all available page-view files and return the analysis table."""
    await_all([ingest_pageviews(stream, table, checkpoint)])
    spark: SparkSession = stream.sparkSession
    return spark.read.schema(stream.schema).parquet(table)


# Check SQL (DuckDB) for the final tables of the streaming jobs, over the page-view table.
DAILY_TRAFFIC_SQL = """
SELECT CAST(created_at AS DATE) AS day, CAST(COUNT(DISTINCT website_pageview_id) AS BIGINT) AS pageviews,
       CAST(COUNT(DISTINCT website_session_id) AS BIGINT) AS sessions
FROM website_pageviews GROUP BY 1
"""

INGESTED_PAGEVIEWS_SQL = """
SELECT DISTINCT website_pageview_id, created_at, website_session_id, pageview_url FROM website_pageviews
"""
