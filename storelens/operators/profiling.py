"""Profiling of the raw tables: structure, completeness, time span and tag domains.

Each table is scanned once with a single aggregate over all of its columns; the per-column
results are then turned into rows with `unpivot`, so the work is one pass per table however
many columns it has.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.tags import SOURCE_DEFAULT, TAG_DEFAULT, UTM_COLUMNS, channel_group_from_raw, fill_missing

TAG_AND_DEVICE_COLUMNS: tuple[str, ...] = (*UTM_COLUMNS, "device_type")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, data_type, row_count, non_null for every column of every table."""
    frames = []
    for name, df in tables.items():
        cols = df.columns
        counts = df.agg(
            F.count(F.lit(1)).alias("__rows"),
            *[F.count(F.col(f"`{c}`")).alias(f"nn_{i}") for i, c in enumerate(cols)],
        )
        per_column = F.array(
            *[
                F.struct(
                    F.lit(i).alias("position"),
                    F.lit(c).alias("column_name"),
                    F.lit(f.dataType.simpleString()).alias("data_type"),
                    F.col(f"nn_{i}").cast("long").alias("non_null"),
                )
                for i, (c, f) in enumerate(zip(cols, df.schema.fields))
            ]
        )
        frames.append(
            counts.select(F.col("__rows").alias("row_count"), F.inline(per_column)).select(
                F.lit(name).alias("table_name"), "column_name", "data_type", "row_count", "non_null", "position"
            )
        )
    return _union(frames).orderBy("table_name", "position").drop("position")


def time_span(tables: Mapping[str, DataFrame], col: str = "created_at") -> DataFrame:
    """table_name, first_at, last_at: earliest and latest non-NULL value of `col` per table."""
    frames = [
        df.agg(F.min(col).alias("first_at"), F.max(col).alias("last_at")).select(
            F.lit(name).alias("table_name"), "first_at", "last_at"
        )
        for name, df in tables.items()
    ]
    return _union(frames)


def preview_rows(
    df: DataFrame,
    cols: Sequence[str] = ("website_session_id", *TAG_AND_DEVICE_COLUMNS),
    n: int = 10,
    order_by: str = "website_session_id",
) -> DataFrame:
    """The first `n` rows by `order_by`, raw values; a top-k, not a full sort."""
    return df.orderBy(order_by).select(*cols).limit(n)


def distinct_values(df: DataFrame, cols: Sequence[str] = TAG_AND_DEVICE_COLUMNS) -> DataFrame:
    """column_name, value: the raw domain of each column, NULL included once."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        [], list(cols), "column_name", "value"
    )
    return long.distinct().orderBy("column_name", F.asc_nulls_first("value"))


def null_counts(sessions: DataFrame, cols: Sequence[str] = UTM_COLUMNS) -> DataFrame:
    """column_name, stage, null_count: NULL tags as stored ('raw') and after filling ('filled')."""
    aggs = []
    for c in cols:
        default = SOURCE_DEFAULT if c == "utm_source" else TAG_DEFAULT
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"raw|{c}"))
        aggs.append(F.count_if(fill_missing(c, default).isNull()).alias(f"filled|{c}"))
    wide = sessions.agg(*aggs)
    long = wide.unpivot([], [f"`{a}`" for c in cols for a in (f"raw|{c}", f"filled|{c}")], "slot", "null_count")
    parts = F.split("slot", r"\|")
    return long.select(
        parts.getItem(1).alias("column_name"),
        parts.getItem(0).alias("stage"),
        F.col("null_count").cast("long").alias("null_count"),
    ).orderBy("column_name", F.desc("stage"))


def value_counts(df: DataFrame, col: str | None = None) -> DataFrame:
    """value, row_count for one column, most frequent first, NULL excluded.

    Without `col`, counts sessions per cleaned channel group.
    """
    if col is None:
        keyed = df.select(channel_group_from_raw().alias("channel_group"))
        counts = keyed.groupBy("channel_group").agg(F.count(F.lit(1)).alias("row_count"))
        return counts.orderBy(F.desc("row_count"), "channel_group")
    keyed = df.select(col).where(F.col(col).isNotNull())
    # Any column's domain may be large, so its frequency table keeps a distributed sort.
    return keyed.groupBy(col).agg(F.count(F.lit(1)).alias("row_count")).orderBy(F.desc("row_count"), col)


def column_completeness(tables: Mapping[str, DataFrame]) -> DataFrame:
    """table_name, column_name, rows, non_null for every column, as one pass per table."""
    prof = profile_columns(tables)
    return prof.select("table_name", "column_name", F.col("row_count").alias("rows"), "non_null")


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
def _sql_union(parts: Sequence[str]) -> str:
    return "\nUNION ALL\n".join(parts)


TIME_SPAN_SQL = _sql_union(
    [
        f"SELECT '{t}' AS table_name, MIN(created_at) AS first_at, MAX(created_at) AS last_at FROM {t}"
        for t in (
            "website_sessions",
            "website_pageviews",
            "store_orders",
            "order_items",
            "order_item_refunds",
            "products",
        )
    ]
)

PREVIEW_ROWS_SQL = """
SELECT website_session_id, utm_source, utm_campaign, utm_content, device_type
FROM website_sessions ORDER BY website_session_id LIMIT 10
"""

DISTINCT_VALUES_SQL = _sql_union(
    [f"SELECT DISTINCT '{c}' AS column_name, {c} AS value FROM website_sessions" for c in TAG_AND_DEVICE_COLUMNS]
)

NULL_COUNTS_SQL = _sql_union(
    [
        f"SELECT '{c}' AS column_name, 'raw' AS stage, CAST(COUNT(*) - COUNT({c}) AS BIGINT) AS null_count "
        f"FROM website_sessions UNION ALL SELECT '{c}', 'filled', CAST(0 AS BIGINT)"
        for c in UTM_COLUMNS
    ]
)

VALUE_COUNTS_SQL = """
SELECT CASE
         WHEN utm_source IS NULL OR utm_source IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')
              OR utm_source = 'direct' THEN 'direct'
         WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search'
         WHEN utm_source = 'socialbook' THEN 'paid_social'
         ELSE 'other'
       END AS channel_group,
       CAST(COUNT(*) AS BIGINT) AS row_count
FROM website_sessions GROUP BY 1
"""


def _profile_sql() -> str:
    from storelens.sources.schemas import SHOP_TABLES

    parts = [
        f"SELECT '{t}' AS table_name, '{f.name}' AS column_name, '{f.dataType.simpleString()}' AS data_type, "
        f"CAST(COUNT(*) AS BIGINT) AS row_count, CAST(COUNT({f.name}) AS BIGINT) AS non_null FROM {t}"
        for t, (schema, _) in SHOP_TABLES.items()
        for f in schema.fields
    ]
    return _sql_union(parts)


PROFILE_COLUMNS_SQL = _profile_sql()
