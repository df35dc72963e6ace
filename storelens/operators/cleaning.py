"""Cleaning and derivation of the raw tables: timestamps, tag defaults, channel groups, periods.

Each operator maps rows one to one with built-in expressions, so it adds no shuffle and fuses
into the scan's codegen stage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import period_start
from storelens.functions.tags import (
    CHANNEL_DEFAULT,
    CHANNEL_MAPPING,
    SOURCE_DEFAULT,
    TAG_DEFAULT,
    channel_group_of,
    fill_missing,
)

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss"


def parse_timestamps(df: DataFrame, cols: Sequence[str] = ("created_at",), fmt: str = TIMESTAMP_FORMAT) -> DataFrame:
    """Turn text columns into timestamps without zone.

    NULL text stays NULL. Text that does not parse fails the job when evaluated, instead of
    silently becoming NULL.
    """
    out = {}
    for c in cols:
        text = F.col(c).cast("string")
        # Parsed straight to a timestamp without zone, so no session time zone can shift it.
        # Under ANSI mode a bad value already raises here; otherwise the check below does.
        parsed = F.to_timestamp_ntz(text, F.lit(fmt))
        bad = text.isNotNull() & parsed.isNull()
        out[c] = F.when(bad, F.raise_error(F.concat(F.lit(f"unparsable {c}: "), text))).otherwise(parsed).cast(
            "timestamp_ntz"
        )
    return df.withColumns(out)


def timestamp_parse_report(
    tables: Mapping[str, DataFrame], col: str = "created_at", compare_to: str | None = None, fmt: str = TIMESTAMP_FORMAT
) -> DataFrame:
    """Parse text column `col` of each table; report table_name, rows, mismatches, first_at, last_at.

    mismatches counts rows whose parsed value differs from the `compare_to` column (0 without
    one); first_at and last_at are the earliest and latest parsed values.
    """
    frames = []
    for name, df in tables.items():
        parsed = parse_timestamps(df, [col], fmt)
        differs = ~F.col(col).eqNullSafe(F.col(compare_to)) if compare_to else F.lit(False)
        frames.append(
            parsed.agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_if(differs).alias("mismatches"),
                F.min(col).alias("first_at"),
                F.max(col).alias("last_at"),
            ).select(F.lit(name).alias("table_name"), "rows", "mismatches", "first_at", "last_at")
        )
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def fill_utm_defaults(
    sessions: DataFrame,
    source_default: str = SOURCE_DEFAULT,
    tag_default: str = TAG_DEFAULT,
) -> DataFrame:
    """Missing tags become 'direct' (source) and 'none' (campaign, content); present text stays."""
    return sessions.withColumns(
        {
            "utm_source": fill_missing("utm_source", source_default),
            "utm_campaign": fill_missing("utm_campaign", tag_default),
            "utm_content": fill_missing("utm_content", tag_default),
        }
    )


def classify_channel(
    sessions: DataFrame,
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
    source_col: str = "utm_source",
    out_col: str = "channel_group",
) -> DataFrame:
    """Add the channel group of each session's source, after filling a missing source."""
    filled = fill_missing(source_col, SOURCE_DEFAULT)
    return sessions.withColumns({source_col: filled, out_col: channel_group_of(filled, mapping, default)})


def add_period(df: DataFrame, col: str = "created_at", grain: str = "month", out_col: str | None = None) -> DataFrame:
    """Add the first day of the calendar period of `col`; the column is named after the grain."""
    return df.withColumn(out_col or grain, period_start(col, grain))


def clean_sessions(
    sessions: DataFrame,
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
    grain: str | None = "month",
) -> DataFrame:
    """The cleaned session table: filled tags, channel group and, unless grain is None, period."""
    out = classify_channel(fill_utm_defaults(sessions), mapping, default)
    if grain is not None:
        out = add_period(out, "created_at", grain)
    return out


def entity_periods(sessions: DataFrame, orders: DataFrame, grain: str = "month") -> DataFrame:
    """One row per session and per order with the calendar period of its own creation time."""
    period = period_start("created_at", grain).alias(grain)
    s = sessions.select(F.lit("session").alias("entity"), F.col("website_session_id").alias("id"), period)
    o = orders.select(F.lit("order").alias("entity"), F.col("order_id").alias("id"), period)
    return s.unionByName(o)


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
_MISSING = "IS NULL OR {c} IN ('', 'NULL', 'null', 'NA', 'NaN', 'None')"


def _filled_sql(c: str, default: str) -> str:
    return f"CASE WHEN {c} {_MISSING.format(c=c)} THEN '{default}' ELSE {c} END"


_CHANNEL_SQL = f"""CASE {_filled_sql('utm_source', 'direct')}
         WHEN 'direct' THEN 'direct' WHEN 'gsearch' THEN 'paid_search' WHEN 'bsearch' THEN 'paid_search'
         WHEN 'socialbook' THEN 'paid_social' ELSE 'other' END"""

FILL_UTM_DEFAULTS_SQL = f"""
SELECT website_session_id, {_filled_sql('utm_source', 'direct')} AS utm_source,
       {_filled_sql('utm_campaign', 'none')} AS utm_campaign, {_filled_sql('utm_content', 'none')} AS utm_content
FROM website_sessions
"""

CLASSIFY_CHANNEL_SQL = f"""
SELECT website_session_id, {_filled_sql('utm_source', 'direct')} AS utm_source, {_CHANNEL_SQL} AS channel_group
FROM website_sessions
"""

ADD_PERIOD_SQL = """
SELECT 'session' AS entity, website_session_id AS id, CAST(date_trunc('month', created_at) AS DATE) AS month
FROM website_sessions
UNION ALL
SELECT 'order', order_id, CAST(date_trunc('month', created_at) AS DATE) FROM store_orders
"""

CLEAN_SESSIONS_SQL = f"""
SELECT website_session_id, created_at, user_id, is_repeat_session,
       {_filled_sql('utm_source', 'direct')} AS utm_source,
       {_filled_sql('utm_campaign', 'none')} AS utm_campaign, {_filled_sql('utm_content', 'none')} AS utm_content,
       device_type, http_referer, {_CHANNEL_SQL} AS channel_group,
       CAST(date_trunc('month', created_at) AS DATE) AS month
FROM website_sessions
"""
