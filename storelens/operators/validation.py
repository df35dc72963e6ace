"""Data checks that report instead of raising: key uniqueness, links and fan-out.

Checks follow the shop's loading rules: NULL is a value (one NULL key is unique, two are not,
and a NULL child key matches a NULL parent key), empty tables pass, and a failed check stops
nothing. Child tables are first reduced to one row per key with a partial aggregate, so a key
that holds a third of all rows costs one row per task before any shuffle or join.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Table -> its primary key column.
PRIMARY_KEYS: dict[str, str] = {
    "website_sessions": "website_session_id",
    "website_pageviews": "website_pageview_id",
    "store_orders": "order_id",
    "order_items": "order_item_id",
    "order_item_refunds": "order_item_refund_id",
}

# (child table, parent table, key column) for every table link.
FOREIGN_KEYS: tuple[tuple[str, str, str], ...] = (
    ("store_orders", "website_sessions", "website_session_id"),
    ("website_pageviews", "website_sessions", "website_session_id"),
    ("order_items", "store_orders", "order_id"),
    ("order_item_refunds", "order_items", "order_item_id"),
)


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def key_check(df: DataFrame, key: str) -> DataFrame:
    """row_count, distinct_keys, is_unique for one key column (NULL counted as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.coalesce(F.max("n") <= 1, F.lit(True)).alias("is_unique"),
    )


def check_primary_keys(tables: Mapping[str, DataFrame], keys: Mapping[str, str] = PRIMARY_KEYS) -> DataFrame:
    """table_name, key_name, row_count, distinct_keys, is_unique for each keyed table."""
    frames = [
        key_check(tables[t], k).select(F.lit(t).alias("table_name"), F.lit(k).alias("key_name"), "*")
        for t, k in keys.items()
    ]
    return _union(frames)


def orphan_count(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """One row, orphan_rows: child rows whose key has no parent row (NULL matches NULL)."""
    per_key = child.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(key).alias("parent_key")).distinct()
    orphans = per_key.join(parent_keys, per_key[key].eqNullSafe(parent_keys["parent_key"]), "left_anti")
    return orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("orphan_rows"))


def check_foreign_keys(
    tables: Mapping[str, DataFrame], links: Sequence[tuple[str, str, str]] = FOREIGN_KEYS
) -> DataFrame:
    """child, parent, key_name, orphan_rows, is_valid for each link; an empty child passes."""
    frames = [
        orphan_count(tables[c], tables[p], k).select(
            F.lit(c).alias("child"),
            F.lit(p).alias("parent"),
            F.lit(k).alias("key_name"),
            "orphan_rows",
            (F.col("orphan_rows") == 0).alias("is_valid"),
        )
        for c, p, k in links
    ]
    return _union(frames)


def fanout_stats(child: DataFrame, parent_key: str) -> DataFrame:
    """parents, mean, std, min, p25, p50, p75, max of child rows per non-NULL parent key.

    Quartiles interpolate linearly between order statistics (exact `percentile`); its buffer
    holds one entry per distinct count value, not per parent.
    """
    per_parent = child.where(F.col(parent_key).isNotNull()).groupBy(parent_key).agg(F.count(F.lit(1)).alias("n"))
    q = F.percentile(F.col("n"), F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)))
    return per_parent.agg(
        F.count(F.lit(1)).alias("parents"),
        F.avg("n").alias("mean"),
        F.stddev_samp("n").alias("std"),
        F.min("n").cast("long").alias("min"),
        q.alias("q"),
        F.max("n").cast("long").alias("max"),
    ).select(
        "parents",
        "mean",
        "std",
        "min",
        F.col("q")[0].alias("p25"),
        F.col("q")[1].alias("p50"),
        F.col("q")[2].alias("p75"),
        "max",
    )


def cardinality_profile(orders: DataFrame, pageviews: DataFrame, parent_key: str = "website_session_id") -> DataFrame:
    """Fan-out of orders and of page views per session, one row per relation."""
    return fanout_stats(orders, parent_key).select(F.lit("orders_per_session").alias("relation"), "*").unionByName(
        fanout_stats(pageviews, parent_key).select(F.lit("pageviews_per_session").alias("relation"), "*")
    )


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
CHECK_PRIMARY_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{t}' AS table_name, '{k}' AS key_name, CAST(COUNT(*) AS BIGINT) AS row_count,
       CAST(COUNT(DISTINCT {k}) + MAX(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END) AS BIGINT) AS distinct_keys,
       COUNT(*) = COUNT(DISTINCT {k}) + COALESCE(MAX(CASE WHEN {k} IS NULL THEN 1 ELSE 0 END), 0)
         AS is_unique
FROM {t}"""
    for t, k in PRIMARY_KEYS.items()
)

CHECK_FOREIGN_KEYS_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{c}' AS child, '{p}' AS parent, '{k}' AS key_name,
       CAST(COUNT(*) AS BIGINT) AS orphan_rows, COUNT(*) = 0 AS is_valid
FROM {c} x WHERE NOT EXISTS (SELECT 1 FROM {p} y WHERE y.{k} IS NOT DISTINCT FROM x.{k})"""
    for c, p, k in FOREIGN_KEYS
)

CARDINALITY_PROFILE_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{rel}' AS relation, CAST(COUNT(*) AS BIGINT) AS parents, AVG(n) AS mean, STDDEV_SAMP(n) AS std,
       CAST(MIN(n) AS BIGINT) AS min, quantile_cont(n, 0.25) AS p25, quantile_cont(n, 0.5) AS p50,
       quantile_cont(n, 0.75) AS p75, CAST(MAX(n) AS BIGINT) AS max
FROM (SELECT website_session_id, COUNT(*) AS n FROM {t} WHERE website_session_id IS NOT NULL GROUP BY 1)"""
    for rel, t in (("orders_per_session", "store_orders"), ("pageviews_per_session", "website_pageviews"))
)
