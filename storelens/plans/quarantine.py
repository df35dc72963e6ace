"""Publishing only shop rows whose keys and links hold, and setting the others aside.

Each table is written once, split by `status`: `published`, `repeated` (another row with the same id
was kept) or `orphaned` (its parent row is missing or itself orphaned). Tables follow their parents,
so an order without a session takes its items and their refunds with it.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.sources.tables import ShopTables

# Table -> its parent and the column that names the parent's id, parents first. A table's first column is its id.
PARENTS: dict[str, tuple[str, str] | None] = {
    "website_sessions": None,
    "website_pageviews": ("website_sessions", "website_session_id"),
    "store_orders": ("website_sessions", "website_session_id"),
    "order_items": ("store_orders", "order_id"),
    "order_item_refunds": ("order_items", "order_item_id"),
}

ROWS_PER_TASK = 250_000


def checked_rows(rows: DataFrame, parents: DataFrame | None, link: str | None) -> DataFrame:
    """All rows with their `status`. `parents` has the published parent ids as `parent_id`.

    Of rows with the same id the first by all their values is kept, so reruns keep the same one.
    """
    key, *others = rows.columns
    lost = F.lit(False)
    # Rows are sorted whole to find the first ones and again to be written, so no task gets many of them.
    partitions = rows.count() // ROWS_PER_TASK + 1
    if parents is not None:
        rows = rows.join(parents, rows[link] == parents["parent_id"], "left")
        lost = F.col("parent_id").isNull()
    kept = F.row_number().over(Window.partitionBy(key).orderBy(*others)) == 1
    status = F.when(~kept, "repeated").when(lost, "orphaned").otherwise("published")
    return rows.repartition(partitions, key).withColumn("status", status).select(key, *others, "status")


def published_rows(spark: SparkSession, target: str, table: str) -> DataFrame:
    """The clean table: every id once, every parent there."""
    return spark.read.parquet(f"{target}/{table}").where("status = 'published'").drop("status")


def publish_sound_rows(shop: ShopTables, target: str) -> DataFrame:
    """Write the five tables below `target`, replacing earlier ones, and count each one's rows by status."""
    spark, reports = shop.website_sessions.sparkSession, []
    for table, parent in PARENTS.items():
        parents = link = None
        if parent:
            above, link = parent
            ids = published_rows(spark, target, above)
            parents = ids.select(F.col(ids.columns[0]).alias("parent_id"))
        checked_rows(getattr(shop, table), parents, link).write.mode("overwrite").partitionBy("status").parquet(f"{target}/{table}")
        counts = [F.count_if(F.col("status") == s).alias(s) for s in ("published", "repeated", "orphaned")]
        stored = spark.read.parquet(f"{target}/{table}")
        reports.append(stored.agg(F.count(F.lit(1)).alias("rows_read"), *counts).select(F.lit(table).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, reports)


def _count_sql(table: str, key: str, parent: str | None) -> str:
    orphans = f"COUNT(DISTINCT {key}) - (SELECT COUNT(*) FROM sound_{table})" if parent else "0"
    return (
        f"SELECT '{table}' AS table_name, COUNT(*) AS rows_read, (SELECT COUNT(*) FROM sound_{table}) AS published, "
        f"COUNT(*) - COUNT(DISTINCT {key}) AS repeated, {orphans} AS orphaned FROM {table}"
    )


# Check SQL (DuckDB, tables registered as views under their own names), used by the tests. Rows that share an id share their links.
SOUND_ROWS_SQL = """
WITH sound_website_sessions AS (SELECT DISTINCT website_session_id FROM website_sessions),
sound_website_pageviews AS (SELECT DISTINCT website_pageview_id FROM website_pageviews JOIN sound_website_sessions USING (website_session_id)),
sound_store_orders AS (SELECT DISTINCT order_id FROM store_orders JOIN sound_website_sessions USING (website_session_id)),
sound_order_items AS (SELECT DISTINCT order_item_id FROM order_items JOIN sound_store_orders USING (order_id)),
sound_order_item_refunds AS (SELECT DISTINCT order_item_refund_id FROM order_item_refunds JOIN sound_order_items USING (order_item_id))
""" + "\nUNION ALL\n".join(
    _count_sql(table, key, PARENTS[table])
    for table, key in {
        "website_sessions": "website_session_id", "website_pageviews": "website_pageview_id", "store_orders": "order_id",
        "order_items": "order_item_id", "order_item_refunds": "order_item_refund_id",
    }.items()
)
