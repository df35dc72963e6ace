"""The load job: read the six raw tables, clean sessions, check keys and links, publish.

Only sessions change: missing tags are filled and the channel group is added. The other tables
are published as read, repeats, orphans and dirty text included, because the analyses define
their own handling of them. Check results are written next to the tables and never stop the
load. Every table is replaced whole, so a rerun after a stop leaves the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.operators.cleaning import clean_sessions
from storelens.operators.validation import check_foreign_keys, check_primary_keys
from storelens.sources.publish import publish_tables, run_concurrently
from storelens.sources.tables import ShopTables


@dataclass(frozen=True)
class LoadResult:
    """What a load wrote: the table report and the two check reports, all read back."""

    tables: DataFrame
    primary_keys: DataFrame
    foreign_keys: DataFrame


def cleaned_tables(raw: ShopTables) -> dict[str, DataFrame]:
    """The six tables as they are published: sessions cleaned, the rest untouched."""
    tables = raw.as_dict()
    tables["website_sessions"] = clean_sessions(raw.website_sessions, grain=None)
    return tables


def load_shop_tables(raw: ShopTables, target: str) -> LoadResult:
    """Clean, check and publish the six tables under `target`; checks go to `<target>/quality`."""
    quality = f"{target.rstrip('/')}/quality"
    spark = raw.website_sessions.sparkSession
    run_concurrently(
        [
            lambda: publish_tables(
                {
                    "primary_keys": check_primary_keys(raw.as_dict()),
                    "foreign_keys": check_foreign_keys(raw.as_dict()),
                },
                quality,
                drop=(),
            ),
            lambda: publish_tables(cleaned_tables(raw), target),
        ],
        max_workers=2,
    )
    return LoadResult(
        tables=_read_back(spark, target, list(raw.as_dict())),
        primary_keys=spark.read.parquet(f"{quality}/primary_keys"),
        foreign_keys=spark.read.parquet(f"{quality}/foreign_keys"),
    )


def _read_back(spark, target: str, names: list[str]) -> DataFrame:
    frames = [
        spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("table_name"), "row_count"
        )
        for name in names
    ]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


# Check SQL (DuckDB): the published tables hold exactly the rows read, repeats included.
PUBLISHED_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count FROM {t}"
    for t in ("website_sessions", "website_pageviews", "store_orders", "order_items", "order_item_refunds", "products")
)
