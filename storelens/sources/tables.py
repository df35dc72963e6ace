"""Readers for the six raw shop tables.

Tables are read lazily with their declared schemas, so Spark skips schema inference and every
analysis gets column pruning and filter pushdown into the Parquet scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from storelens.sources.schemas import MARKETING_SPEND, SHOP_TABLES


def table_path(folder: str, name: str) -> str:
    """Location of one table under a folder: `<folder>/<name>.parquet` (file or directory)."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One shop table from `<folder>/<name>.parquet`, with its declared schema."""
    schema, _ = SHOP_TABLES[name]
    return spark.read.schema(schema).parquet(table_path(folder, name))


def read_marketing_spend(spark: SparkSession, folder: str) -> DataFrame:
    """The ad spend ledger. It is no part of the shop load, so only the spend analyses read it."""
    return spark.read.schema(MARKETING_SPEND).parquet(table_path(folder, "marketing_spend"))


@dataclass(frozen=True)
class ShopTables:
    """The six raw tables. Attributes are lazy DataFrames; nothing is read until an action."""

    website_sessions: DataFrame
    website_pageviews: DataFrame
    store_orders: DataFrame
    order_items: DataFrame
    order_item_refunds: DataFrame
    products: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in SHOP_TABLES}


def read_shop_tables(spark: SparkSession, folder: str) -> ShopTables:
    """All six tables from one folder of Parquet files."""
    return ShopTables(**{name: read_table(spark, folder, name) for name in SHOP_TABLES})


def read_catalog_tables(spark: SparkSession, database: str) -> ShopTables:
    """All six tables from a catalog database, e.g. one filled by `publish_tables`."""
    return ShopTables(**{name: spark.table(f"{database}.{name}") for name in SHOP_TABLES})
