"""The monthly mart after a second load: equal to a full rebuild, with untouched months left alone."""

from __future__ import annotations

import os
from dataclasses import fields

from pyspark.sql import functions as F

from storelens.plans.mart_refresh import publish_monthly_mart, refresh_monthly_mart
from storelens.plans.session_mart import session_activity, session_rows
from storelens.sources.tables import ShopTables, read_shop_tables


def rows_where(shop, condition):
    return ShopTables(**{f.name: getattr(shop, f.name).where(condition) for f in fields(shop)})


def files(path):
    found = {}
    for folder, _, names in os.walk(path):
        for name in names:
            if name.endswith(".parquet"):
                found.setdefault(os.path.basename(folder), set()).add((name, os.stat(os.path.join(folder, name)).st_mtime_ns))
    return found


def test_refresh_equals_a_full_rebuild(spark, data_dir, tmp_path):
    """A few late rows join older months: each kind of row leads to its session's month."""
    shop, path = read_shop_tables(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "mart")
    # The second load: all rows of one month, and single refunds and items of orders from any time.
    late = F.col("created_at").between(F.lit("2014-03-01").cast("timestamp_ntz"), F.lit("2014-03-31").cast("timestamp_ntz"))
    some = {"order_items": late | (F.col("order_item_id") == 3), "order_item_refunds": late | (F.col("order_item_refund_id") == 2)}
    new = ShopTables(**{f.name: getattr(shop, f.name).where(some.get(f.name, late)) for f in fields(shop)})
    old = ShopTables(**{f.name: getattr(shop, f.name).where(~some.get(f.name, late)) for f in fields(shop)})

    publish_monthly_mart(old, path)
    before = files(path)
    months = refresh_monthly_mart(shop, new, path)
    after = files(path)

    whole = session_rows(shop)
    stored = spark.read.parquet(path).select(whole.columns)
    assert stored.exceptAll(whole).count() == whole.exceptAll(stored).count() == 0
    replaced = {f"month={m}" for m in months}
    assert {m for m in after if after[m] != before.get(m)} == replaced
    assert len(replaced) < len(after)
    # A rerun of the same load changes nothing.
    assert refresh_monthly_mart(shop, new, path) == months
    assert spark.read.parquet(path).count() == whole.count()


def test_an_empty_load_touches_nothing(spark, data_dir, tmp_path):
    shop, path = read_shop_tables(spark, os.path.join(data_dir, "sf0.001")), str(tmp_path / "mart")
    publish_monthly_mart(shop, path)
    before = files(path)
    assert refresh_monthly_mart(shop, rows_where(shop, F.lit(False)), path) == []
    assert files(path) == before


def test_sessions_are_summed_in_a_fixed_number_of_partitions(spark, data_dir):
    """Merged partitions would be sorted in few tasks, whose memory grows with the tables."""
    shop = read_shop_tables(spark, os.path.join(data_dir, "sf0.001"))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    assert session_activity(shop).rdd.getNumPartitions() == partitions
