"""CSV exports, publishing and the load job: exact round trips in fresh folders."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from support import duck_views

from storelens.operators.profiling import column_completeness, profile_columns
from storelens.plans.load_job import load_shop_tables
from storelens.sources.csv_exports import CSV_OPTIONS, read_csv_table
from storelens.sources.publish import publish_tables
from storelens.sources.schemas import PRODUCTS, WEBSITE_SESSIONS
from storelens.sources.tables import read_catalog_tables, read_shop_tables

# Made-up export rows: a shuffled header, every missing-value token, a quoted comma, text
# 'none' that must stay, and a column the schema does not declare.
ODD_EXPORT = """device_type,extra,utm_content,website_session_id,http_referer,utm_campaign,created_at,utm_source,user_id,is_repeat_session
mobile,x,NA,1,"https://a.example/?q=1,2",none,2021-01-05 10:00:00,gsearch,10,0
,y,NaN,2,,None,2021-01-06 11:30:15,NULL,11,1
desktop,,null,3,,,2021-02-01 00:00:00,,12,0
desktop,z,ad_1,4,,brand,2021-02-02 23:59:59, gsearch,13,1
"""


def test_csv_reads_by_header_and_nulls_tokens(spark, tmp_path):
    path = tmp_path / "sessions.csv"
    path.write_text(ODD_EXPORT)
    df = read_csv_table(spark, str(path), WEBSITE_SESSIONS)
    assert df.columns[: len(WEBSITE_SESSIONS)] == WEBSITE_SESSIONS.fieldNames() and df.columns[-1] == "extra"
    rows = {r.website_session_id: r for r in df.collect()}
    assert rows[1].http_referer == "https://a.example/?q=1,2" and rows[1].utm_campaign == "none"
    assert rows[1].utm_content is None and rows[2].utm_content is None and rows[3].utm_content is None
    assert rows[2].utm_source is None and rows[2].utm_campaign is None and rows[2].device_type is None
    assert rows[4].utm_source == " gsearch"
    assert rows[2].created_at == dt.datetime(2021, 1, 6, 11, 30, 15)
    assert df.schema["created_at"].dataType.typeName() == "timestamp_ntz"


def test_csv_text_with_line_breaks_comes_back_whole(spark, tmp_path):
    names = ["two\nlines", 'a "quoted", word\n\nand more', ",", '"', "plain", " spaces ", 'ends with "\n']
    products = spark.createDataFrame([(n, name) for n, name in enumerate(names)], "product_id long, product_name string")
    products = products.withColumn("created_at", F.lit("2012-03-19 08:00:00"))
    path = str(tmp_path / "products.csv")
    products.write.options(**CSV_OPTIONS, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)
    back = read_csv_table(spark, path, PRODUCTS)
    assert [r.product_name for r in back.orderBy("product_id").collect()] == names


def test_csv_bad_time_fails(spark, tmp_path):
    path = tmp_path / "sessions.csv"
    path.write_text(ODD_EXPORT.replace("2021-02-01 00:00:00", "2021-02-30 00:00:00"))
    with pytest.raises(Exception):
        read_csv_table(spark, str(path), WEBSITE_SESSIONS).collect()


def test_publish_replaces_and_drops_helper_column(spark, data_dir, tmp_path):
    tables = read_shop_tables(spark, os.path.join(data_dir, "odd")).as_dict()
    tables["website_sessions"] = tables["website_sessions"].withColumn("month", tables["website_sessions"]["created_at"])
    target = str(tmp_path / "published")
    first = sorted(publish_tables(tables, target).collect())
    second = sorted(publish_tables(tables, target).collect())
    assert first == second
    counts = {r.table_name: r.row_count for r in second}
    con = duck_views(os.path.join(data_dir, "odd"))
    for name, n in counts.items():
        assert n == con.sql(f"SELECT COUNT(*) FROM {name}").fetchall()[0][0]
    assert "month" not in spark.read.parquet(f"{target}/website_sessions").columns


def test_load_job_cleans_sessions_only(spark, data_dir, tmp_path):
    raw = read_shop_tables(spark, os.path.join(data_dir, "odd"))
    result = load_shop_tables(raw, str(tmp_path / "load"))
    assert {r.table_name for r in result.tables.collect()} == set(raw.as_dict())
    sessions = spark.read.parquet(str(tmp_path / "load" / "website_sessions"))
    assert "channel_group" in sessions.columns and "month" not in sessions.columns
    assert sessions.where("utm_source IS NULL OR utm_source IN ('', 'NULL')").count() == 0
    pageviews = spark.read.parquet(str(tmp_path / "load" / "website_pageviews"))
    assert pageviews.count() == raw.website_pageviews.count()
    assert {r.table_name for r in result.primary_keys.collect()} == {
        "website_sessions", "website_pageviews", "store_orders", "order_items", "order_item_refunds"
    }
    assert result.foreign_keys.count() == 4


def test_profile_columns_matches_counts(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    got = {(r.table_name, r.column_name): r for r in profile_columns(read_shop_tables(spark, folder).as_dict()).collect()}
    con = duck_views(folder)
    for (table, column), r in got.items():
        rows, non_null = con.sql(f"SELECT COUNT(*), COUNT({column}) FROM {table}").fetchall()[0]
        assert (r.row_count, r.non_null) == (rows, non_null)
    assert got[("store_orders", "price_usd")].data_type == "decimal(10,2)"
    assert got[("website_sessions", "created_at")].data_type == "timestamp_ntz"
    completeness = column_completeness(read_shop_tables(spark, folder).as_dict())
    assert completeness.columns == ["table_name", "column_name", "rows", "non_null"]


def test_publish_to_catalog_and_read_back(spark, data_dir):
    tables = read_shop_tables(spark, os.path.join(data_dir, "sf0.001")).as_dict()
    spark.sql("CREATE DATABASE IF NOT EXISTS shop_published")
    report = {r.table_name: r.row_count for r in publish_tables(tables, "shop_published", catalog=True).collect()}
    back = read_catalog_tables(spark, "shop_published")
    for name, df in back.as_dict().items():
        assert df.count() == report[name] == tables[name].count()
