"""One change at a time to the hand-checked shop, and what each analysis must make of it."""

from __future__ import annotations

import pytest
from golden import CSV_EXPORTS, write_exports

from storelens.operators import channels, cleaning, products, validation
from storelens.sources.csv_exports import read_csv_tables
from storelens.sources.tables import ShopTables


def shop_with(spark, tmp_path, **changes) -> ShopTables:
    exports = dict(CSV_EXPORTS)
    exports.update(changes)
    return ShopTables(**read_csv_tables(spark, write_exports(str(tmp_path), exports)))


def _add_lines(table: str, *lines: str) -> str:
    return CSV_EXPORTS[table] + "".join(line + "\n" for line in lines)


def test_repeated_session_breaks_key(spark, tmp_path):
    shop = shop_with(
        spark, tmp_path, website_sessions=_add_lines("website_sessions", CSV_EXPORTS["website_sessions"].splitlines()[1])
    )
    got = {r.table_name: r for r in validation.check_primary_keys(shop.as_dict()).collect()}
    s = got["website_sessions"]
    assert (s.row_count, s.distinct_keys, s.is_unique) == (9, 8, False)


def test_one_null_key_is_unique_two_are_not(spark, tmp_path):
    null_row = ",2021-07-21 10:00:00,17,0,gsearch,brand,ad_1,desktop,"
    one = shop_with(spark, tmp_path / "one", website_sessions=_add_lines("website_sessions", null_row))
    two = shop_with(spark, tmp_path / "two", website_sessions=_add_lines("website_sessions", null_row, null_row))

    def sessions_check(shop):
        return next(r for r in validation.check_primary_keys(shop.as_dict()).collect() if r.table_name == "website_sessions")

    assert sessions_check(one).is_unique and sessions_check(one).distinct_keys == 9
    assert not sessions_check(two).is_unique and sessions_check(two).distinct_keys == 9


def test_orphan_order_is_reported_and_ignored(spark, tmp_path):
    shop = shop_with(
        spark, tmp_path, store_orders=_add_lines("store_orders", "107,2021-07-02 10:00:00,999,18,1,1,70.00,20.00")
    )
    got = {(r.child, r.parent): r for r in validation.check_foreign_keys(shop.as_dict()).collect()}
    link = got[("store_orders", "website_sessions")]
    assert (link.orphan_rows, link.is_valid) == (1, False)
    summary = {r.channel_group: r.orders for r in channels.channel_summary(shop.website_sessions, shop.store_orders).collect()}
    assert sum(summary.values()) == 6


def test_bad_timestamp_fails_the_job(spark, tmp_path):
    bad = CSV_EXPORTS["store_orders"].replace("2021-06-15 14:05:00", "not a date")
    shop = shop_with(spark, tmp_path, store_orders=bad)
    with pytest.raises(Exception):
        shop.store_orders.collect()


def test_case_matters_in_channel_mapping(spark, tmp_path):
    sessions = CSV_EXPORTS["website_sessions"].replace("5,2021-04-02 08:00:00,14,0,gsearch", "5,2021-04-02 08:00:00,14,0,GSearch")
    shop = shop_with(spark, tmp_path, website_sessions=sessions)
    got = {r.website_session_id: r.channel_group for r in cleaning.classify_channel(shop.website_sessions).collect()}
    assert got[5] == "other"


def test_zero_revenue_month_has_null_share(spark, tmp_path):
    items = CSV_EXPORTS["order_items"].replace("7,2021-06-15 14:05:00,105,9,1,20.00,15.00", "7,2021-06-15 14:05:00,105,9,1,0.00,15.00")
    shop = shop_with(spark, tmp_path, order_items=items)
    june = [r for r in products.product_mix_trend(shop.store_orders, shop.order_items).collect() if r.month.month == 6]
    assert len(june) == 1 and june[0].revenue_share is None
