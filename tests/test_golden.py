"""Every analysis on the hand-checked shop of `golden.py`."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from golden import write_exports

from storelens.operators import (
    channels,
    cleaning,
    overview,
    products,
    profiling,
    refunds,
    validation,
)
from storelens.sources.csv_exports import read_csv_tables
from storelens.sources.tables import ShopTables

JAN, FEB, MAR, APR, JUN, JUL = (dt.date(2021, m, 1) for m in (1, 2, 3, 4, 6, 7))


@pytest.fixture(scope="module")
def shop(spark, tmp_path_factory) -> ShopTables:
    folder = write_exports(str(tmp_path_factory.mktemp("golden")))
    tables = {name: df.cache() for name, df in read_csv_tables(spark, folder).items()}
    return ShopTables(**tables)


def rows(df):
    return [tuple(r) for r in df.collect()]


def by_key(df, key=0):
    return {r[key]: tuple(r) for r in df.collect()}


def test_missing_tags_counted_then_filled(shop):
    got = {(r.column_name, r.stage): r.null_count for r in profiling.null_counts(shop.website_sessions).collect()}
    assert got == {
        ("utm_source", "raw"): 2,
        ("utm_campaign", "raw"): 3,
        ("utm_content", "raw"): 3,
        ("utm_source", "filled"): 0,
        ("utm_campaign", "filled"): 0,
        ("utm_content", "filled"): 0,
    }


def test_keys_and_links_pass(shop):
    assert all(r.is_unique for r in validation.check_primary_keys(shop.as_dict()).collect())
    assert all(r.is_valid and r.orphan_rows == 0 for r in validation.check_foreign_keys(shop.as_dict()).collect())


def test_cardinality_profile(shop):
    got = by_key(validation.cardinality_profile(shop.store_orders, shop.website_pageviews))
    rel, parents, mean, std, lo, p25, p50, p75, hi = got["orders_per_session"]
    assert (parents, lo, p25, p50, p75, hi) == (5, 1, 1.0, 1.0, 1.0, 2)
    assert mean == pytest.approx(1.2) and std == pytest.approx(0.447214, abs=1e-6)
    rel, parents, mean, std, lo, p25, p50, p75, hi = got["pageviews_per_session"]
    assert (parents, lo, p25, p50, p75, hi) == (7, 1, 2.0, 4.0, 4.5, 6)
    assert mean == pytest.approx(3.428571, abs=1e-6) and std == pytest.approx(1.812654, abs=1e-6)


def test_channel_summary(shop):
    got = by_key(channels.channel_summary(shop.website_sessions, shop.store_orders))
    assert got == {
        "paid_search": ("paid_search", 4, 3, Decimal("190.00"), 0.75, 47.5),
        "direct": ("direct", 2, 2, Decimal("100.00"), 1.0, 50.0),
        "other": ("other", 1, 1, Decimal("20.00"), 1.0, 20.0),
        "paid_social": ("paid_social", 1, 0, Decimal("0.00"), 0.0, 0.0),
    }


def test_channel_leaders_prefer_zero_revenue_to_null(shop):
    assert rows(channels.channel_leaders(shop.website_sessions, shop.store_orders)) == [("paid_search", "direct")]


def test_channel_revenue_share(shop):
    got = {r[0]: r[2] for r in rows(channels.channel_revenue_share(shop.website_sessions, shop.store_orders))}
    assert got == {"paid_search": 0.61, "direct": 0.32, "other": 0.06, "paid_social": 0.0}


def test_underperformance_lists_weakest_first(shop):
    got = rows(channels.channel_underperformance(shop.website_sessions, shop.store_orders))
    assert [(r[0], r[4]) for r in got] == [("paid_social", 3), ("other", 6), ("paid_search", 9), ("direct", 10)]


def test_products(shop):
    got = by_key(products.product_revenue_per_order(shop.order_items, shop.products))
    assert got == {
        1: (1, "Alpha", 4, Decimal("200.00"), 50.0),
        2: (2, "Beta", 2, Decimal("90.00"), 45.0),
        9: (9, None, 1, Decimal("20.00"), 20.0),
    }


def test_product_mix_rounds_half_away_from_zero(shop):
    got = {(r[0], r[1]): r[4] for r in rows(products.product_mix_trend(shop.store_orders, shop.order_items))}
    assert got == {
        (JAN, 1): 0.63,
        (JAN, 2): 0.38,
        (FEB, 1): 1.0,
        (APR, 2): 0.55,
        (APR, 1): 0.45,
        (JUN, 9): 1.0,
        (JUL, 1): 1.0,
    }


def test_product_margin(shop):
    got = {r[0]: (r[4], r[5]) for r in rows(products.product_margin(shop.order_items, shop.products))}
    assert got == {1: (Decimal("120.00"), 0.6), 2: (Decimal("63.00"), 0.7), 9: (Decimal("5.00"), 0.25)}


def test_refunds_match_items_not_refund_ids(shop):
    assert rows(refunds.refund_loss(shop.order_items, shop.order_item_refunds)) == [
        (Decimal("60.00"), Decimal("310.00"), 0.1935)
    ]


def test_refunds_summed_per_item_first(shop):
    got = by_key(refunds.refund_amount_by_product(shop.order_items, shop.order_item_refunds))
    assert got == {
        9: (9, None, Decimal("20.00"), None),
        2: (2, Decimal("30.00"), Decimal("90.00"), 0.3333),
        1: (1, Decimal("30.00"), Decimal("200.00"), 0.15),
    }
    # A product never refunded sorts first, as NULL does in a descending sort of the rate.
    assert rows(refunds.refund_amount_by_product(shop.order_items, shop.order_item_refunds))[0][0] == 9
    got = by_key(refunds.refund_rate_by_product(shop.order_items, shop.order_item_refunds))
    assert got == {2: (2, 3, 1, 0.3333), 1: (1, 4, 1, 0.25), 9: (9, 1, 0, 0.0)}


def test_refund_trends(shop):
    r = shop.order_item_refunds
    assert [(m, float(a)) for m, a in rows(refunds.refund_trend(r))] == [(FEB, 20.0), (MAR, 10.0), (APR, 30.0)]
    net = rows(refunds.net_revenue_trend(shop.store_orders, r))
    assert [(m, float(n)) for m, _, _, n in net] == [(JAN, 80.0), (FEB, 30.0), (APR, 80.0), (JUN, 20.0), (JUL, 50.0)]
    full = rows(refunds.net_revenue_trend(shop.store_orders, r, keep_refund_only=True))
    assert (MAR, Decimal("0.00"), Decimal("10.00"), Decimal("-10.00")) in full


def test_refund_rate_by_channel(shop):
    got = by_key(
        refunds.refund_rate_by_channel(shop.website_sessions, shop.store_orders, shop.order_items, shop.order_item_refunds)
    )
    assert got == {"direct": ("direct", 2, 1, 0.5), "paid_search": ("paid_search", 5, 1, 0.2), "other": ("other", 1, 0, 0.0)}


def test_executive_kpis(shop):
    assert rows(overview.executive_kpis(shop.website_sessions, shop.store_orders, shop.order_items)) == [
        (8, 6, Decimal("310.00"), 0.75, 38.75, Decimal("188.00"))
    ]


def test_clean_sessions_keeps_text_and_adds_channel(shop):
    got = {r.website_session_id: (r.utm_source, r.utm_campaign, r.channel_group, r.month) for r in cleaning.clean_sessions(shop.website_sessions).collect()}
    assert got[2] == ("direct", "none", "direct", JAN)
    assert got[6] == ("newsletter", "none", "other", JUN)
    assert got[7] == ("direct", "none", "direct", JUL)


def test_legacy_query_variants(shop):
    s, o, i, r = shop.website_sessions, shop.store_orders, shop.order_items, shop.order_item_refunds
    assert rows(refunds.refund_loss(i, r, as_written=True)) == [(Decimal("30.00"), Decimal("310.00"), 0.0968)]
    assert rows(channels.channel_leaders(s, o, as_written=True)) == [("paid_search", "paid_social")]
    assert [x[0] for x in rows(channels.channel_underperformance(s, o, as_written=True))] == [
        "direct", "paid_search", "other", "paid_social"
    ]
    got = by_key(refunds.refund_amount_by_product(i, r, as_written=True))
    assert got[1] == (1, Decimal("30.00"), Decimal("250.00"), 0.12)
    got = rows(refunds.refund_rate_by_product(i, r, as_written=True))
    assert got[0] == (1, 5, 2, 0.4)
    got = by_key(refunds.refund_rate_by_channel(s, o, i, r, as_written=True))
    assert got["direct"][1:3] == (3, 2) and got["direct"][3] == pytest.approx(2 / 3)
