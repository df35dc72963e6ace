"""Approximate measures against exact brute force; the forecast against a direct fit."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from storelens.functions.periods import period_start
from storelens.operators import approx, forecast
from storelens.plans.facts import pageviews_per_session
from storelens.functions.tags import channel_group_from_raw
from storelens.sources.tables import read_table


@pytest.fixture(scope="module", params=["sf0.1", "odd"])
def folder(request, data_dir):
    return os.path.join(data_dir, request.param)


def test_visitors_within_five_percent(spark, folder):
    s = read_table(spark, folder, "website_sessions")
    got = {r.month: (r.sessions, r.visitors) for r in approx.approx_monthly_visitors(s).collect()}
    exact = {
        r.month: (r.sessions, r.visitors)
        for r in s.groupBy(period_start("created_at").alias("month"))
        .agg(F.count(F.lit(1)).alias("sessions"), F.count_distinct("user_id").alias("visitors"))
        .collect()
    }
    assert got.keys() == exact.keys()
    for m, (sessions, visitors) in exact.items():
        assert got[m][0] == sessions
        assert abs(got[m][1] - visitors) <= 0.05 * visitors


def test_depth_quantiles_within_rank_bound(spark, folder):
    s = read_table(spark, folder, "website_sessions")
    pv = read_table(spark, folder, "website_pageviews")
    got = {r.channel_group: r for r in approx.approx_pageview_depth_quantiles(s, pv).collect()}
    per_session = (
        s.select("website_session_id", channel_group_from_raw().alias("channel_group"))
        .join(pageviews_per_session(pv), "website_session_id")
        .toPandas()
    )
    assert set(got) == set(per_session.channel_group)
    for channel, group in per_session.groupby("channel_group"):
        values = np.sort(group.pageviews.to_numpy())
        n = len(values)
        row = got[channel]
        assert row.sessions == n and row.max == values[-1]
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            # Ranks (1-based) that hold the value v; one must lie within 0.01 n of q n.
            lo = np.searchsorted(values, v, side="left") + 1
            hi = np.searchsorted(values, v, side="right")
            assert hi >= lo, (channel, q, v)
            target = q * n
            distance = 0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))
            assert distance <= 0.01 * n + 1, (channel, q, v, lo, hi, target)


def test_forecast_matches_weighted_least_squares(spark, data_dir):
    o = read_table(spark, os.path.join(data_dir, "sf0.1"), "store_orders")
    history = forecast.monthly_revenue(o).toPandas().sort_values("month")
    assert not history.complete.iloc[0]  # orders begin in the middle of that month
    complete = history[history.complete]
    x = np.arange(-len(complete) + 1, 1, dtype=float)
    weights = 0.5 ** (-x / forecast.HALF_LIFE)
    slope, level = np.polyfit(x, complete.revenue.astype(float).to_numpy(), 1, w=np.sqrt(weights))
    out = forecast.monthly_revenue_forecast(o).toPandas()
    ahead = out[out.kind == "forecast"].sort_values("month")
    assert len(ahead) == forecast.HORIZON
    assert np.allclose(ahead.forecast.to_numpy(), level + slope * np.arange(1, forecast.HORIZON + 1), rtol=1e-9)
    assert (ahead.lower < ahead.forecast).all() and (ahead.forecast < ahead.upper).all()
    actual = out[out.kind == "actual"]
    assert len(actual) == len(history) and actual.revenue.notna().all()


def test_forecast_beats_repeating_the_last_month(spark, data_dir):
    """Six months ahead from each of seven starts, all fitted as series of their own."""
    months = forecast.monthly_revenue(read_table(spark, os.path.join(data_dir, "sf0.1"), "store_orders"))
    known = months.where("complete").toPandas().sort_values("month").reset_index(drop=True)
    starts = range(len(known) - 12, len(known) - 5)
    rows = [(n, m.month, m.revenue, True) for n in starts for m in known.iloc[:n].itertuples()]
    series = spark.createDataFrame(rows, "start int, month date, revenue decimal(18,2), complete boolean")
    got = forecast.forecast_months(series, by=["start"]).where("kind = 'forecast'").toPandas()
    truth = known.set_index("month").revenue.astype(float)
    error = np.abs(got.forecast - got.month.map(truth)).mean()
    repeated = np.abs(got.start.map(lambda n: float(known.revenue[n - 1])) - got.month.map(truth)).mean()
    assert error < repeated


def test_forecast_band_covers_95_percent(spark):
    """Made-up series: a line with normal scatter, 30 months known and 6 to come."""
    random = np.random.default_rng(5)
    series, known, ahead = 3000, 30, 6
    values = 10_000 + 150 * np.arange(known + ahead) + random.normal(0, 800, (series, known + ahead))
    month = [dt.date(2010 + m // 12, m % 12 + 1, 1) for m in range(known + ahead)]
    frame = pd.DataFrame({"series": np.repeat(np.arange(series), known), "month": month[:known] * series, "revenue": values[:, :known].ravel(), "complete": True})
    got = forecast.forecast_months(spark.createDataFrame(frame), by=["series"]).where("kind = 'forecast'").toPandas()
    at = got.month.map({m: n for n, m in enumerate(month)})
    inside = (got.lower <= values[got.series, at]) & (values[got.series, at] <= got.upper)
    for steps in (1, 6):
        assert 0.935 <= inside[at == known - 1 + steps].mean() <= 0.965


@pytest.mark.parametrize("days, rows", [([], 0), (["2020-01-05"], 1), (["2020-01-01", "2020-01-31"], 7), (["2020-01-01", "2020-02-29"], 8)])
def test_forecast_of_short_histories(spark, days, rows):
    orders = spark.createDataFrame([(d, 10) for d in days], "day string, price int").selectExpr(
        "cast(day as timestamp_ntz) as created_at", "cast(price as decimal(10,2)) as price_usd"
    )
    assert len(forecast.monthly_revenue_forecast(orders).collect()) == rows
