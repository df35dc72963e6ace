"""Ready-to-run reports: each reads the shop tables from a folder and returns one analysis.

Every function takes (spark, folder) where the folder holds `<table>.parquet` for the six shop
tables, and returns a lazy DataFrame. They are thin bindings of the operators to the stored
tables; the operators themselves take DataFrames and can run on any source.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import (
    approx,
    attribution,
    audience,
    budget,
    change_causes,
    channels,
    cleaning,
    cohorts,
    distortion,
    exit_paths,
    first_orders,
    forecast,
    funnels,
    landing_tests,
    overview,
    products,
    profiling,
    reconciliation,
    refunds,
    spend,
    trends,
    turning_points,
    validation,
)
from storelens.plans import load_job, quarantine, session_mart
from storelens.session import new_work_folder
from storelens.sources import publish
from storelens.sources.schemas import SHOP_TABLES
from storelens.sources.tables import read_marketing_spend, read_shop_tables, read_table
from storelens.streaming import checkouts as checkout_streams
from storelens.streaming import pageviews as pageview_streams
from storelens.streaming import scorecard as scorecard_streams
from storelens.streaming.common import table_stream


def _t(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, folder, n) for n in names]


# Channels


def channel_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per channel group, most first. Session ids are unique, so rows are sessions."""
    (s,) = _t(spark, folder, "website_sessions")
    return channels.channel_traffic(s)


def channel_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Orders placed by each channel group's sessions, 0 where none, most first."""
    return channels.channel_orders(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of each channel group's orders, 0 where none, largest first."""
    return channels.channel_revenue(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per session for each channel group, unrounded, highest first."""
    return channels.channel_conversion(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_revenue_per_session(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and revenue per session of each channel group, most efficient first."""
    return channels.channel_revenue_per_session(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """One row: the channel with most sessions and the one with the best revenue per session."""
    return channels.channel_leaders(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's rounded revenue over the sum of all rounded revenues, to 2 places."""
    return channels.channel_revenue_share(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_underperformance(spark: SparkSession, folder: str) -> DataFrame:
    """Sum of ascending ranks on sessions, conversion and revenue per session; weakest first."""
    return channels.channel_underperformance(*_t(spark, folder, "website_sessions", "store_orders"))


def channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """The channel scorecard: sessions, orders, revenue, conversion_rate, revenue_per_session."""
    return channels.channel_summary(*_t(spark, folder, "website_sessions", "store_orders"))


def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per filled (utm_source, utm_campaign, utm_content)."""
    return channels.campaign_scorecard(*_t(spark, folder, "website_sessions", "store_orders"))


def monthly_channel_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per session period and channel group."""
    return channels.monthly_channel_scorecard(*_t(spark, folder, "website_sessions", "store_orders"))


def device_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard per device type; a missing device is its own group."""
    return channels.device_conversion(*_t(spark, folder, "website_sessions", "store_orders"))


def repeat_session_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """The scorecard for first visits (0) against repeat visits (1)."""
    return channels.repeat_session_conversion(*_t(spark, folder, "website_sessions", "store_orders"))


# Funnels


def session_landing_page(spark: SparkSession, folder: str) -> DataFrame:
    """The URL of each session's first page view (earliest time, then smallest id)."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.session_landing_page(pv)


def landing_page_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per landing page, those with at least one order, and their share to 3 places."""
    return funnels.landing_page_conversion(*_t(spark, folder, "website_pageviews", "store_orders"))


def landing_page_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-page conversion per channel group, for sessions in the session table."""
    return funnels.landing_page_by_channel(*_t(spark, folder, "website_sessions", "website_pageviews", "store_orders"))


def pageview_depth(spark: SparkSession, folder: str) -> DataFrame:
    """Mean distinct page views per session by channel group and device, to 2 places."""
    return funnels.pageview_depth(*_t(spark, folder, "website_sessions", "website_pageviews"))


def session_funnel_flags(spark: SparkSession, folder: str) -> DataFrame:
    """0/1 per funnel step for every session with page views; exact URL matches, any order."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.session_funnel_flags(pv)


def funnel_dropoff(spark: SparkSession, folder: str) -> DataFrame:
    """The whole-site funnel in one row: step counts, drops and drop rates."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.funnel_dropoff(pv)


def landing_page_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel step counts per landing page: sessions landing there and how many reach each step."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.landing_page_funnel(pv)


def landing_page_bounce_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per landing page, those that viewed exactly one distinct page, and their share."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.landing_page_bounce_rate(pv)


def funnel_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Funnel step counts per channel group and device, for sessions in the session table."""
    return funnels.funnel_by_channel(*_t(spark, folder, "website_sessions", "website_pageviews"))


# Cleaning


def fill_utm_defaults(spark: SparkSession, folder: str) -> DataFrame:
    """Missing tags become 'direct' (source) and 'none' (campaign, content); present text stays."""
    (s,) = _t(spark, folder, "website_sessions")
    return cleaning.fill_utm_defaults(s).select("website_session_id", "utm_source", "utm_campaign", "utm_content")


def classify_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Add the channel group of each session's source, after filling a missing source."""
    (s,) = _t(spark, folder, "website_sessions")
    return cleaning.classify_channel(s).select("website_session_id", "utm_source", "channel_group")


def add_period(spark: SparkSession, folder: str) -> DataFrame:
    """One row per session and per order with the calendar period of its own creation time."""
    return cleaning.entity_periods(*_t(spark, folder, "website_sessions", "store_orders"))


def clean_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned session table: filled tags, channel group and, unless grain is None, period."""
    (s,) = _t(spark, folder, "website_sessions")
    return cleaning.clean_sessions(s)


# Products


def product_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct orders and item revenue per sold product; unknown products keep a NULL name."""
    return products.product_revenue(*_t(spark, folder, "order_items", "products"))


def product_revenue_per_order(spark: SparkSession, folder: str) -> DataFrame:
    """product_revenue plus item revenue per order containing the product (not per unit)."""
    return products.product_revenue_per_order(*_t(spark, folder, "order_items", "products"))


def product_mix_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each product's share of item revenue per period of order time, to 2 places."""
    return products.product_mix_trend(*_t(spark, folder, "store_orders", "order_items"))


def product_margin(spark: SparkSession, folder: str) -> DataFrame:
    """Volume against profit per product: orders, revenue, gross profit, margin rate (4 places)."""
    return products.product_margin(*_t(spark, folder, "order_items", "products"))


def product_cross_sell(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of each primary product that added each product as a non-primary item, and the rate."""
    return products.product_cross_sell(*_t(spark, folder, "store_orders", "order_items"))


def executive_kpis(spark: SparkSession, folder: str) -> DataFrame:
    """One row: sessions, orders, revenue, conversion, revenue per session, item gross profit."""
    return overview.executive_kpis(*_t(spark, folder, "website_sessions", "store_orders", "order_items"))


# Refunds


def product_refund_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Per period of sale and product: items sold, refunded, refund amount and item refund rate."""
    return refunds.product_refund_trend(*_t(spark, folder, "order_items", "order_item_refunds"))


def refund_loss(spark: SparkSession, folder: str) -> DataFrame:
    """One row: matched refunds, item revenue and the fraction lost to refunds (4 places)."""
    return refunds.refund_loss(*_t(spark, folder, "order_items", "order_item_refunds"))


def refund_amount_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded against sold amount per product; NULL refund and rate when never refunded."""
    return refunds.refund_amount_by_product(*_t(spark, folder, "order_items", "order_item_refunds"))


def refund_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Refunded amount per period of refund time, every refund counted once."""
    (r,) = _t(spark, folder, "order_item_refunds")
    return refunds.refund_trend(r)


def refund_rate_by_product(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold items refunded at least once, per product, to 4 places."""
    return refunds.refund_rate_by_product(*_t(spark, folder, "order_items", "order_item_refunds"))


def net_revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue per period less the refunds issued in that period."""
    return refunds.net_revenue_trend(*_t(spark, folder, "store_orders", "order_item_refunds"))


def refund_rate_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Share of sold items refunded per channel group of the ordering session, unrounded."""
    return refunds.refund_rate_by_channel(
        *_t(spark, folder, "website_sessions", "store_orders", "order_items", "order_item_refunds")
    )


def net_revenue_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Gross item revenue, refunds, net revenue and refund share per channel group."""
    return refunds.net_revenue_by_channel(
        *_t(spark, folder, "website_sessions", "store_orders", "order_items", "order_item_refunds")
    )


# Profiling and checks


def profile_columns(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, column_name, data_type, row_count, non_null for every column of every table."""
    return profiling.profile_columns(read_shop_tables(spark, folder).as_dict())


def time_span(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, first_at, last_at: earliest and latest non-NULL value of `col` per table."""
    return profiling.time_span(read_shop_tables(spark, folder).as_dict())


def preview_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first `n` rows by `order_by`, raw values; a top-k, not a full sort."""
    (s,) = _t(spark, folder, "website_sessions")
    return profiling.preview_rows(s)


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, value: the raw domain of each column, NULL included once."""
    (s,) = _t(spark, folder, "website_sessions")
    return profiling.distinct_values(s)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """column_name, stage, null_count: NULL tags as stored ('raw') and after filling ('filled')."""
    (s,) = _t(spark, folder, "website_sessions")
    return profiling.null_counts(s)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """value, row_count for one column, most frequent first, NULL excluded."""
    (s,) = _t(spark, folder, "website_sessions")
    return profiling.value_counts(s)


def check_primary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """table_name, key_name, row_count, distinct_keys, is_unique for each keyed table."""
    return validation.check_primary_keys(read_shop_tables(spark, folder).as_dict())


def check_foreign_keys(spark: SparkSession, folder: str) -> DataFrame:
    """child, parent, key_name, orphan_rows, is_valid for each link; an empty child passes."""
    return validation.check_foreign_keys(read_shop_tables(spark, folder).as_dict())


def cardinality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Fan-out of orders and of page views per session, one row per relation."""
    return validation.cardinality_profile(*_t(spark, folder, "store_orders", "website_pageviews"))


def reconcile_order_records(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose price, cost, item count or refunds disagree with their items."""
    return reconciliation.reconcile_order_records(*_t(spark, folder, "store_orders", "order_items", "order_item_refunds"))


# Spend and attribution


def channel_return_on_spend(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue and gross profit per dollar of ad spend, for each channel group and campaign."""
    tables = _t(spark, folder, "website_sessions", "store_orders")
    return spend.channel_return_on_spend(*tables, read_marketing_spend(spark, folder))


def acquisition_payback(spark: SparkSession, folder: str) -> DataFrame:
    """Cost and profit of each month's new visitors per channel, and the months to pay back."""
    tables = _t(spark, folder, "website_sessions", "store_orders")
    return spend.acquisition_payback(*tables, read_marketing_spend(spark, folder))


def channel_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue per channel group by first, last and every visit that led to it."""
    return attribution.channel_attribution(*_t(spark, folder, "website_sessions", "store_orders"))


def revenue_growth_drivers(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue change split into traffic, channel mix, conversion and order value."""
    return attribution.revenue_growth_drivers(*_t(spark, folder, "website_sessions", "store_orders"))


def page_flow(spark: SparkSession, folder: str) -> DataFrame:
    """Where visitors go next from each page, and where they leave."""
    (pv,) = _t(spark, folder, "website_pageviews")
    return funnels.page_flow(pv)


# Approximate, cohort and forecast


def approx_monthly_visitors(spark: SparkSession, folder: str) -> DataFrame:
    """Exact sessions and approximate distinct visitors per period of session start."""
    (s,) = _t(spark, folder, "website_sessions")
    return approx.approx_monthly_visitors(s)


def approx_pageview_depth_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, approximate p50/p90/p99 and exact max of page views per session per channel."""
    return approx.approx_pageview_depth_quantiles(*_t(spark, folder, "website_sessions", "website_pageviews"))


def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """month, kind, revenue, forecast, lower, upper."""
    (o,) = _t(spark, folder, "store_orders")
    return forecast.monthly_revenue_forecast(o)


def user_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """cohort_month, months_since, cohort_users, active_users, retention_rate."""
    (s,) = _t(spark, folder, "website_sessions")
    return cohorts.user_cohort_retention(s)


def user_lifetime_value(spark: SparkSession, folder: str) -> DataFrame:
    """cohort_month, months_since, cohort_users, revenue, cumulative_revenue, revenue_per_user."""
    return cohorts.user_lifetime_value(*_t(spark, folder, "website_sessions", "store_orders"))


# Trends


def session_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions per calendar period of session start; empty periods are absent."""
    (s,) = _t(spark, folder, "website_sessions")
    return trends.session_trend(s)


def order_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Orders per calendar period of the order's own time, orphan orders included."""
    (o,) = _t(spark, folder, "store_orders")
    return trends.order_trend(o)


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Order revenue per calendar period of order time."""
    (o,) = _t(spark, folder, "store_orders")
    return trends.revenue_trend(o)


def conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, orders credited to their session's period, and orders per session."""
    return trends.conversion_trend(*_t(spark, folder, "website_sessions", "store_orders"))


def growth_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Period-over-period growth of sessions and orders against the previous row."""
    return trends.growth_trend(*_t(spark, folder, "website_sessions", "store_orders"))


def early_vs_late_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Pooled conversion of the first n months of data against the last n months."""
    return trends.early_vs_late_conversion(*_t(spark, folder, "website_sessions", "store_orders"))


def weekly_conversion_trend(spark: SparkSession, folder: str) -> DataFrame:
    """The conversion trend by ISO week (Monday start)."""
    return trends.weekly_conversion_trend(*_t(spark, folder, "website_sessions", "store_orders"))


def landing_page_lift(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each landing page converts better than the main one, with 95% confidence bounds."""
    return landing_tests.landing_page_lift(*_t(spark, folder, "website_pageviews", "store_orders"))


def channel_audience_overlap(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """About how many visitors each two channels share per year, from stored daily summaries alone."""
    target = target or new_work_folder(spark, "audience")
    publish.publish_tables({"audience": audience.audience_summaries(*_t(spark, folder, "website_sessions"))}, target)
    shared = audience.audience_overlap(spark.read.parquet(f"{target}/audience"), F.year("day"))
    return shared.withColumnRenamed("period", "year")


def time_to_first_order(spark: SparkSession, folder: str) -> DataFrame:
    """The share of each channel's new visitors that has ordered after so many days."""
    return first_orders.time_to_first_order(*_t(spark, folder, "website_sessions", "store_orders"))


def distorting_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """The sessions with at least 0.1% of all page views, and the averages with and without them."""
    return distortion.distorting_sessions(*_t(spark, folder, "website_sessions", "website_pageviews"))


def conversion_turning_points(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's runs of weeks with a steady conversion rate."""
    return turning_points.conversion_turning_points(*_t(spark, folder, "website_sessions", "store_orders"))


def revenue_change_causes(spark: SparkSession, folder: str) -> DataFrame:
    """The narrowest segments behind at least half of each month's revenue change."""
    return change_causes.revenue_change_causes(*_t(spark, folder, "website_sessions", "store_orders"))


def ad_budget_split(spark: SparkSession, folder: str) -> DataFrame:
    """How to split the weekly ad budget over channels so that it earns the most."""
    sessions, orders = _t(spark, folder, "website_sessions", "store_orders")
    return budget.ad_budget_split(sessions, orders, read_marketing_spend(spark, folder))


def checkout_exit_paths(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Page sequences typical of visits that reach checkout but leave without an order."""
    views, orders = _t(spark, folder, "website_pageviews", "store_orders")
    return exit_paths.checkout_exit_paths(views, orders, target or new_work_folder(spark, "exit-paths"))


# Loading and publishing. `target` is the folder to keep the tables in; a rerun replaces them. Left
# out, each run writes to a new folder under the session's shared one (spark.checkpoint.dir).


def load_shop_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Run the whole load job; returns table_name, row_count of the published tables."""
    target = target or new_work_folder(spark, "shop-load")
    return load_job.load_shop_tables(read_shop_tables(spark, folder), target).tables


def publish_tables(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the cleaned tables; returns table_name, row_count read back."""
    target = target or new_work_folder(spark, "shop-publish")
    return publish.publish_tables(load_job.cleaned_tables(read_shop_tables(spark, folder)), target)


def build_session_mart(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish one wide row per session for dashboards, and return it."""
    target = target or new_work_folder(spark, "session-mart")
    return session_mart.build_session_mart(read_shop_tables(spark, folder), target).sessions


def quarantine_broken_rows(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Publish the rows whose keys and links hold, set the others aside, and count both per table."""
    return quarantine.publish_sound_rows(read_shop_tables(spark, folder), target or new_work_folder(spark, "sound-rows"))


# Streaming jobs. Each table in the folder is read as a file stream, and the result is returned once
# all its files are processed. `target` keeps the result tables and the checkpoint, so that the next
# run reads only new files; left out, a run starts anew in a folder of its own.


def _stream(spark: SparkSession, folder: str, name: str) -> DataFrame:
    schema, _ = SHOP_TABLES[name]
    return table_stream(spark, folder, name, schema)


def ingest_pageview_stream(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stream the page views into an analysis table, one row per distinct page view id."""
    work = target or new_work_folder(spark, "pageview-ingest")
    return pageview_streams.run_ingest(_stream(spark, folder, "website_pageviews"), f"{work}/pageviews", f"{work}/checkpoint")


def streaming_daily_traffic(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Daily distinct page views and sessions, kept current from the page-view stream."""
    work = target or new_work_folder(spark, "daily-traffic")
    return pageview_streams.run_daily_traffic(_stream(spark, folder, "website_pageviews"), f"{work}/counts", f"{work}/checkpoint")


def streaming_funnel_dropoff(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The whole-site funnel row, kept current from the page-view stream."""
    work = target or new_work_folder(spark, "funnel")
    return pageview_streams.run_funnel(_stream(spark, folder, "website_pageviews"), f"{work}/steps", f"{work}/checkpoint")


def streaming_channel_summary(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The channel scorecard, kept current from the session and order streams."""
    sessions, orders = (_stream(spark, folder, name) for name in ("website_sessions", "store_orders"))
    return scorecard_streams.run_channel_scorecard(sessions, orders, target or new_work_folder(spark, "channel-scorecard"))


def streaming_abandoned_checkouts(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Visits that reached checkout and went quiet without an order, from the page-view and order streams."""
    views, orders = (_stream(spark, folder, name) for name in ("website_pageviews", "store_orders"))
    return checkout_streams.run_abandoned_checkouts(views, orders, target or new_work_folder(spark, "abandoned-checkouts"))
