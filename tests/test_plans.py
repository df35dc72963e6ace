"""The physical plans: no Python in the hot path, pruned scans, partial aggregation, no Expand."""

from __future__ import annotations

import contextlib
import io
import os

import pytest
from pyspark.sql import functions as F

from storelens.operators import channels
from storelens.plans import reports
from storelens.sources.tables import read_table

BATCH_REPORTS = [
    name
    for name in dir(reports)
    if not name.startswith("_")
    and callable(getattr(reports, name))
    and getattr(reports, name).__module__ == reports.__name__
    and name
    not in {
        "load_shop_tables",
        "publish_tables",
        "ingest_pageview_stream",
        "streaming_daily_traffic",
        "streaming_funnel_dropoff",
        "streaming_channel_summary",
    }
]

# These search one short weekly series per channel, which SQL functions can't express.
WEEKLY_SERIES_REPORTS = ["ad_budget_split", "conversion_turning_points"]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def folder(data_dir):
    return os.path.join(data_dir, "sf0.01")


@pytest.mark.parametrize("name", sorted({*BATCH_REPORTS} - {*WEEKLY_SERIES_REPORTS}))
def test_no_python_evaluation(spark, folder, name):
    plan = plan_of(getattr(reports, name)(spark, folder))
    for op in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert op not in plan, f"{name} evaluates Python: {op}"


@pytest.mark.parametrize("name", WEEKLY_SERIES_REPORTS)
def test_python_sees_weekly_sums_only(spark, folder, name):
    """Below the Python step, rows are summed before anything else happens to them."""
    tree = plan_of(getattr(reports, name)(spark, folder)).split("\n\n\n")[0]
    below = tree.rsplit("FlatMapGroupsInPandas", 1)[1]
    assert "Python" not in below and "Pandas" not in below
    assert "Aggregate" in below.split("Scan")[0]


def test_scan_reads_only_needed_columns(spark, folder):
    s = read_table(spark, folder, "website_sessions")
    plan = plan_of(channels.channel_traffic(s))
    assert "ReadSchema: struct<utm_source:string>" in plan


def test_filters_reach_the_scan(spark, folder):
    s = read_table(spark, folder, "website_sessions").where(F.col("created_at") >= F.lit("2014-01-01").cast("timestamp_ntz"))
    o = read_table(spark, folder, "store_orders")
    plan = plan_of(channels.channel_summary(s, o))
    assert "PushedFilters: [IsNotNull(created_at), GreaterThanOrEqual(created_at" in plan


def test_repartitioning_changes_nothing(spark, folder):
    s, o = read_table(spark, folder, "website_sessions"), read_table(spark, folder, "store_orders")
    base = sorted(channels.channel_summary(s, o).collect())
    shuffled = sorted(channels.channel_summary(s.repartition(13, "user_id"), o.repartition(3)).collect())
    assert base == shuffled
