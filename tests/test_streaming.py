"""Streaming jobs: files arrive in several batches, with repeats and late rows, and the job is
stopped and restarted from its checkpoint between batches."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from storelens.operators import channels
from storelens.sources.schemas import STORE_ORDERS, WEBSITE_PAGEVIEWS, WEBSITE_SESSIONS
from storelens.sources.tables import read_table
from storelens.streaming import pageviews as pv_jobs
from storelens.streaming import scorecard as sc_jobs
from storelens.plans import reports
from storelens.streaming import common
from storelens.streaming.checkouts import visit_states
from storelens.streaming.common import read_stream


@pytest.fixture(scope="module")
def pageviews(spark, data_dir):
    # The table with repeated rows; its repeats end up spread over the arriving files.
    return read_table(spark, os.path.join(data_dir, "odd"), "website_pageviews").cache()


def arrivals(pageviews):
    """Three arrival files in time order; the last also repeats old rows and carries late ones."""
    t1 = F.lit("2013-06-01").cast("timestamp_ntz")
    t2 = F.lit("2014-06-01").cast("timestamp_ntz")
    first = pageviews.where(F.col("created_at") < t1)
    second = pageviews.where((F.col("created_at") >= t1) & (F.col("created_at") < t2))
    third = pageviews.where(F.col("created_at") >= t2).unionByName(first.limit(50))
    return [first, second, third]


def land(df, directory):
    df.coalesce(1).write.mode("append").parquet(directory)


def test_ingest_restart_loses_and_doubles_nothing(spark, pageviews, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    files = arrivals(pageviews)
    land(files[0], src)
    land(files[1], src)
    pv_jobs.run_ingest(read_stream(spark, src, WEBSITE_PAGEVIEWS), table, ckpt)
    land(files[2], src)
    pv_jobs.run_ingest(read_stream(spark, src, WEBSITE_PAGEVIEWS), table, ckpt)
    result = pv_jobs.run_ingest(read_stream(spark, src, WEBSITE_PAGEVIEWS), table, ckpt)
    expected = pageviews.distinct()
    assert result.count() == expected.count()
    assert result.exceptAll(expected).count() == 0 and expected.exceptAll(result).count() == 0


def test_daily_traffic_counts_late_rows_in_their_day(spark, pageviews, tmp_path):
    src, table, ckpt = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ckpt")
    files = arrivals(pageviews)
    land(files[0], src)
    pv_jobs.run_daily_traffic(read_stream(spark, src, WEBSITE_PAGEVIEWS), table, ckpt)
    land(files[1], src)
    land(files[2], src)
    result = pv_jobs.run_daily_traffic(read_stream(spark, src, WEBSITE_PAGEVIEWS), table, ckpt)
    expected = pageviews.groupBy(F.col("created_at").cast("date").alias("day")).agg(
        F.count_distinct("website_pageview_id").alias("pageviews"),
        F.count_distinct("website_session_id").alias("sessions"),
    )
    assert sorted(result.collect()) == sorted(expected.collect())


def test_streaming_scorecard_with_orders_before_sessions(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    sessions = read_table(spark, folder, "website_sessions")
    orders = read_table(spark, folder, "store_orders")
    s_src, o_src, work = str(tmp_path / "s"), str(tmp_path / "o"), str(tmp_path / "work")
    cut = F.lit("2014-01-01").cast("timestamp_ntz")
    land(orders, o_src)
    land(sessions.where(F.col("created_at") < cut), s_src)

    def run():
        return sc_jobs.run_channel_scorecard(
            read_stream(spark, s_src, WEBSITE_SESSIONS), read_stream(spark, o_src, STORE_ORDERS), work
        )

    run()
    land(sessions.where(F.col("created_at") >= cut), s_src)
    result = run()
    expected = channels.channel_summary(sessions, orders)
    assert sorted(result.collect()) == sorted(expected.collect())


def eventually(read, expected, seconds=60):
    """Read until the result is as expected."""
    end = time.time() + seconds
    while True:
        try:
            got = sorted(read().collect())
        except AnalysisException:  # before the first result
            got = None
        if got == expected:
            return
        assert time.time() < end, got
        time.sleep(0.5)


def test_readers_keep_the_last_whole_result(spark, tmp_path):
    path = str(tmp_path / "result")
    write = common.replace_result(path)
    write(spark.range(3), 0)
    before = common.newest_result(spark, path)
    broken = spark.range(5).select(F.when(F.col("id") < 4, F.col("id")).otherwise(F.raise_error(F.lit("stopped"))).cast("long").alias("id"))
    with pytest.raises(Exception, match="stopped"):
        write(broken, 1)
    assert common.newest_result(spark, path).count() == 3
    write(spark.range(5), 1)
    assert before.count() == 3 and common.newest_result(spark, path).count() == 5


def test_lasting_target_reads_only_new_files(spark, pageviews, tmp_path):
    folder, target = str(tmp_path / "shop"), str(tmp_path / "target")
    first, second, third = arrivals(pageviews)
    land(first, f"{folder}/website_pageviews.parquet")
    reports.ingest_pageview_stream(spark, folder, target)
    land(second.unionByName(third), f"{folder}/website_pageviews.parquet")
    got = reports.ingest_pageview_stream(spark, folder, target)
    assert sorted(got.collect()) == sorted(pageviews.distinct().collect())
    offsets = [n for n in os.listdir(f"{target}/checkpoint/sources/0") if n.isdigit()]
    assert len(offsets) == 2


def test_chosen_state_store_is_kept(spark):
    default = "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    earlier = spark.conf.get(common.STATE_PROVIDER_CONF, None)
    try:
        spark.conf.set(common.STATE_PROVIDER_CONF, default)
        common.prefer_rocksdb_state(spark)
        assert spark.conf.get(common.STATE_PROVIDER_CONF) == default
        spark.conf.unset(common.STATE_PROVIDER_CONF)
        common.prefer_rocksdb_state(spark)
        assert spark.conf.get(common.STATE_PROVIDER_CONF) == common.ROCKSDB_PROVIDER
    finally:
        if earlier:
            spark.conf.set(common.STATE_PROVIDER_CONF, earlier)


def test_visits_are_summed_from_evenly_spread_views(spark):
    views = spark.range(100).selectExpr(
        "id AS website_pageview_id", "TIMESTAMP_NTZ '2014-01-01 00:00:00' AS created_at", "id % 7 AS website_session_id", "'/cart' AS pageview_url"
    )
    states = visit_states(views, spark.range(3).selectExpr("id AS website_session_id"))
    assert sorted(row["website_session_id"] for row in states.collect()) == list(range(7))
    before_the_sort = states._jdf.queryExecution().toString().split("SortAggregate")[-1]
    assert "REPARTITION_BY_COL" in before_the_sort
