"""Where broken rows go: clean tables with sound links, and everything else kept with its reason."""

from __future__ import annotations

import os

from storelens.plans import quarantine
from storelens.plans.quarantine import PARENTS, publish_sound_rows, published_rows
from storelens.sources.tables import read_shop_tables


def test_nothing_is_lost_and_links_hold(spark, data_dir, tmp_path):
    shop, target = read_shop_tables(spark, os.path.join(data_dir, "odd")), str(tmp_path / "sound")
    first = publish_sound_rows(shop, target).collect()
    assert publish_sound_rows(shop, target).collect() == first
    for table, parent in PARENTS.items():
        raw, written = getattr(shop, table), spark.read.parquet(f"{target}/{table}")
        both = written.select(raw.columns)
        assert raw.exceptAll(both).count() == both.exceptAll(raw).count() == 0
        clean = published_rows(spark, target, table)
        assert clean.select(clean.columns[0]).distinct().count() == clean.count()
        if parent:
            above = published_rows(spark, target, parent[0])
            assert clean.join(above, clean[parent[1]] == above[above.columns[0]], "left_anti").count() == 0


def test_no_task_sorts_many_rows(spark, monkeypatch):
    monkeypatch.setattr(quarantine, "ROWS_PER_TASK", 100)
    sessions = spark.range(1000).selectExpr("id AS website_session_id", "id AS user_id")
    views = spark.range(5000).selectExpr("id AS website_pageview_id", "id % 1100 AS website_session_id")
    parents = sessions.selectExpr("website_session_id AS parent_id")
    assert quarantine.checked_rows(sessions, None, None).rdd.getNumPartitions() == 11
    checked = quarantine.checked_rows(views, parents, "website_session_id")
    assert checked.rdd.getNumPartitions() == 51
    assert checked.where("status = 'orphaned'").count() == views.where("website_session_id >= 1000").count()
