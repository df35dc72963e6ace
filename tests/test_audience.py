"""Shared visitors from stored sketches against exact counts."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from storelens.operators.audience import audience_overlap, audience_summaries
from storelens.plans import reports
from support import duck_views

EXACT = """
WITH seen AS (
  SELECT DISTINCT year(created_at) AS y, user_id,
         CASE WHEN utm_source IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN utm_source = 'socialbook' THEN 'paid_social'
              WHEN COALESCE(utm_source, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END AS c
  FROM website_sessions
), sizes AS (SELECT y, c, COUNT(*) AS n FROM seen GROUP BY ALL)
SELECT a.y, a.c, b.c, a.n, b.n, (SELECT COUNT(*) FROM seen s JOIN seen t USING (y, user_id) WHERE y = a.y AND s.c = a.c AND t.c = b.c)
FROM sizes a JOIN sizes b ON a.y = b.y AND a.c < b.c
"""


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_estimates_stay_within_five_percent(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    exact = {row[:3]: row[3:] for row in duck_views(folder).sql(EXACT).fetchall()}
    found = {tuple(row)[:3]: tuple(row)[3:] for row in reports.channel_audience_overlap(spark, folder).collect()}
    assert found.keys() == exact.keys()
    for key, (a, b, shared) in exact.items():
        assert all(abs(x - y) <= 0.05 * (a + b - shared) for x, y in zip(found[key], (a, b, shared)))


def test_any_span_of_days(spark):
    """Two channels share half of their visitors on the first day and none on the second."""
    rows = [(day, n, source) for day in (1, 2) for source, first in (("gsearch", 0), ("socialbook", 500 * day)) for n in range(first, first + 1000)]
    sessions = spark.createDataFrame(rows, "day int, user_id long, utm_source string").withColumn("created_at", F.make_date(F.lit(2024), F.lit(1), "day"))
    summaries = audience_summaries(sessions)
    shared = lambda days: audience_overlap(summaries.where(days), F.lit("all")).first()["shared_visitors"]
    assert abs(shared("day = '2024-01-01'") - 500) < 75
    assert abs(shared("day = '2024-01-02'")) < 100
