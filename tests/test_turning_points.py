"""Turning points in conversion against every way to divide a short series."""

from __future__ import annotations

import datetime as dt
import math
import random
from itertools import combinations

import numpy as np

from storelens.operators.turning_points import cheapest_cut, conversion_turning_points


def cost(weeks, firsts):
    total = 0.0
    for first, end in zip(firsts, [*firsts[1:], len(weeks)]):
        n, k = (sum(w[i] for w in weeks[first:end]) for i in (0, 1))
        total += 3 * math.log(len(weeks)) - 2 * sum(x * math.log(x / n) for x in (k, n - k) if x)
    return total


def test_no_division_is_cheaper():
    chance = random.Random(3)
    for _ in range(60):
        weeks = []
        for rate in [chance.random() * chance.randint(0, 1) for _ in range(3)]:
            for _ in range(chance.randint(1, 3)):
                n = chance.randint(1, 60)
                weeks.append((n, sum(chance.random() < rate for _ in range(n))))
        found = cheapest_cut(*np.array(weeks).T)
        others = range(1, len(weeks))
        least = min(cost(weeks, [0, *cuts]) for size in range(len(weeks)) for cuts in combinations(others, size))
        assert found[0] == 0 and math.isclose(cost(weeks, found), least, abs_tol=1e-9)


def test_finds_the_week_of_a_change(spark):
    """Every tenth visit orders for six weeks, then every second; one week in between has no visits."""
    monday = dt.datetime(2024, 1, 1)
    weeks = [0, 1, 2, 4, 5, 6, 7, 8, 9]
    visits = [(100 * w + i, monday + dt.timedelta(weeks=w, hours=i), "gsearch") for w in weeks for i in range(100)]
    buyers = [(n, v[0], 1.0) for n, v in enumerate(visits) if v[0] % (10 if v[0] < 600 else 2) == 0]
    sessions = spark.createDataFrame(visits, "website_session_id long, created_at timestamp_ntz, utm_source string")
    orders = spark.createDataFrame(buyers + buyers[:5], "order_id long, website_session_id long, price_usd double")
    rows = [tuple(r) for r in conversion_turning_points(sessions, orders).orderBy("first_week").collect()]
    day = lambda w: (monday + dt.timedelta(weeks=w)).date()
    assert rows == [("paid_search", day(0), day(5), 500, 50, 0.1), ("paid_search", day(6), day(9), 400, 200, 0.5)]
    assert conversion_turning_points(sessions.limit(0), orders).count() == 0
