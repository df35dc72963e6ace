"""Paths that lead away from checkout against a search through all combinations of views."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict
from itertools import combinations

from storelens.operators.exit_paths import checkout_exit_paths, without_repeats
from storelens.plans import reports
from storelens.session import new_work_folder
from storelens.sources.tables import read_table

CHECKOUT = {"/shipping", "/billing", "/checkout"}


def subsequences(urls, lengths=(2, 3, 4)):
    return {path for n in lengths for path in combinations(urls, n)}


def by_brute_force(views, buyers):
    """`views` as (session, time, id, url), without repeated rows."""
    visits = defaultdict(list)
    for session, *view in sorted(set(views)):
        visits[session].append(view[-1])
    counts = {True: Counter(), False: Counter()}
    visits = {session: urls for session, urls in visits.items() if CHECKOUT & set(urls)}
    for session, urls in visits.items():
        counts[session in buyers].update(subsequences(urls))
    leavers = sum(session not in buyers for session in visits)
    return {p: (n, counts[True][p]) for p, n in counts[False].items() if n >= 5 and 20 * n >= leavers}


def found(df):
    rows = df.collect()
    assert all(r["leave_rate"] == r["leavers"] / (r["leavers"] + r["buyers"]) for r in rows)
    result = {tuple(r["path"]): (r["leavers"], r["buyers"]) for r in rows}
    assert len(result) == len(rows)
    return result


def test_equals_all_combinations(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    views = read_table(spark, folder, "website_pageviews").select("website_session_id", "created_at", "website_pageview_id", "pageview_url")
    short = views.groupBy("website_session_id").count().where("count <= 40").select("website_session_id")
    views = views.join(short, "website_session_id")
    orders = read_table(spark, folder, "store_orders")
    expected = by_brute_force([tuple(r) for r in views.collect()], {r[0] for r in orders.select("website_session_id").collect()})
    assert found(checkout_exit_paths(views, orders, new_work_folder(spark, "exit-paths-test"))) == expected
    assert expected


def test_long_visit_keeps_its_paths():
    """Shortened parts of a visit hold the same paths as the whole."""
    chance = random.Random(5)
    for _ in range(100):
        urls = [chance.choice("abcd"[: chance.randint(1, 4)]) for _ in range(24)]
        cut = chance.randint(0, 24)
        parts = without_repeats(urls[:cut]) + without_repeats(urls[cut:])
        assert subsequences(without_repeats(parts)) == subsequences(parts) == subsequences(urls)
    assert len(without_repeats(["a", "b"] * 100_000)) < 12


def test_all_visits_are_counted(spark, data_dir):
    """The monitoring session takes part: pairs equal a count over first and last views."""
    folder = os.path.join(data_dir, "sf0.01")
    views = defaultdict(list)
    for session, at, number, url in (
        read_table(spark, folder, "website_pageviews").select("website_session_id", "created_at", "website_pageview_id", "pageview_url").distinct().collect()
    ):
        views[session].append((at, number, url))
    buyers = {r[0] for r in read_table(spark, folder, "store_orders").select("website_session_id").collect()}
    pairs = {True: Counter(), False: Counter()}
    for session, rows in views.items():
        first, last = {}, {}
        for at, (_, _, url) in enumerate(sorted(rows)):
            first.setdefault(url, at)
            last[url] = at
        if CHECKOUT & first.keys():
            pairs[session in buyers].update((a, b) for a in first for b in last if first[a] < last[b])
    result = {p: n for p, n in found(reports.checkout_exit_paths(spark, folder)).items() if len(p) == 2}
    assert result and all(n == (pairs[False][p], pairs[True][p]) for p, n in result.items())
