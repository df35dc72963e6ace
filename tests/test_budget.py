"""Revenue curves and the best budget split against plain searches."""

from __future__ import annotations

import os

import numpy as np
import pytest

from storelens.operators.budget import fit_curve, split_budget
from storelens.plans import reports


def test_finds_a_known_curve():
    spend = np.array([5.0, 20, 80, 100, 640])
    for scale, exponent in [(3.0, 0.5), (0.2, 0.93), (40.0, 0.1), (2.0, 1.0)]:
        assert np.allclose(fit_curve(spend, scale * spend**exponent), (scale, exponent), rtol=1e-3)
    assert fit_curve(spend, np.zeros(5))[0] == 0


def test_no_curve_fits_better():
    chance = np.random.default_rng(1)
    for _ in range(30):
        spend = chance.gamma(2, 50, 30) + 0.01
        revenue = chance.gamma(1, 30, 30) * spend ** chance.random()
        error = lambda scale, exponent: ((revenue - scale * spend**exponent) ** 2).sum()
        least = min(
            error((revenue @ spend**e) / (spend**e @ spend**e), e) for e in np.linspace(0.1, 1, 5001)
        )
        assert error(*fit_curve(spend, revenue)) <= 1.0001 * least


def test_no_split_earns_more():
    """Three channels, every split in steps of 1%; straight, flat and worthless curves included."""
    chance = np.random.default_rng(2)
    shares = np.array([(a, b, 100 - a - b) for a in range(101) for b in range(101 - a)]) / 100
    for _ in range(100):
        scale = chance.gamma(1, 5, 3) * (chance.random(3) > 0.2)
        exponent = np.where(chance.random(3) < 0.3, 1.0, chance.uniform(0.1, 1, 3))
        most = chance.uniform(10, 100, 3)
        budget = most.sum() * chance.uniform(0.05, 1)
        part = split_budget(budget, scale, exponent, most)
        assert abs(part.sum() - budget) < 0.005 and (part >= 0).all() and (part <= most + 1e-9).all()
        splits = shares * budget
        splits = splits[(splits <= most).all(axis=1)]
        earned = lambda x: (scale * x**exponent).sum(axis=-1)
        assert not len(splits) or earned(part) >= earned(splits).max() * (1 - 1e-6)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_budget_is_spent(spark, data_dir, name):
    rows = reports.ad_budget_split(spark, os.path.join(data_dir, name)).collect()
    assert rows and abs(sum(r["best_spend"] - r["current_spend"] for r in rows)) < 0.01
    for r in rows:
        assert np.isclose(r["expected_revenue"], r["scale"] * r["best_spend"] ** r["exponent"])
