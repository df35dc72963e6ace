"""Splitting the weekly ad budget over channels so that it earns the most."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.periods import period_start
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import session_fact

LEAST_EXPONENT = 0.1


def fit_curve(spend: np.ndarray, revenue: np.ndarray) -> tuple[float, float]:
    """Scale and exponent of revenue = scale * spend ** exponent with the least squared error.

    The best scale for a given exponent is known, so only the exponent (LEAST_EXPONENT to 1) is
    searched: first all of its range, then closely around the best value found.
    """
    largest = spend.max()
    low, high = LEAST_EXPONENT, 1.0
    for _ in range(3):
        exponents = np.linspace(low, high, 401)
        powers = (spend / largest) ** exponents[:, None]
        scales = powers @ revenue / (powers**2).sum(axis=1)
        best = np.argmin(((revenue - scales[:, None] * powers) ** 2).sum(axis=1))
        low, high = exponents[max(best - 1, 0)], exponents[min(best + 1, 400)]
    exponent = float(exponents[best])
    return max(float(scales[best]), 0.0) / largest**exponent, exponent


def split_budget(budget: float, scale: np.ndarray, exponent: np.ndarray, most: np.ndarray) -> np.ndarray:
    """The split of `budget` that earns the most, with no part above its `most`.

    At the best split, one more dollar earns the same everywhere but in parts that are empty or full.
    That return is found by halving. `budget` may not exceed the sum of `most`.
    """

    def wanted(least_return: float) -> np.ndarray:
        """How much each part takes while its last dollar earns at least `least_return`."""
        if least_return == 0:
            return most
        straight = exponent == 1
        with np.errstate(over="ignore"):
            curved = (scale * exponent / least_return) ** (1 / np.where(straight, 1, 1 - exponent))
        return np.minimum(np.where(straight, np.where(scale >= least_return, most, 0), curved), most)

    low, high = 0.0, 1.0
    while wanted(high).sum() > budget:
        high *= 2
    for _ in range(200):
        middle = (low + high) / 2
        low, high = (middle, high) if wanted(middle).sum() > budget else (low, middle)
    # Between the two, returns are equal, so any way to close the gap is as good.
    few, many = wanted(high), wanted(low)
    gap = many.sum() - few.sum()
    return few + (many - few) * ((budget - few.sum()) / gap if gap else 0)


def ad_budget_split(sessions: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """Per channel, its mean weekly spend, its revenue curve, and its part of the same total at the best split.

    Weeks without spend above 0 are left out, as are channels that have no others. Spark reduces all
    tables to one row per channel and week; curves are fitted per channel, and the split sees one row
    per channel.
    """
    cell = [channel_group_from_raw().alias("channel_group"), period_start("created_at", "week").alias("week")]
    earned = session_fact(sessions.select("website_session_id", *cell), orders, ["channel_group", "week"])
    earned = earned.groupBy("channel_group", "week").agg(F.sum("revenue").cast("double").alias("revenue"))
    spent = (
        spend.dropDuplicates(["marketing_spend_id"])
        .groupBy(cell[0], period_start("spend_date", "week").alias("week"))
        .agg(F.sum("spend_usd").cast("double").alias("spend"))
        .where("spend > 0")
    )
    weekly = spent.join(earned, ["channel_group", "week"], "left").fillna(0.0, "revenue")

    def fit(weeks: pd.DataFrame) -> pd.DataFrame:
        weeks = weeks.sort_values("week")
        scale, exponent = fit_curve(weeks["spend"].to_numpy(), weeks["revenue"].to_numpy())
        row = (weeks["channel_group"].iloc[0], len(weeks), weeks["spend"].mean(), scale, exponent, weeks["spend"].max())
        return pd.DataFrame([row])

    def split(curves: pd.DataFrame) -> pd.DataFrame:
        curves = curves.sort_values("channel_group")
        scale, exponent, most = (curves[c].to_numpy() for c in ("scale", "exponent", "best_spend"))
        best = split_budget(curves["current_spend"].sum(), scale, exponent, most)
        return curves.assign(best_spend=best, expected_revenue=scale * best**exponent)

    columns = "channel_group string, weeks long, current_spend double, scale double, exponent double, best_spend double"
    curves = weekly.groupBy("channel_group").applyInPandas(fit, columns)
    return curves.groupBy().applyInPandas(split, f"{columns}, expected_revenue double")
