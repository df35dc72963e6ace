"""When each channel's conversion rate really changed, as opposed to weekly noise."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions.numeric import ratio
from storelens.functions.periods import period_start
from storelens.functions.tags import channel_group_from_raw
from storelens.plans.facts import session_fact

# What one more run costs, in units of the logarithm of the number of weeks.
RUN_PENALTY = 3.0


def _misfit(sessions: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """Minus twice the log-likelihood of runs that each convert at their own constant rate."""
    rate = orders / sessions
    bought = orders * np.log(np.where(orders > 0, rate, 1))
    left = (sessions - orders) * np.log(np.where(orders < sessions, 1 - rate, 1))
    return -2 * (bought + left)


def cheapest_cut(sessions: np.ndarray, orders: np.ndarray) -> list[int]:
    """The first week of each run in the cheapest division of a series into runs of successive weeks.

    `sessions` must be above 0 in each week and `orders` at most as many. The cheapest division of
    the first weeks is extended week by week, so the work grows with the square of their number.
    """
    weeks = len(sessions)
    n, k = (np.concatenate([[0], np.cumsum(x)]).astype(float) for x in (sessions, orders))
    best, start = np.zeros(weeks + 1), np.zeros(weeks + 1, int)
    for end in range(1, weeks + 1):
        costs = best[:end] + _misfit(n[end] - n[:end], k[end] - k[:end]) + RUN_PENALTY * np.log(weeks)
        start[end] = np.argmin(costs)
        best[end] = costs[start[end]]
    firsts, end = [], weeks
    while end:
        end = int(start[end])
        firsts.append(end)
    return firsts[::-1]


def conversion_turning_points(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """Each channel's runs of weeks with a steady conversion rate; a new run starts where the rate changed.

    `orders` counts sessions with at least one order. Spark reduces the sessions to one row per
    channel and week; only such a short series is divided in one task.
    """
    dated = sessions.select("website_session_id", channel_group_from_raw().alias("channel_group"), period_start("created_at", "week").alias("week"))
    weekly = session_fact(dated, orders, ["channel_group", "week"]).groupBy("channel_group", "week").agg(
        F.count(F.lit(1)).alias("sessions"), F.count_if(F.col("orders") > 0).alias("orders")
    )

    def runs(series: pd.DataFrame) -> pd.DataFrame:
        series = series.sort_values("week")
        firsts = cheapest_cut(series["sessions"].to_numpy(), series["orders"].to_numpy())
        run = np.searchsorted(firsts, np.arange(len(series)), side="right")
        return series.groupby(run).agg(
            channel_group=("channel_group", "first"), first_week=("week", "first"), last_week=("week", "last"),
            sessions=("sessions", "sum"), orders=("orders", "sum"),
        )

    found = weekly.groupBy("channel_group").applyInPandas(
        runs, "channel_group string, first_week date, last_week date, sessions long, orders long"
    )
    return found.withColumn("conversion_rate", ratio("orders", "sessions"))
