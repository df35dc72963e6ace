"""Monthly revenue forecast from the order history.

The history is reduced to one revenue figure per calendar month of order time, a few dozen rows per
series. A least-squares line is fitted to all complete months; a month counts half as much as one
HALF_LIFE months later, so the trend follows the present without forgetting the past.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE
from storelens.functions.periods import months_between_periods, period_start

# Months ahead to forecast, and the age in months at which a month counts half.
HORIZON = 6
HALF_LIFE = 9
# Two-sided 95% quantile of the normal distribution.
_Z95 = 1.959963984540054


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """month, revenue, complete: order revenue per month and whether the data covers the month.

    The first month counts as complete if there are orders on its first day, the last one if there
    are on its last day, so partly recorded months don't bend the trend.
    """
    monthly = (
        orders.select(period_start("created_at", "month").alias("month"), "price_usd", "created_at")
        .groupBy("month")
        .agg(
            F.sum("price_usd").cast(MONEY_TYPE).alias("revenue"),
            F.min("created_at").alias("first_at"),
            F.max("created_at").alias("last_at"),
        )
    )
    everything = Window.partitionBy()
    starts = F.min("first_at").over(everything).cast("date")
    ends = F.max("last_at").over(everything).cast("date")
    return monthly.select("month", "revenue", ((starts <= F.col("month")) & (ends >= F.last_day("month"))).alias("complete"))


def _t95(df: Column) -> Column:
    """Two-sided 95% quantile of Student's t, from its expansion around the normal one."""
    z = _Z95
    return z + (z**3 + z) / (4 * df) + (5 * z**5 + 16 * z**3 + 3 * z) / (96 * df * df)


def forecast_months(monthly: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE, by: Sequence[str] = ()) -> DataFrame:
    """The columns `by`, month, kind, revenue, forecast, lower and upper, for each series of `by`.

    `monthly` has month, revenue and complete. kind is 'actual' for recorded months and 'forecast'
    for the `horizon` months after the last complete one, whose revenue is NULL. lower and upper
    bound 95% of single months: they cover both the months' scatter and the doubt about the line.
    With under two complete months there is no line, with two no band, and with none no forecast.
    """
    last = F.max(F.when(F.col("complete"), F.col("month"))).over(Window.partitionBy(*by))
    dated = monthly.withColumn("last", last).withColumn("x", months_between_periods("month", "last").cast("double"))
    w = F.when(F.col("complete"), F.pow(F.lit(0.5), -F.col("x") / half_life))
    x, y = F.col("x"), F.col("revenue").cast("double")
    sums = {"w": w, "wx": w * x, "wxx": w * x * x, "wy": w * y, "wxy": w * x * y, "wyy": w * y * y}
    sums |= {"ww": w * w, "wwx": w * w * x, "wwxx": w * w * x * x}
    fit = dated.groupBy(*by).agg(
        *[F.sum(value).alias(name) for name, value in sums.items()],
        F.count(w).alias("n"),
        F.max("last").alias("last"),
        F.collect_list(F.struct("month", F.lit("actual").alias("kind"), "revenue", "x")).alias("past"),
    )
    c = {name: F.col(name) for name in sums}
    spread = F.when(F.col("n") > 1, c["w"] * c["wxx"] - c["wx"] * c["wx"])
    fit = fit.withColumn("spread", spread).withColumns(
        {
            "slope": (c["w"] * c["wxy"] - c["wx"] * c["wy"]) / F.col("spread"),
            "level": (c["wxx"] * c["wy"] - c["wx"] * c["wxy"]) / F.col("spread"),
            # Weight that the line itself takes up, which the residuals then lack.
            "used": (c["wxx"] * c["ww"] - 2 * c["wx"] * c["wwx"] + c["w"] * c["wwxx"]) / F.col("spread"),
        }
    )
    squares = F.greatest(c["wyy"] - F.col("level") * c["wy"] - F.col("slope") * c["wxy"], F.lit(0.0))
    fit = fit.withColumns(
        {
            "variance": F.when(F.col("n") > 2, squares / (c["w"] - F.col("used"))),
            "t": _t95(F.greatest(c["w"] * c["w"] / c["ww"] - 2, F.lit(1.0))),
        }
    )
    ahead = F.transform(
        F.sequence(F.lit(1), F.lit(horizon)),
        lambda h: F.struct(
            F.add_months("last", h).alias("month"), F.lit("forecast").alias("kind"),
            F.lit(None).cast(MONEY_TYPE).alias("revenue"), h.cast("double").alias("x"),
        ),
    )
    points = fit.withColumn("p", F.explode(F.concat("past", ahead))).where("p.month is not null")
    at = F.col("p.x")
    # The line's value at a month is a weighted sum of all revenues; these are its coefficients.
    a, b = (c["wxx"] - at * c["wx"]) / F.col("spread"), (at * c["w"] - c["wx"]) / F.col("spread")
    doubt = a * a * c["ww"] + 2 * a * b * c["wwx"] + b * b * c["wwxx"]
    line, band = F.col("level") + F.col("slope") * at, F.col("t") * F.sqrt(F.col("variance") * (1 + doubt))
    return points.select(
        *by, "p.month", "p.kind", "p.revenue", line.alias("forecast"), (line - band).alias("lower"), (line + band).alias("upper")
    )


def monthly_revenue_forecast(orders: DataFrame, horizon: int = HORIZON, half_life: float = HALF_LIFE) -> DataFrame:
    """month, kind, revenue, forecast, lower, upper for the whole shop; see `forecast_months`.

    A partly recorded last month is both an actual and a forecast month, and keeps both rows.
    """
    return forecast_months(monthly_revenue(orders), horizon, half_life).orderBy("month", "kind")
