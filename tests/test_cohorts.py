"""Cohort retention and lifetime value on small hand-built tables with odd rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import types as T

from storelens.operators import cohorts

SESSIONS = T.StructType(
    [T.StructField("user_id", T.LongType()), T.StructField("created_at", T.TimestampNTZType())]
)
ORDERS = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("created_at", T.TimestampNTZType()),
        T.StructField("price_usd", T.DecimalType(10, 2)),
    ]
)


def ts(month: int, day: int = 1) -> dt.datetime:
    return dt.datetime(2021, month, day, 12, 0)


def month(m: int) -> dt.date:
    return dt.date(2021, m, 1)


def test_lifetime_value_curve(spark):
    sessions = spark.createDataFrame(
        [
            (1, ts(1, 5)),
            (1, ts(1, 5)),  # repeated row
            (1, ts(3)),
            (2, ts(1, 31)),
            (3, ts(2)),  # cohort whose user never buys
            (4, ts(3, 10)),  # last session month of the data
        ],
        SESSIONS,
    )
    orders = spark.createDataFrame(
        [
            (1, ts(1, 6), Decimal("10.00")),
            (1, ts(1, 20), Decimal("5.50")),
            (2, ts(3, 2), Decimal("20.00")),
            (4, ts(2, 28), Decimal("7.00")),  # placed before the user's first session
            (9, ts(2), Decimal("99.99")),  # user with no session: no cohort
        ],
        ORDERS,
    )
    got = [tuple(r) for r in cohorts.user_lifetime_value(sessions, orders).collect()]
    assert got == [
        (month(1), 0, 2, Decimal("15.50"), Decimal("15.50"), 7.75),
        (month(1), 1, 2, Decimal("0.00"), Decimal("15.50"), 7.75),
        (month(1), 2, 2, Decimal("20.00"), Decimal("35.50"), 17.75),
        (month(2), 0, 1, Decimal("0.00"), Decimal("0.00"), 0.0),
        (month(2), 1, 1, Decimal("0.00"), Decimal("0.00"), 0.0),
        (month(3), -1, 1, Decimal("7.00"), Decimal("7.00"), 7.0),
        (month(3), 0, 1, Decimal("0.00"), Decimal("7.00"), 7.0),
    ]


def test_retention_counts_users_not_sessions(spark):
    sessions = spark.createDataFrame(
        [(1, ts(1)), (1, ts(1, 9)), (1, ts(2)), (2, ts(1)), (3, ts(2)), (3, ts(4))],
        SESSIONS,
    )
    got = [tuple(r) for r in cohorts.user_cohort_retention(sessions).collect()]
    assert got == [
        (month(1), 0, 2, 2, 1.0),
        (month(1), 1, 2, 1, 0.5),
        (month(2), 0, 1, 1, 1.0),
        (month(2), 2, 1, 1, 1.0),
    ]
