"""Exact half-away-from-zero rounding of ratios, against Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from storelens.functions.numeric import ratio, rounded_ratio


def expected(n: int, d: int, k: int):
    if d == 0:
        return None
    return float((Decimal(n) / Decimal(d)).quantize(Decimal(1).scaleb(-k), rounding=ROUND_HALF_UP))


def test_boundaries(spark):
    # 29/200 sits exactly on a rounding boundary; a double division would give 0.14.
    cases = [(29, 200, 2), (5, 8, 2), (3, 8, 2), (-2, 3, 4), (2, -3, 4), (0, 5, 3), (1, 0, 2), (7, 7, 4), (1, 3, 0)]
    df = spark.createDataFrame([(n, d) for n, d, _ in cases], "n long, d long")
    for i, (n, d, k) in enumerate(cases):
        value = df.select(rounded_ratio("n", "d", k).alias("r")).collect()[i].r
        assert value == expected(n, d, k), (n, d, k)


@settings(max_examples=25, deadline=None)
@given(
    st.lists(st.tuples(st.integers(-(10**12), 10**12), st.integers(-(10**9), 10**9)), min_size=1, max_size=40),
    st.integers(0, 4),
)
def test_matches_decimal_rounding(spark, pairs, k):
    df = spark.createDataFrame(pairs, "n long, d long")
    got = [r.r for r in df.select(rounded_ratio("n", "d", k).alias("r")).collect()]
    assert got == [expected(n, d, k) for n, d in pairs]


def test_plain_ratio_is_null_on_zero(spark):
    df = spark.createDataFrame([(1, 0), (1, 4), (None, 2)], "n long, d long")
    assert [r.r for r in df.select(ratio("n", "d").alias("r")).collect()] == [None, 0.25, None]
