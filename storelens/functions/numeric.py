"""Exact money and ratio expressions.

Money stays decimal end to end, so sums do not depend on the order of addition. Rounded ratios
are computed on whole numbers (counts or cents) with integral division, which rounds half away
from zero exactly once; dividing decimals first would cut the quotient to a fixed scale and
round twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY_TYPE = "decimal(18,2)"
_WIDE_INT = "decimal(38,0)"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def cents(c: str | Column) -> Column:
    """A two-place money value as a whole number of cents (decimal(38,0), exact)."""
    return (_col(c).cast(MONEY_TYPE) * F.lit(100)).cast(_WIDE_INT)


def ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as an unrounded double; NULL when den is 0 or either side is NULL."""
    n, d = _col(num), _col(den)
    return F.when(d != 0, n.cast("double") / d.cast("double"))


def rounded_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """num / den rounded half away from zero to `places` decimals, as a double.

    Both arguments must hold whole numbers (counts, or money turned into `cents`). The result
    is NULL when den is 0 or either side is NULL.
    """
    n = _col(num).cast(_WIDE_INT)
    d = _col(den).cast(_WIDE_INT)
    scale = F.lit(10**places).cast(_WIDE_INT)
    two = F.lit(2).cast(_WIDE_INT)
    an, ad = F.abs(n), F.abs(d)
    # (2*|n|*10^k + |d|) div (2*|d|) is |n/d| * 10^k rounded half up, computed exactly.
    scaled = F.call_function("div", two * an * scale + ad, two * ad)
    sign = F.signum(n) * F.signum(d)
    return F.when(d != 0, sign * scaled.cast("double") / F.lit(float(10**places)))


def rounded_money_ratio(num: str | Column, den: str | Column, places: int) -> Column:
    """Ratio of two money amounts rounded half away from zero, computed on cents."""
    return rounded_ratio(cents(num), cents(den), places)
