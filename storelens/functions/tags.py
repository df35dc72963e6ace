"""Marketing-tag expressions: missing-value tokens, default filling, channel groups.

Every expression here is a plain Column built from `pyspark.sql.functions`, so it runs inside
whole-stage codegen and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that the shop's exports use for "no value": an empty field and the usual NA spellings.
# Lower-case 'none' is a real value and is deliberately absent.
MISSING_TOKENS: tuple[str, ...] = ("", "NULL", "null", "NA", "NaN", "None")

# Fill values for missing tags.
SOURCE_DEFAULT = "direct"
TAG_DEFAULT = "none"

UTM_COLUMNS: tuple[str, ...] = ("utm_source", "utm_campaign", "utm_content")

# Traffic source tag -> marketing channel group. Matching is exact: case and spaces matter.
CHANNEL_MAPPING: dict[str, str] = {
    "direct": "direct",
    "gsearch": "paid_search",
    "bsearch": "paid_search",
    "socialbook": "paid_social",
}
CHANNEL_DEFAULT = "other"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_missing(c: str | Column, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """True when the value is NULL or exactly one of the missing-value tokens."""
    col = _col(c)
    return col.isNull() | col.isin(list(tokens))


def fill_missing(c: str | Column, default: str, tokens: Sequence[str] = MISSING_TOKENS) -> Column:
    """The value itself, or `default` when it is missing; present text is kept untouched."""
    col = _col(c)
    return F.when(is_missing(col, tokens), F.lit(default)).otherwise(col)


def filled_source(c: str | Column = "utm_source") -> Column:
    return fill_missing(c, SOURCE_DEFAULT)


def channel_group_of(
    source: str | Column,
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
) -> Column:
    """Channel group of an already filled source tag, as one CASE expression.

    Sources are grouped by label so that each label costs one IN test.
    """
    col = _col(source)
    by_label: dict[str, list[str]] = {}
    for tag, label in mapping.items():
        by_label.setdefault(label, []).append(tag)
    expr = None
    for label, tags in by_label.items():
        cond = col == tags[0] if len(tags) == 1 else col.isin(tags)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    if expr is None:
        return F.lit(default)
    return expr.otherwise(F.lit(default))


def channel_group_from_raw(
    source: str | Column = "utm_source",
    mapping: Mapping[str, str] = CHANNEL_MAPPING,
    default: str = CHANNEL_DEFAULT,
) -> Column:
    """Channel group straight from a raw source tag: missing sources count as direct."""
    return channel_group_of(filled_source(source), mapping, default)
