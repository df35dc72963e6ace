"""How many visitors channels share in any period, from one small stored summary per day and channel.

A summary is a HyperLogLog sketch of the visitors' ids. Sketches can be united over days and
channels; the visitors that two channels share are the sum of both less their union.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.tags import channel_group_from_raw

# 2^14 registers: a standard error of about 0.8%, in at most 16 kB a day and channel.
SKETCH_BITS = 14


def audience_summaries(sessions: DataFrame) -> DataFrame:
    """day, channel_group and the sketch of the visitors that the channel brought on that day."""
    return sessions.groupBy(F.to_date("created_at").alias("day"), channel_group_from_raw().alias("channel_group")).agg(
        F.hll_sketch_agg("user_id", SKETCH_BITS).alias("visitors")
    )


def audience_overlap(summaries: DataFrame, period: Column) -> DataFrame:
    """Visitors of each two channels, and those they share, per `period`, a named expression of `day`.

    Reads the summaries only. Keep to a span of days with a filter on `summaries`.
    """
    per_channel = summaries.groupBy(period.alias("period"), "channel_group").agg(F.hll_union_agg("visitors").alias("visitors"))
    a, b = (per_channel.select("period", F.col("channel_group").alias(f"channel_{s}"), F.col("visitors").alias(s)) for s in "ab")
    together = F.hll_sketch_estimate(F.hll_union("a", "b"))
    size_a, size_b = F.hll_sketch_estimate("a"), F.hll_sketch_estimate("b")
    return a.join(b, "period").where(F.col("channel_a") < F.col("channel_b")).select(
        "period", "channel_a", "channel_b", size_a.alias("visitors_a"), size_b.alias("visitors_b"),
        F.greatest(size_a + size_b - together, F.lit(0)).alias("shared_visitors"),
    )
