"""What advertising costs and what it brings in: return on spend and payback of new visitors.

The spend ledger grows with the data and can repeat rows; a repeated row shares its id. Spend is
matched to visits through the same tag rules, so a misspelt tag lands in the same channel group on
both sides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio
from storelens.functions.periods import month_of, months_between_periods
from storelens.functions.tags import TAG_DEFAULT, channel_group_from_raw, fill_missing


def _total(c: str | Column) -> Column:
    """Exact sum of money, 0 over nothing."""
    return F.coalesce(F.sum(c), F.lit(0)).cast(MONEY_TYPE)


def channel_return_on_spend(sessions: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """spend, revenue, gross_profit and both per dollar spent, for each channel group and campaign.

    Groups come from visits and from spend, so unspent channels and unvisited campaigns both show.
    Ratios are NULL unless more was spent than credited back.
    """
    group = [channel_group_from_raw().alias("channel_group"), fill_missing("utm_campaign", TAG_DEFAULT).alias("utm_campaign")]
    earned = orders.groupBy("website_session_id").agg(F.sum("price_usd").alias("revenue"), F.sum("cogs_usd").alias("cost"))
    visits = sessions.select("website_session_id", *group).join(earned, "website_session_id", "left")
    spent = spend.dropDuplicates(["marketing_spend_id"]).select(*group, F.col("spend_usd").alias("spend"))
    totals = (
        visits.drop("website_session_id")
        .unionByName(spent, allowMissingColumns=True)
        .groupBy("channel_group", "utm_campaign")
        .agg(_total("spend").alias("spend"), _total("revenue").alias("revenue"), _total("cost").alias("cost"))
        .withColumn("gross_profit", (F.col("revenue") - F.col("cost")).cast(MONEY_TYPE))
    )
    paid = F.when(F.col("spend") > 0, F.col("spend"))
    return totals.select(
        "channel_group",
        "utm_campaign",
        "spend",
        "revenue",
        "gross_profit",
        ratio("revenue", paid).alias("revenue_per_spend"),
        ratio("gross_profit", paid).alias("profit_per_spend"),
    ).orderBy("channel_group", "utm_campaign")


def acquisition_payback(sessions: DataFrame, orders: DataFrame, spend: DataFrame) -> DataFrame:
    """New visitors per month and channel, their cost, their profit since, and the months to pay it back.

    A visitor belongs to the month and channel of their first session. payback_months counts from
    that month (0) to the first one by whose end their orders' profit covers the spend; NULL if it
    never does.

    Profit is summed per (user, month) before it meets the users, so a user holds one row per month
    of data at most. What follows works on one row per month pair and channel.
    """
    first = F.min(F.struct("created_at", "website_session_id", "utm_source"))
    visitors = sessions.groupBy("user_id").agg(first.alias("visit")).select(
        "user_id",
        month_of("visit.created_at").alias("cohort_month"),
        channel_group_from_raw("visit.utm_source").alias("channel_group"),
    )
    profits = (
        orders.groupBy("user_id", month_of("created_at").alias("month"))
        .agg(F.sum(F.col("price_usd") - F.col("cogs_usd")).cast(MONEY_TYPE).alias("profit"))
        .groupBy("user_id")
        .agg(F.collect_list(F.struct("month", "profit")).alias("profits"))
    )
    cell = "struct<month:date,profit:decimal(18,2),new:int>"
    arrival = F.array(F.struct("cohort_month", F.lit(0).cast(MONEY_TYPE), F.lit(1)).cast(cell))
    bought = F.transform("profits", lambda p: F.struct(p["month"], p["profit"], F.lit(0)).cast(cell))
    earned = (
        visitors.join(profits, "user_id", "left")
        .select("cohort_month", "channel_group", F.explode(F.concat(arrival, F.coalesce(bought, F.array().cast(f"array<{cell}>")))).alias("c"))
        .select(
            "cohort_month",
            "channel_group",
            # What was bought before the first recorded visit counts from the start.
            F.greatest(months_between_periods("c.month", "cohort_month"), F.lit(0)).alias("since"),
            "c.profit",
            "c.new",
        )
    )
    spent = spend.dropDuplicates(["marketing_spend_id"]).select(
        month_of("spend_date").alias("cohort_month"),
        channel_group_from_raw().alias("channel_group"),
        F.lit(0).alias("since"),
        F.col("spend_usd").alias("spend"),
    )
    months = (
        earned.unionByName(spent, allowMissingColumns=True)
        .groupBy("cohort_month", "channel_group", "since")
        .agg(_total("spend").alias("spend"), _total("profit").alias("profit"), F.coalesce(F.sum("new"), F.lit(0)).alias("new"))
    )
    cohort = Window.partitionBy("cohort_month", "channel_group")
    covered = F.sum("profit").over(cohort.orderBy("since")) >= F.sum("spend").over(cohort)
    return (
        months.withColumn("covered_at", F.when(covered, F.col("since")))
        .groupBy("cohort_month", "channel_group")
        .agg(
            F.sum("new").alias("new_visitors"),
            _total("spend").alias("spend"),
            _total("profit").alias("gross_profit"),
            F.min("covered_at").alias("payback_months"),
        )
        .select(
            "cohort_month",
            "channel_group",
            "new_visitors",
            "spend",
            ratio("spend", "new_visitors").alias("cost_per_visitor"),
            "gross_profit",
            "payback_months",
        )
        .orderBy("cohort_month", "channel_group")
    )


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
def _channel_sql(source: str) -> str:
    return f"""CASE WHEN {source} IN ('gsearch', 'bsearch') THEN 'paid_search' WHEN {source} = 'socialbook' THEN 'paid_social'
    WHEN COALESCE({source}, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None', 'direct') THEN 'direct' ELSE 'other' END"""


_CAMPAIGN_SQL = """CASE WHEN COALESCE(utm_campaign, '') IN ('', 'NULL', 'null', 'NA', 'NaN', 'None') THEN 'none'
    ELSE utm_campaign END"""

CHANNEL_RETURN_ON_SPEND_SQL = f"""
WITH money AS (
  SELECT {_channel_sql('utm_source')} AS channel_group, {_CAMPAIGN_SQL} AS utm_campaign, 0 AS spend,
         COALESCE(o.price_usd, 0) AS revenue, COALESCE(o.price_usd - o.cogs_usd, 0) AS gross_profit
  FROM website_sessions s LEFT JOIN store_orders o USING (website_session_id)
  UNION ALL
  SELECT {_channel_sql('utm_source')}, {_CAMPAIGN_SQL}, spend_usd, 0, 0 FROM (SELECT DISTINCT * FROM marketing_spend)
), sums AS (
  SELECT channel_group, utm_campaign, SUM(spend)::DECIMAL(18,2) AS spend, SUM(revenue)::DECIMAL(18,2) AS revenue,
         SUM(gross_profit)::DECIMAL(18,2) AS gross_profit
  FROM money GROUP BY ALL
)
SELECT *, CASE WHEN spend > 0 THEN revenue::DOUBLE / spend::DOUBLE END AS revenue_per_spend,
       CASE WHEN spend > 0 THEN gross_profit::DOUBLE / spend::DOUBLE END AS profit_per_spend
FROM sums
"""

ACQUISITION_PAYBACK_SQL = f"""
WITH people AS (
  SELECT DISTINCT ON (user_id) user_id, date_trunc('month', created_at)::DATE AS cohort_month,
         {_channel_sql('utm_source')} AS channel_group
  FROM website_sessions ORDER BY user_id, created_at, website_session_id
), paid AS (
  SELECT date_trunc('month', spend_date)::DATE AS cohort_month, {_channel_sql('utm_source')} AS channel_group,
         SUM(spend_usd) AS spend
  FROM (SELECT DISTINCT * FROM marketing_spend) GROUP BY ALL
), counts AS (SELECT cohort_month, channel_group, COUNT(*) AS new_visitors FROM people GROUP BY ALL),
cohorts AS (
  SELECT cohort_month, channel_group, COALESCE(new_visitors, 0) AS new_visitors, COALESCE(spend, 0)::DECIMAL(18,2) AS spend
  FROM counts FULL JOIN paid USING (cohort_month, channel_group)
), sales AS (
  SELECT cohort_month, channel_group, o.created_at, price_usd - cogs_usd AS profit
  FROM store_orders o JOIN people USING (user_id)
), waits AS (
  SELECT c.cohort_month, c.channel_group, m,
         COALESCE(SUM(profit) FILTER (s.created_at < c.cohort_month + to_months((m + 1)::INTEGER)), 0) AS so_far
  FROM cohorts c CROSS JOIN range(0, 60) t(m) LEFT JOIN sales s USING (cohort_month, channel_group) GROUP BY ALL
)
SELECT cohort_month, channel_group, new_visitors, spend,
       CASE WHEN new_visitors > 0 THEN spend::DOUBLE / new_visitors END AS cost_per_visitor,
       (SELECT COALESCE(SUM(profit), 0)::DECIMAL(18,2) FROM sales s
        WHERE s.cohort_month = c.cohort_month AND s.channel_group = c.channel_group) AS gross_profit,
       (SELECT MIN(m)::INTEGER FROM waits w
        WHERE w.cohort_month = c.cohort_month AND w.channel_group = c.channel_group AND so_far >= spend) AS payback_months
FROM cohorts c
"""
