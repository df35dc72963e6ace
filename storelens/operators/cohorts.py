"""Visitor cohorts: how many of each first-visit month's users come back in later months, and
how much revenue each cohort brings in over its lifetime."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.numeric import MONEY_TYPE, ratio
from storelens.functions.periods import month_of, months_between_periods, period_start


def user_cohort_retention(sessions: DataFrame) -> DataFrame:
    """cohort_month, months_since, cohort_users, active_users, retention_rate.

    Sessions are first reduced to distinct (user, month) pairs; the cohort is the minimum month
    per user, taken with a window over those pairs (one shuffle on user_id). The cohort size is
    the month-0 count, read with a window over the small (cohort, months_since) result.
    """
    user_months = sessions.select("user_id", period_start("created_at", "month").alias("month")).distinct()
    with_cohort = user_months.withColumn("cohort_month", F.min("month").over(Window.partitionBy("user_id")))
    months_since = months_between_periods("month", "cohort_month").alias("months_since")
    cells = with_cohort.groupBy("cohort_month", months_since).agg(F.count(F.lit(1)).alias("active_users"))
    cohort_size = F.max(F.when(F.col("months_since") == 0, F.col("active_users"))).over(
        Window.partitionBy("cohort_month")
    )
    return (
        cells.withColumn("cohort_users", cohort_size)
        .select(
            "cohort_month",
            "months_since",
            "cohort_users",
            "active_users",
            ratio("active_users", "cohort_users").alias("retention_rate"),
        )
        .orderBy("cohort_month", "months_since")
    )


def user_lifetime_value(sessions: DataFrame, orders: DataFrame) -> DataFrame:
    """cohort_month, months_since, cohort_users, revenue, cumulative_revenue, revenue_per_user.

    A user's cohort is the calendar month of their first session. Each order counts in the
    month it was placed, `months_since` that cohort month, and is credited to the order's user;
    orders of users with no session have no cohort and are left out. Every cohort gets a row
    for each month from its own to the last session month, with revenue 0 where its users
    bought nothing, so `cumulative_revenue` (gross order revenue, refunds not taken off) is a
    complete curve; `revenue_per_user` divides it by the cohort size.

    Orders are first summed per (user, month), so no user holds more rows than there are
    months. Sessions and those sums are stacked and reduced to one row per user in a single
    aggregation (partial aggregates before the shuffle on user_id, so a user with a large
    share of all sessions costs no more than any other). Everything after that works on one
    row per (cohort, month), a table bounded by the square of the months of data.
    """
    order_months = orders.groupBy("user_id", month_of("created_at").alias("order_month")).agg(
        F.sum("price_usd").alias("revenue")
    )
    visits = sessions.select("user_id", F.col("created_at").alias("visit_at"))
    spend = F.when(F.col("order_month").isNotNull(), F.struct("order_month", "revenue"))
    per_user = (
        visits.unionByName(order_months, allowMissingColumns=True)
        .groupBy("user_id")
        .agg(
            month_of(F.min("visit_at")).alias("cohort_month"),
            month_of(F.max("visit_at")).alias("last_month"),
            F.collect_list(spend).alias("spend"),
        )
        .where(F.col("cohort_month").isNotNull())
    )
    # posexplode_outer keeps users who never bought (one row, pos NULL); pos 0 or NULL marks
    # exactly one row per user, so users are counted once.
    exploded = per_user.select("cohort_month", "last_month", F.posexplode_outer("spend").alias("pos", "cell"))
    cells = exploded.groupBy(
        "cohort_month", months_between_periods("cell.order_month", "cohort_month").alias("months_since")
    ).agg(
        F.sum("cell.revenue").cast(MONEY_TYPE).alias("revenue"),
        F.count_if(F.coalesce(F.col("pos") == 0, F.lit(True))).alias("new_users"),
        F.max("last_month").alias("last_month"),
    )
    # One pass over the small cell table: each row keeps its own month, and the first row of
    # each cohort also brings every month from the cohort's own to the data's last, with no
    # revenue, so months in which the cohort bought nothing still get a row.
    per_cohort = Window.partitionBy("cohort_month")
    marked = cells.select(
        "cohort_month",
        "months_since",
        "revenue",
        F.sum("new_users").over(per_cohort).alias("cohort_users"),
        F.max("last_month").over(Window.partitionBy()).alias("data_end"),
        (F.row_number().over(per_cohort.orderBy(F.asc_nulls_first("months_since"))) == 1).alias("first_row"),
    )
    own = F.array(
        F.when(F.col("months_since").isNotNull(), F.struct(F.col("months_since"), F.col("revenue")))
    )
    span = F.filter(
        F.sequence(F.lit(0), months_between_periods("data_end", "cohort_month")), lambda m: F.col("first_row")
    )
    quiet = F.transform(
        span, lambda m: F.struct(m.alias("months_since"), F.lit(None).cast(MONEY_TYPE).alias("revenue"))
    )
    entries = F.filter(F.concat(own, quiet), lambda e: e.isNotNull())
    curve = (
        marked.select("cohort_month", "cohort_users", F.inline(entries))
        .groupBy("cohort_month", "months_since")
        .agg(
            F.max("cohort_users").alias("cohort_users"),
            F.coalesce(F.sum("revenue"), F.lit(0)).cast(MONEY_TYPE).alias("revenue"),
        )
    )
    running = Window.partitionBy("cohort_month").orderBy("months_since").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        curve.select("cohort_month", "months_since", "cohort_users", "revenue")
        .withColumn("cumulative_revenue", F.sum("revenue").over(running).cast(MONEY_TYPE))
        .withColumn("revenue_per_user", ratio("cumulative_revenue", "cohort_users"))
        .orderBy("cohort_month", "months_since")
    )


# Check SQL (DuckDB, tables registered as views under their own names): an independent
# statement of what each analysis above returns, used by the tests.
USER_COHORT_RETENTION_SQL = """
WITH um AS (SELECT DISTINCT user_id, CAST(date_trunc('month', created_at) AS DATE) AS month FROM website_sessions),
c AS (SELECT user_id, MIN(month) AS cohort_month FROM um GROUP BY 1),
cells AS (
  SELECT c.cohort_month,
         CAST((year(um.month) - year(c.cohort_month)) * 12 + month(um.month) - month(c.cohort_month) AS INTEGER)
           AS months_since,
         CAST(COUNT(DISTINCT um.user_id) AS BIGINT) AS active_users
  FROM um JOIN c USING (user_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_users FROM c GROUP BY 1)
SELECT cells.cohort_month, months_since, cohort_users, active_users,
       CAST(active_users AS DOUBLE) / cohort_users AS retention_rate
FROM cells JOIN sizes USING (cohort_month)
"""

USER_LIFETIME_VALUE_SQL = """
WITH u AS (
  SELECT user_id, CAST(date_trunc('month', MIN(created_at)) AS DATE) AS cohort_month FROM website_sessions GROUP BY 1),
sizes AS (SELECT cohort_month, CAST(COUNT(*) AS BIGINT) AS cohort_users FROM u GROUP BY 1),
grid AS (
  SELECT cohort_month,
         CAST(UNNEST(range(0, (year(last_month) - year(cohort_month)) * 12 + month(last_month) - month(cohort_month) + 1))
           AS INTEGER) AS months_since
  FROM (SELECT cohort_month,
               (SELECT CAST(date_trunc('month', MAX(created_at)) AS DATE) FROM website_sessions) AS last_month
        FROM sizes)),
cells AS (
  SELECT u.cohort_month,
         CAST((year(o.created_at) - year(u.cohort_month)) * 12 + month(o.created_at) - month(u.cohort_month) AS INTEGER)
           AS months_since,
         SUM(o.price_usd) AS revenue
  FROM store_orders o JOIN u USING (user_id) GROUP BY 1, 2),
curve AS (
  SELECT COALESCE(g.cohort_month, c.cohort_month) AS cohort_month,
         COALESCE(g.months_since, c.months_since) AS months_since,
         CAST(COALESCE(c.revenue, 0) AS DECIMAL(18,2)) AS revenue
  FROM grid g FULL JOIN cells c ON g.cohort_month = c.cohort_month AND g.months_since = c.months_since)
SELECT cohort_month, months_since, cohort_users, revenue,
       CAST(SUM(revenue) OVER w AS DECIMAL(18,2)) AS cumulative_revenue,
       CAST(SUM(revenue) OVER w AS DOUBLE) / cohort_users AS revenue_per_user
FROM curve JOIN sizes USING (cohort_month)
WINDOW w AS (PARTITION BY cohort_month ORDER BY months_since ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
