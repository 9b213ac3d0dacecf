"""When customers leave: survival after joining, and churn by calendar month.

Both reports need the day on which a subscription ended, which ``churn_dates`` adds to
``customers``.  Customers are first counted by the months in which they come and go; the
running figures are then worked out over those few counts, never over customers.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.functions.rounding import pct_half_up

DAYS_PER_MONTH = 30


def _with_churn_date(customers: DataFrame, churn_dates: DataFrame, *columns: str) -> DataFrame:
    """Customers with ``churn_date``; NULL while active, or where the day is unknown."""
    dates = churn_dates.where(F.col("churn_date").isNotNull()).select("customer_id", "churn_date")
    return (customers.select("customer_id", "churned", "join_date", *columns).join(dates, "customer_id", "left")
            .withColumn("churn_date", F.when(F.col("churned") == 1, F.col("churn_date"))))


def _latest_date(customers: DataFrame, churn_dates: DataFrame) -> Column:
    both = customers.select(F.col("join_date").alias("day")).union(churn_dates.select("churn_date"))
    return both.agg(F.max("day")).scalar()


def churn_survival_curve(customers: DataFrame, churn_dates: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Kaplan-Meier estimate, per plan, of the share of customers still subscribed after each month.

    A customer who left by ``as_of`` (default: the latest date known) ends there; all others are
    still subscribed at ``as_of`` and count as lost from sight, not as churned.  Customers who left
    on an unknown day, or before they joined, say nothing and are left out.  A month has 30 days.
    """
    last = F.lit(as_of) if as_of else _latest_date(customers, churn_dates)
    known = _with_churn_date(customers, churn_dates, "plan_name").where("churned <> 1 OR churn_date IS NOT NULL").withColumn("last", last)
    left = F.col("churn_date").isNotNull() & (F.col("churn_date") <= F.col("last"))
    ended = known.withColumn("left", left).withColumn("days", F.datediff(F.when(left, F.col("churn_date")).otherwise(F.col("last")), "join_date"))
    by_month = (ended.where("days >= 0").groupBy("plan_name", F.expr(f"int(days div {DAYS_PER_MONTH})").alias("month"))
                .agg(F.count(F.lit(1)).alias("ended"), F.count_if("left").alias("churned_customers")))
    every_month = by_month.groupBy("plan_name").agg(F.max("month").alias("longest")).select(
        "plan_name", F.explode(F.sequence(F.lit(0), "longest")).alias("month"))
    months = every_month.join(by_month, ["plan_name", "month"], "left").fillna(0, ["ended", "churned_customers"])
    onward = Window.partitionBy("plan_name").orderBy("month").rowsBetween(0, Window.unboundedFollowing)
    so_far = Window.partitionBy("plan_name").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    return (months.withColumn("at_risk", F.sum("ended").over(onward))
            .select("plan_name", "month", "at_risk", "churned_customers",
                    (F.lit(100) * F.product(1 - F.col("churned_customers") / F.col("at_risk")).over(so_far)).alias("survival_pct"))
            .orderBy("plan_name", "month"))


CHURN_SURVIVAL_CURVE_SQL = """
WITH last AS (SELECT max(day) AS day FROM (SELECT join_date AS day FROM customers UNION ALL SELECT churn_date FROM churn_dates) all_days),
ended AS (
    SELECT plan_name, churned, CASE WHEN churned = 1 THEN churn_date ELSE last.day END - join_date AS days
    FROM customers LEFT JOIN churn_dates USING (customer_id), last),
months AS (SELECT plan_name, churned, days // 30 AS month FROM ended WHERE days >= 0),
grid AS (SELECT plan_name, unnest(range(max(month) + 1)) AS month FROM months GROUP BY plan_name),
risk AS (
    SELECT grid.plan_name, grid.month, count(*) AS at_risk, count(*) FILTER (WHERE months.month = grid.month AND churned = 1) AS churned_customers
    FROM grid JOIN months ON months.plan_name = grid.plan_name AND months.month >= grid.month GROUP BY ALL)
SELECT plan_name, month, at_risk, churned_customers,
       100 * product(1 - churned_customers / at_risk) OVER (PARTITION BY plan_name ORDER BY month) AS survival_pct
FROM risk ORDER BY plan_name, month
"""


def monthly_churn_trend(customers: DataFrame, churn_dates: DataFrame) -> DataFrame:
    """Per calendar month with churn: customers who left, customers at its start and the churn rate.

    Customers who left on an unknown day count in a row of their own with a NULL month.
    """
    month = lambda day: F.trunc(day, "month")
    base = _with_churn_date(customers, churn_dates).select(
        "churned", month("churn_date").alias("left_in"), F.add_months(month("join_date"), 1).alias("comes"))
    counted = base.groupBy("churned", "comes", "left_in").agg(F.count(F.lit(1)).alias("n"))
    goes = F.add_months("left_in", 1)
    # A customer is there at the starts of the months from `comes` up to, not including, `goes`.
    present = (F.col("churned") != 1) | (F.col("comes") < goes)
    change = lambda day, stock, churned: F.struct(day.alias("month"), stock.cast("bigint").alias("stock"), churned.cast("bigint").alias("churned"))
    none = F.lit(0)
    changes = counted.select(F.explode(F.array(
        change(F.col("comes"), F.when(present, F.col("n")).otherwise(none), none),
        change(goes, F.when(present, -F.col("n")).otherwise(none), none),
        change(F.col("left_in"), none, F.when(F.col("churned") == 1, F.col("n")).otherwise(none)))).alias("c")).select("c.*")
    by_month = changes.groupBy("month").agg(F.sum("stock").alias("stock"), F.sum("churned").alias("churned_customers"))
    # One row a month at most, so the running total over all of them stays small.
    running = Window.partitionBy(F.col("month").isNull()).orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    at_start = F.when(F.col("month").isNotNull(), F.sum("stock").over(running))
    return (by_month.withColumn("customers_at_start", at_start).where("churned_customers > 0")
            .select(F.date_format("month", "yyyy-MM").alias("month"), "churned_customers", "customers_at_start",
                    pct_half_up("churned_customers", "customers_at_start", 1).alias("churn_rate_pct"))
            .orderBy(F.asc_nulls_last("month")))


MONTHLY_CHURN_TREND_SQL = """
WITH base AS (SELECT churned, join_date, churn_date FROM customers LEFT JOIN churn_dates USING (customer_id)),
gone AS (SELECT date_trunc('month', churn_date) AS month, count(*) AS churned_customers FROM base WHERE churned = 1 GROUP BY 1),
stock AS (
    SELECT gone.month, count(*) AS n FROM gone JOIN base ON join_date < gone.month AND (churned <> 1 OR churn_date >= gone.month) GROUP BY 1)
SELECT strftime(month, '%Y-%m') AS month, churned_customers, CASE WHEN month IS NOT NULL THEN coalesce(n, 0) END AS customers_at_start,
       CAST((2000 * churned_customers + n) // (2 * n) AS DOUBLE) / 10 AS churn_rate_pct
FROM gone LEFT JOIN stock USING (month) ORDER BY month NULLS LAST
"""
