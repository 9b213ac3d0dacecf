"""Plan offers: the cheapest plan that covers all a customer has ever used in a month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.plans.usage_reports import sessions


def best_plan_offers(customers: DataFrame, usage: DataFrame, plans: DataFrame) -> DataFrame:
    """For each active customer with usage: the heaviest months and the cheapest plan that would have covered them.

    Data, call minutes and SMS peak on their own, maybe in different months; the plan's allowances
    have to cover all three.  ``fee_change`` is against the customer's present fee.  Customers who
    outgrow every plan have no ``best_plan``.
    """
    monthly = (sessions(usage, "customer_id", "date", "data_used_gb", "calls_minutes", "sms_sent")
               .groupBy("customer_id", F.trunc("date", "month").alias("month"))
               .agg(F.coalesce(F.sum("data_used_gb"), F.lit(0)).alias("data"), F.sum("calls_minutes").alias("calls"), F.sum("sms_sent").alias("sms")))
    peaks = monthly.groupBy("customer_id").agg(F.max("data").alias("data"), F.max("calls").alias("calls"), F.max("sms").alias("sms"))
    # The plan catalogue has a handful of rows: one array, cheapest first, holds all of it.
    catalogue = plans.agg(F.sort_array(F.collect_list(F.struct("monthly_fee", "plan_name", "data_gb", "calls_min", "sms")))).scalar()
    covers = lambda p: (p["data_gb"] >= F.col("data")) & (p["calls_min"] >= F.col("calls")) & (p["sms"] >= F.col("sms"))
    active = customers.where("churned = 0").select("customer_id", "plan_name", "monthly_fee")
    return (active.join(peaks, "customer_id").withColumn("plans", catalogue).withColumn("best", F.get(F.filter("plans", covers), F.lit(0)))
            .select("customer_id", "plan_name", F.col("data").cast("double").alias("peak_data_gb"), F.col("calls").alias("peak_call_minutes"),
                    F.col("sms").alias("peak_sms"), F.col("best.plan_name").alias("best_plan"),
                    (F.col("best.monthly_fee") - F.col("monthly_fee")).alias("fee_change")))


BEST_PLAN_OFFERS_SQL = """
WITH monthly AS (
    SELECT customer_id, strftime(date, '%Y-%m') AS month, sum(coalesce(data_used_gb, 0)) AS data, sum(calls_minutes) AS calls, sum(sms_sent) AS sms
    FROM (SELECT DISTINCT * FROM usage_sessions) u GROUP BY ALL),
peaks AS (SELECT customer_id, max(data) AS data, max(calls) AS calls, max(sms) AS sms FROM monthly GROUP BY customer_id)
SELECT customer_id, c.plan_name, CAST(data AS DOUBLE) AS peak_data_gb, CAST(calls AS BIGINT) AS peak_call_minutes,
       CAST(peaks.sms AS BIGINT) AS peak_sms, p.plan_name AS best_plan, p.monthly_fee - c.monthly_fee AS fee_change
FROM customers c JOIN peaks USING (customer_id) LEFT JOIN plans p ON p.data_gb >= data AND p.calls_min >= calls AND p.sms >= peaks.sms
WHERE churned = 0
QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY p.monthly_fee, p.plan_name) = 1
"""
