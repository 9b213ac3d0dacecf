"""Service quality by province: churn against what the plan mix explains, beside complaints and coverage."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.plans.usage_reports import sessions

NETWORK_COMPLAINTS = ["Network Coverage", "Slow Data Speed", "Poor Call Quality"]


def province_service_review(customers: DataFrame, complaints: DataFrame, usage: DataFrame) -> DataFrame:
    """Per province: churn, the churn expected from its plan mix, network complaints and the share of 3G sessions.

    A province that loses more customers than its plans lead one to expect may have a service problem.
    Facts are reduced to one row per customer before they meet ``customers``.
    """
    about_network = complaints.where(F.col("complaint_type").isin(NETWORK_COMPLAINTS)).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("complaints"), F.sum("days_to_resolve").alias("days"), F.count("days_to_resolve").alias("days_n"))
    networks = sessions(usage, "customer_id", "network_type").groupBy("customer_id").agg(
        F.count_if(F.col("network_type") == "3G").alias("slow"), F.count("network_type").alias("any"))
    sums = [F.sum(c).alias(c) for c in ("complaints", "days", "days_n", "slow", "any")]
    mix = (customers.select("customer_id", "province", "plan_name", "churned").join(about_network, "customer_id", "left").join(networks, "customer_id", "left")
           .groupBy("province", "plan_name").agg(F.count(F.lit(1)).alias("customers"), F.sum("churned").alias("churned"), *sums))
    # From here on there is one row per province and plan.
    plan = Window.partitionBy("plan_name")
    expected = F.col("customers") * F.sum("churned").over(plan) / F.sum("customers").over(plan)
    share = lambda part, whole: F.try_divide(F.lit(100) * F.sum(part), F.sum(whole))
    return (mix.withColumn("expected", expected).groupBy("province")
            .agg(F.sum("customers").alias("customers"), share("churned", "customers").alias("churn_rate_pct"), share("expected", "customers").alias("expected_churn_pct"),
                 F.coalesce(F.sum("complaints"), F.lit(0)).alias("network_complaints"), F.try_divide(F.sum("days"), F.sum("days_n")).alias("avg_days_to_resolve"),
                 share("slow", "any").alias("sessions_3g_pct"))
            .orderBy(F.asc_nulls_last("province")))


PROVINCE_SERVICE_REVIEW_SQL = """
WITH plan_churn AS (SELECT plan_name, avg(churned) AS rate FROM customers GROUP BY plan_name),
network AS (
    SELECT province, count(*) AS complaints, avg(days_to_resolve) AS days FROM complaints JOIN customers USING (customer_id)
    WHERE complaint_type IN ('Network Coverage', 'Slow Data Speed', 'Poor Call Quality') GROUP BY province),
sessions AS (
    SELECT province, 100 * avg(CASE WHEN network_type = '3G' THEN 1 WHEN network_type IS NOT NULL THEN 0 END) AS slow
    FROM (SELECT DISTINCT * FROM usage_sessions) u JOIN customers USING (customer_id) GROUP BY province)
SELECT c.province, count(*) AS customers, 100 * avg(churned) AS churn_rate_pct, 100 * avg(rate) AS expected_churn_pct,
       coalesce(any_value(complaints), 0) AS network_complaints, any_value(days) AS avg_days_to_resolve, any_value(slow) AS sessions_3g_pct
FROM customers c JOIN plan_churn USING (plan_name) LEFT JOIN network n ON n.province IS NOT DISTINCT FROM c.province
     LEFT JOIN sessions s ON s.province IS NOT DISTINCT FROM c.province
GROUP BY c.province ORDER BY c.province NULLS LAST
"""
