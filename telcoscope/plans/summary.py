"""Executive KPIs in one row, computed in a single pass over the three tables.

The customer, complaint and (de-duplicated) billing rows are stacked with
``unionByName`` and reduced by one global aggregation with conditional aggregates, so
no join is needed to put the five figures side by side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.functions.rounding import money, pct_half_up
from telcoscope.plans.billing_reports import bills

SUMMARY_COLUMNS = ["total_customers", "active_monthly_revenue", "churn_rate_pct", "open_complaints",
                   "outstanding_billing"]


def executive_summary(customers: DataFrame, complaints: DataFrame, billing: DataFrame,
                      formatted: bool = False) -> DataFrame:
    """Total customers, active monthly revenue, churn rate, open complaints and outstanding billing.

    With ``formatted=True`` each value becomes a display string: thousands separators
    on counts, ``R`` before money (no decimals for revenue, two for outstanding) and
    ``%`` after the rate.  NULL stays NULL.
    """
    src = F.col("src")
    stacked = (customers.select(F.lit("customers").alias("src"), "churned", "monthly_fee")
               .unionByName(complaints.select(F.lit("complaints").alias("src"), "resolution"),
                            allowMissingColumns=True)
               .unionByName(bills(billing.where(F.col("paid") == 0), "total_amount", "paid")
                            .select(F.lit("billing").alias("src"), "total_amount", "paid"),
                            allowMissingColumns=True))
    is_customer = src == "customers"
    out = stacked.agg(
        F.count_if(is_customer).alias("total_customers"),
        F.sum(F.when(is_customer & (F.col("churned") == 0), F.col("monthly_fee")))
        .cast("bigint").alias("active_monthly_revenue"),
        pct_half_up(F.sum(F.when(is_customer, F.col("churned"))), F.count_if(is_customer), 1)
        .alias("churn_rate_pct"),
        F.count_if((src == "complaints") & (F.col("resolution") == "Pending")).alias("open_complaints"),
        money(F.sum(F.when((src == "billing") & (F.col("paid") == 0), F.col("total_amount"))))
        .alias("outstanding_billing"))
    if not formatted:
        return out
    return out.select(
        F.format_number("total_customers", 0).alias("total_customers"),
        F.concat(F.lit("R"), F.format_number("active_monthly_revenue", 0)).alias("active_monthly_revenue"),
        F.concat(F.col("churn_rate_pct").cast("string"), F.lit("%")).alias("churn_rate_pct"),
        F.format_number("open_complaints", 0).alias("open_complaints"),
        F.concat(F.lit("R"), F.format_number("outstanding_billing", 2)).alias("outstanding_billing"))


EXECUTIVE_SUMMARY_SQL = """
SELECT (SELECT COUNT(*) FROM customers) AS total_customers,
       (SELECT CAST(SUM(CASE WHEN churned = 0 THEN monthly_fee END) AS BIGINT) FROM customers)
           AS active_monthly_revenue,
       (SELECT CAST(sign(100 * SUM(churned)) * ((2 * 10 * abs(100 * SUM(churned)) + COUNT(*))
                    // NULLIF(2 * COUNT(*), 0)) AS DOUBLE) / 10 FROM customers) AS churn_rate_pct,
       (SELECT COUNT(*) FILTER (WHERE resolution = 'Pending') FROM complaints) AS open_complaints,
       (SELECT CAST(ROUND(SUM(CASE WHEN paid = 0 THEN total_amount END), 2) AS DOUBLE)
          FROM (SELECT DISTINCT * FROM billing) b) AS outstanding_billing
"""
