"""Revenue assurance: bills that break the fee rules, and usage that was never billed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.functions.rounding import money
from telcoscope.plans.billing_reports import bills, month_of

_MONEY = "decimal(14,2)"


def revenue_findings(customers: DataFrame, churn_dates: DataFrame, usage: DataFrame, billing: DataFrame) -> DataFrame:
    """``(check_name, customer_id, month, bill_id, difference)`` for everything charged wrongly or not at all.

    ``difference`` is what was charged minus what was due:

    - ``wrong_total``: the total isn't the base fee plus the charges for overuse;
    - ``wrong_fee``: the base fee isn't the customer's;
    - ``after_churn``: the bill is dated after the customer left, so nothing was due;
    - ``unbilled_month``: the customer used the network in a month without any bill.

    Bills without a known customer take part in the first check only.
    """
    dates = churn_dates.select("customer_id", "churn_date")
    people = customers.select("customer_id", "churned", "monthly_fee").join(dates, "customer_id", "left").select(
        "customer_id", "monthly_fee", F.when(F.col("churned") == 1, F.col("churn_date")).alias("churn_date"))
    charged = bills(billing, "customer_id", "bill_date", "base_fee", "overuse_charges", "total_amount")
    due = F.col("base_fee") + F.col("overuse_charges")
    finding = lambda name, found, difference: F.when(found, F.struct(F.lit(name).alias("check_name"), difference.cast(_MONEY).alias("difference")))
    checks = F.array(finding("wrong_total", F.col("total_amount") != due, F.col("total_amount") - due),
                     finding("wrong_fee", F.col("base_fee") != F.col("monthly_fee"), F.col("base_fee") - F.col("monthly_fee")),
                     finding("after_churn", F.col("bill_date") > F.col("churn_date"), F.col("total_amount")))
    of_bills = (charged.join(people, "customer_id", "left").withColumn("found", F.explode(F.array_compact(checks)))
                .select("found.check_name", "customer_id", month_of("bill_date").alias("month"), "bill_id", "found.difference"))
    # The first and only the first day of use in a month tells whether any of it was before the customer left.
    used = usage.where("customer_id IS NOT NULL").groupBy("customer_id", month_of("date").alias("month")).agg(F.min("date").alias("first_day"))
    billed = billing.select("customer_id", month_of("bill_date").alias("month")).distinct()
    unbilled = (used.join(billed, ["customer_id", "month"], "left_anti").join(people, "customer_id")
                .where(F.col("churn_date").isNull() | (F.col("first_day") <= F.col("churn_date")))
                .select(F.lit("unbilled_month").alias("check_name"), "customer_id", "month", F.lit(None).cast("string").alias("bill_id"),
                        (-F.col("monthly_fee")).cast(_MONEY).alias("difference")))
    return of_bills.union(unbilled)


def revenue_assurance_run(spark: SparkSession, customers: DataFrame, churn_dates: DataFrame, usage: DataFrame, billing: DataFrame, out_dir: str) -> DataFrame:
    """Write all findings to ``out_dir``, replacing earlier ones, and sum them up by check and month."""
    found = revenue_findings(customers, churn_dates, usage, billing)
    found.write.mode("overwrite").parquet(out_dir)
    return (spark.read.schema(found.schema).parquet(out_dir).groupBy("check_name", "month")
            .agg(F.count(F.lit(1)).alias("findings"), money(F.sum("difference")).alias("difference")).orderBy("check_name", "month"))


REVENUE_ASSURANCE_RUN_SQL = """
WITH people AS (
    SELECT customer_id, monthly_fee, CASE WHEN churned = 1 THEN churn_date END AS gone FROM customers LEFT JOIN churn_dates USING (customer_id)),
bills AS (SELECT DISTINCT * FROM billing),
findings AS (
    SELECT 'wrong_total' AS check_name, bill_date AS day, total_amount - base_fee - overuse_charges AS difference FROM bills
    WHERE total_amount <> base_fee + overuse_charges
    UNION ALL SELECT 'wrong_fee', bill_date, base_fee - monthly_fee FROM bills JOIN people USING (customer_id) WHERE base_fee <> monthly_fee
    UNION ALL SELECT 'after_churn', bill_date, total_amount FROM bills JOIN people USING (customer_id) WHERE bill_date > gone
    UNION ALL SELECT 'unbilled_month', month, -monthly_fee FROM (
        SELECT DISTINCT customer_id, date_trunc('month', date) AS month, monthly_fee FROM usage_sessions JOIN people USING (customer_id)
        WHERE gone IS NULL OR date <= gone) used
    WHERE NOT EXISTS (SELECT 1 FROM bills b WHERE b.customer_id = used.customer_id AND date_trunc('month', bill_date) = used.month))
SELECT check_name, strftime(day, '%Y-%m') AS month, count(*) AS findings, CAST(sum(difference) AS DOUBLE) AS difference
FROM findings GROUP BY ALL ORDER BY check_name, month
"""
