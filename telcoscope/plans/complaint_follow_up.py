"""What lies behind a complaint, and what follows it.

Both reports look along a customer's calendar.  Facts are first reduced to one row per customer
and day, so a customer with a large share of all facts has as many rows as any other: one a day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.functions.rounding import half_up
from telcoscope.functions.sqltext import half_up_sql
from telcoscope.plans.billing_reports import bills

BILLING_COMPLAINTS = ["Billing Error", "Wrong Charge"]


def billing_complaint_evidence(complaints: DataFrame, billing: DataFrame, customers: DataFrame) -> DataFrame:
    """For each complaint about a bill: the customer's latest bill by then, and the mean of those before it.

    ``fee_difference`` is the bill's base fee against the customer's present fee.  A complaint without
    an earlier bill has no evidence; later bills change nothing.
    """
    about = complaints.where(F.col("complaint_type").isin(BILLING_COMPLAINTS)).select("complaint_id", "customer_id", "date_raised")
    wanted = about.select("customer_id").distinct()
    # Of one day's bills the one with the largest id is the latest.
    latest = F.max(F.struct("bill_id", "bill_date", "total_amount", "overuse_charges", "base_fee"))
    by_day = (bills(billing, "customer_id", "bill_date", "total_amount", "overuse_charges", "base_fee").join(wanted, "customer_id", "left_semi")
              .groupBy("customer_id", F.col("bill_date").alias("day")).agg(latest.alias("bill"), F.count(F.lit(1)).alias("n"), F.sum("total_amount").alias("amount")))
    asked = about.select("customer_id", F.col("date_raised").alias("day")).distinct()
    so_far = Window.partitionBy("customer_id").orderBy("day").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    known = (by_day.withColumn("asked", F.lit(False)).unionByName(asked.withColumn("asked", F.lit(True)), allowMissingColumns=True)
             .select("customer_id", F.col("day").alias("date_raised"), "asked",
                     F.sum("n").over(so_far).alias("n"), F.sum("amount").over(so_far).alias("amount"),
                     F.max(F.when(F.col("bill").isNotNull(), F.struct("day", "bill"))).over(so_far)["bill"].alias("bill"))
             .where("asked"))
    fees = customers.select("customer_id", "monthly_fee")
    earlier = F.coalesce(F.col("n") - 1, F.lit(0))
    return (about.join(known, ["customer_id", "date_raised"]).join(fees, "customer_id", "left")
            .select("complaint_id", "customer_id", "date_raised", "bill.bill_id", "bill.bill_date", "bill.total_amount", "bill.overuse_charges",
                    (F.col("bill.base_fee") - F.col("monthly_fee")).alias("fee_difference"), earlier.alias("earlier_bills"),
                    half_up(F.col("amount") - F.col("bill.total_amount"), earlier, 2).alias("usual_amount")))


BILLING_COMPLAINT_EVIDENCE_SQL = f"""
WITH b AS (
    SELECT *, row_number() OVER before - 1 AS earlier_bills, sum(total_amount) OVER before - total_amount AS earlier_amount
    FROM (SELECT DISTINCT * FROM billing) d WINDOW before AS (PARTITION BY customer_id ORDER BY bill_date, bill_id))
SELECT complaint_id, m.customer_id, date_raised, bill_id, bill_date, total_amount, overuse_charges, base_fee - monthly_fee AS fee_difference,
       coalesce(earlier_bills, 0) AS earlier_bills, {half_up_sql('earlier_amount', 'earlier_bills', 2)} AS usual_amount
FROM complaints m LEFT JOIN b ON b.customer_id = m.customer_id AND bill_date <= date_raised LEFT JOIN customers c ON c.customer_id = m.customer_id
WHERE complaint_type IN ('Billing Error', 'Wrong Charge')
QUALIFY row_number() OVER (PARTITION BY complaint_id ORDER BY bill_date DESC NULLS LAST, bill_id DESC) = 1
"""


def complaint_aftermath(complaints: DataFrame, customers: DataFrame, churn_dates: DataFrame, billing: DataFrame, follow_days: int = 90) -> DataFrame:
    """Per complaint type and outcome: after how many complaints the customer complained again, left a bill unpaid or churned.

    Looks at the ``follow_days`` days after each complaint, and only at complaints old enough for that.
    Complaints of unknown customers, of customers already gone and of those gone on an unknown day are left out.
    """
    dates = churn_dates.select("customer_id", "churn_date")
    people = (customers.select("customer_id", "churned").join(dates, "customer_id", "left").where("churned <> 1 OR churn_date IS NOT NULL")
              .select("customer_id", F.when(F.col("churned") == 1, F.col("churn_date")).alias("churn_date")))
    last = complaints.agg(F.max("date_raised")).scalar()
    covered = (complaints.groupBy("customer_id", "date_raised", "complaint_type", "resolution").agg(F.count(F.lit(1)).alias("n"))
               .where(F.col("date_raised") <= F.date_sub(last, follow_days)).join(people, "customer_id")
               .where(F.col("churn_date").isNull() | (F.col("date_raised") < F.col("churn_date"))))
    unpaid = billing.where("paid = 0 AND customer_id IS NOT NULL").select("customer_id", F.col("bill_date").alias("day"), F.lit(0).alias("complained"), F.lit(1).alias("unpaid"))
    days = (complaints.select("customer_id", F.col("date_raised").alias("day"), F.lit(1).alias("complained"), F.lit(0).alias("unpaid")).union(unpaid)
            .groupBy("customer_id", "day").agg(F.max("complained").alias("complained"), F.max("unpaid").alias("unpaid")))
    after = Window.partitionBy("customer_id").orderBy(F.unix_date("day")).rangeBetween(1, follow_days)
    follow = days.select("customer_id", F.col("day").alias("date_raised"), F.max("complained").over(after).alias("again"), F.max("unpaid").over(after).alias("unpaid"))
    churned = F.datediff("churn_date", "date_raised") <= follow_days
    times = lambda happened, name: F.sum(F.when(happened, F.col("n")).otherwise(0)).alias(name)
    return (covered.join(follow, ["customer_id", "date_raised"]).groupBy("complaint_type", "resolution")
            .agg(F.sum("n").alias("complaints"), times(F.col("again") == 1, "complained_again"), times(F.col("unpaid") == 1, "left_bill_unpaid"), times(churned, "churned"))
            .orderBy("complaint_type", "resolution"))


COMPLAINT_AFTERMATH_SQL = """
WITH covered AS (
    SELECT m.*, CASE WHEN churned = 1 THEN churn_date END AS gone
    FROM complaints m JOIN customers USING (customer_id) LEFT JOIN churn_dates USING (customer_id)
    WHERE date_raised <= (SELECT max(date_raised) FROM complaints) - 90 AND (churned <> 1 OR churn_date > date_raised))
SELECT complaint_type, resolution, count(*) AS complaints,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM complaints n WHERE n.customer_id = c.customer_id AND n.date_raised - c.date_raised BETWEEN 1 AND 90)) AS complained_again,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM billing b WHERE b.customer_id = c.customer_id AND paid = 0 AND bill_date - c.date_raised BETWEEN 1 AND 90)) AS left_bill_unpaid,
       count(*) FILTER (WHERE gone - date_raised BETWEEN 1 AND 90) AS churned
FROM covered c GROUP BY ALL ORDER BY complaint_type, resolution
"""
