"""A training set for churn: what was known of each customer at every month's end, and who left soon after."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from telcoscope.plans.billing_reports import bills
from telcoscope.plans.usage_reports import sessions

_COUNTS = {"sessions": "bigint", "data_gb": "decimal(38,2)", "complaints": "bigint", "open_bills": "bigint"}


def _changes(facts: DataFrame, day, **counts) -> DataFrame:
    """What facts add to each count on the month's end ``day``; the other counts stay."""
    return facts.select("customer_id", F.last_day(day).alias("snapshot_date"), *[counts.get(c, F.lit(0)).cast(kind).alias(c) for c, kind in _COUNTS.items()])


def churn_feature_snapshots(customers: DataFrame, churn_dates: DataFrame, usage: DataFrame, billing: DataFrame, complaints: DataFrame,
                            horizon_days: int = 90) -> DataFrame:
    """One row per customer and month's end with usage in the month, while the customer was subscribed.

    Sessions and data are those of the month that had arrived by its end.  Complaints count up to that day,
    bills are open if unpaid by then.  ``churns_soon`` tells whether the customer left within
    ``horizon_days``; it is NULL where the churn dates don't reach that far.  Nothing that happened later
    changes any other column.  All facts become changes per customer and month first, so a running
    sum over a customer's months is all that is left to do.
    """
    months = usage.agg(F.collect_set(F.last_day("date"))).scalar()
    dates = churn_dates.select("customer_id", "churn_date")
    people = (customers.select("customer_id", "join_date", "churned").join(dates, "customer_id", "left").where("churned <> 1 OR churn_date IS NOT NULL")
              .select("customer_id", "join_date", F.when(F.col("churned") == 1, F.col("churn_date")).alias("churn_date")))
    grid = (people.withColumn("snapshot_date", F.explode(months))
            .where((F.col("join_date") <= F.col("snapshot_date")) & (F.col("churn_date").isNull() | (F.col("churn_date") > F.col("snapshot_date")))))

    in_time = F.unix_seconds("recorded_at") < (F.unix_date(F.last_day("date")) + 1).cast("bigint") * 86400
    one = F.lit(1)
    used = _changes(sessions(usage.where(in_time), "customer_id", "date", "data_used_gb"), F.col("date"), sessions=one, data_gb=F.coalesce("data_used_gb", F.lit(0)))
    owed = bills(billing, "customer_id", "bill_date", "paid", "days_to_pay").withColumn(
        "closes", F.when(F.col("paid") != 0, F.coalesce(F.date_add("bill_date", F.ceil("days_to_pay").cast("int")), F.col("bill_date"))))
    settled = owed.where("closes IS NOT NULL")
    changes = (used.union(_changes(complaints, F.col("date_raised"), complaints=one)).union(_changes(owed, F.col("bill_date"), open_bills=one))
               .union(_changes(settled, F.col("closes"), open_bills=-one)).where("customer_id IS NOT NULL")
               .groupBy("customer_id", "snapshot_date").agg(*[F.sum(c).alias(c) for c in _COUNTS]))

    so_far = Window.partitionBy("customer_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    known = (grid.join(changes, ["customer_id", "snapshot_date"], "full")
             .withColumns({c: F.sum(c).over(so_far) for c in ("complaints", "open_bills")}).where("join_date IS NOT NULL"))
    reach = F.date_add("snapshot_date", horizon_days)
    soon = F.when(reach <= churn_dates.agg(F.max("churn_date")).scalar(), F.coalesce(F.col("churn_date") <= reach, F.lit(False)).cast("int"))
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    return known.select("customer_id", "snapshot_date", F.datediff("snapshot_date", "join_date").alias("days_since_join"), count("sessions").alias("sessions"),
                        count("data_gb").cast("double").alias("data_gb"), count("complaints").alias("complaints"), count("open_bills").alias("open_bills"),
                        soon.alias("churns_soon"))


def write_churn_snapshots(spark: SparkSession, snapshots: DataFrame, out_dir: str) -> DataFrame:
    """Write the training set to ``out_dir``, replacing an earlier one, and return it."""
    snapshots.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(snapshots.schema).parquet(out_dir)


CHURN_FEATURE_SNAPSHOTS_SQL = """
WITH months AS (SELECT DISTINCT last_day(date) AS day FROM usage_sessions),
grid AS (
    SELECT customer_id, day, join_date, CASE WHEN churned = 1 THEN churn_date END AS gone
    FROM customers LEFT JOIN churn_dates USING (customer_id), months
    WHERE join_date <= day AND (churned <> 1 OR churn_date > day)),
used AS (
    SELECT customer_id, last_day(date) AS day, count(*) AS sessions, sum(data_used_gb) AS data FROM (SELECT DISTINCT * FROM usage_sessions) u
    WHERE recorded_at < last_day(date) + 1 GROUP BY ALL),
complained AS (SELECT g.customer_id, day, count(*) AS n FROM grid g JOIN complaints c ON c.customer_id = g.customer_id AND date_raised <= day GROUP BY ALL),
owed AS (
    SELECT g.customer_id, day, count(*) AS n FROM grid g JOIN (SELECT DISTINCT * FROM billing) b
    ON b.customer_id = g.customer_id AND bill_date <= day AND (paid = 0 OR days_to_pay > day - bill_date) GROUP BY ALL)
SELECT customer_id, day AS snapshot_date, day - join_date AS days_since_join, coalesce(sessions, 0) AS sessions, CAST(coalesce(data, 0) AS DOUBLE) AS data_gb,
       coalesce(complained.n, 0) AS complaints, coalesce(owed.n, 0) AS open_bills,
       CASE WHEN day + 90 <= (SELECT max(churn_date) FROM churn_dates) THEN CAST(coalesce(gone <= day + 90, FALSE) AS INT) END AS churns_soon
FROM grid LEFT JOIN used USING (customer_id, day) LEFT JOIN complained USING (customer_id, day) LEFT JOIN owed USING (customer_id, day)
"""
