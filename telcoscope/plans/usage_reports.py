"""Network usage reports over ``usage_sessions``.

Usage records can be delivered twice (same ``usage_id``, identical row); every report
counts each id once.  One pool account can own a large share of all sessions, so
per-customer figures are pre-aggregated (map-side partial aggregation collapses the
hot key) before any join with ``customers``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from telcoscope.functions.rounding import half_up, mean_half_up, money, pct_half_up
from telcoscope.functions.sqltext import half_up_sql, mean_sql, money_sql, pct_sql
from telcoscope.operators.dedup import one_per_key
from telcoscope.plans.billing_reports import month_of

def _roaming() -> Column:
    return F.col("roaming") == 1



def sessions(usage: DataFrame, *columns: str) -> DataFrame:
    """One row per ``usage_id``, narrowed to ``columns``."""
    return one_per_key(usage, "usage_id", *columns)


_DISTINCT_USAGE = "(SELECT DISTINCT * FROM usage_sessions)"


def network_usage_profile(usage: DataFrame) -> DataFrame:
    """Per network type: sessions, mean data, mean call minutes, total data and roaming sessions."""
    return (sessions(usage, "network_type", "data_used_gb", "calls_minutes", "roaming")
            .groupBy("network_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 mean_half_up("data_used_gb", 2).alias("avg_data_gb"),
                 mean_half_up("calls_minutes", 1).alias("avg_call_mins"),
                 money(F.sum("data_used_gb")).alias("total_data_gb"),
                 F.sum("roaming").cast("bigint").alias("roaming_sessions"))
            .orderBy(F.desc_nulls_last("avg_data_gb"), F.asc_nulls_last("network_type")))


NETWORK_USAGE_PROFILE_SQL = f"""
SELECT network_type, COUNT(*) AS sessions, {mean_sql('data_used_gb', 2)} AS avg_data_gb,
       {mean_sql('calls_minutes', 1)} AS avg_call_mins, {money_sql('SUM(data_used_gb)')} AS total_data_gb,
       CAST(SUM(roaming) AS BIGINT) AS roaming_sessions
FROM {_DISTINCT_USAGE} u GROUP BY network_type
ORDER BY avg_data_gb DESC NULLS LAST, network_type ASC NULLS LAST
"""


def network_usage(usage: DataFrame) -> DataFrame:
    """Exported per-network report: mean data per session and session count."""
    return (sessions(usage, "network_type", "data_used_gb")
            .groupBy("network_type")
            .agg(mean_half_up("data_used_gb", 2).alias("avg_data_gb"),
                 F.count(F.lit(1)).alias("sessions"))
            .orderBy(F.desc_nulls_last("avg_data_gb"), F.asc_nulls_last("network_type")))


NETWORK_USAGE_SQL = f"""
SELECT network_type, {mean_sql('data_used_gb', 2)} AS avg_data_gb, COUNT(*) AS sessions
FROM {_DISTINCT_USAGE} u GROUP BY network_type
ORDER BY avg_data_gb DESC NULLS LAST, network_type ASC NULLS LAST
"""


def monthly_network_usage(usage: DataFrame) -> DataFrame:
    """Per month and network type: sessions, data, exact distinct active customers, roaming."""
    return (sessions(usage, "date", "network_type", "customer_id", "data_used_gb", "roaming")
            .groupBy(month_of("date").alias("month"), "network_type")
            .agg(F.count(F.lit(1)).alias("sessions"),
                 money(F.sum("data_used_gb")).alias("total_data_gb"),
                 F.count_distinct("customer_id").alias("active_customers"),
                 F.sum("roaming").cast("bigint").alias("roaming_sessions"))
            .orderBy("month", F.asc_nulls_last("network_type")))


MONTHLY_NETWORK_USAGE_SQL = f"""
SELECT strftime(date, '%Y-%m') AS month, network_type, COUNT(*) AS sessions,
       {money_sql('SUM(data_used_gb)')} AS total_data_gb,
       COUNT(DISTINCT customer_id) AS active_customers, CAST(SUM(roaming) AS BIGINT) AS roaming_sessions
FROM {_DISTINCT_USAGE} u GROUP BY 1, 2 ORDER BY month, network_type ASC NULLS LAST
"""


def utc_date(col: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(col)) / F.lit(86400)).cast("int"))


def late_usage_records(usage: DataFrame, max_delay_days: int = 1) -> DataFrame:
    """Per session month: records that arrived more than ``max_delay_days`` after their day."""
    delay = F.datediff(utc_date("recorded_at"), F.col("date"))
    return (sessions(usage, "date", "recorded_at")
            .select(month_of("date").alias("month"), delay.alias("delay_days"))
            .groupBy("month")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.count_if(F.col("delay_days") > max_delay_days).alias("late_records"),
                 pct_half_up(F.count_if(F.col("delay_days") > max_delay_days), F.count(F.lit(1)), 2)
                 .alias("late_pct"),
                 F.max("delay_days").cast("int").alias("max_delay_days_seen"))
            .orderBy("month"))


LATE_USAGE_RECORDS_SQL = f"""
SELECT month, COUNT(*) AS records, SUM(CASE WHEN delay_days > 1 THEN 1 ELSE 0 END) AS late_records,
       {pct_sql('SUM(CASE WHEN delay_days > 1 THEN 1 ELSE 0 END)', 'COUNT(*)', 2)} AS late_pct,
       CAST(MAX(delay_days) AS INTEGER) AS max_delay_days_seen
FROM (SELECT strftime(date, '%Y-%m') AS month,
             date_diff('day', date, CAST(timezone('UTC', recorded_at) AS DATE)) AS delay_days
      FROM {_DISTINCT_USAGE} u) x
GROUP BY month ORDER BY month
"""


def _customer_data(usage: DataFrame) -> DataFrame:
    return (sessions(usage, "customer_id", "data_used_gb")
            .groupBy("customer_id")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("data_used_gb").alias("data")))


def top_data_consumers(usage: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customer ids with the most data and their share of all data.

    NULL-customer records count toward the total only.  The total is a scalar
    subquery over the same per-customer aggregate, so no join is needed.
    """
    per_customer = _customer_data(usage)
    total = per_customer.agg(F.sum("data")).scalar()
    return (per_customer.where(F.col("customer_id").isNotNull())
            .orderBy(F.desc(F.coalesce(F.col("data"), F.lit(0))), F.asc("customer_id"))
            .limit(k)
            .select("customer_id", "sessions",
                    money(F.coalesce(F.col("data"), F.lit(0))).alias("total_data_gb"),
                    pct_half_up(F.coalesce(F.col("data"), F.lit(0)), total, 2).alias("share_pct")))


TOP_DATA_CONSUMERS_SQL = f"""
WITH pc AS (SELECT customer_id, COUNT(*) AS sessions, SUM(data_used_gb) AS data
            FROM {_DISTINCT_USAGE} u GROUP BY customer_id)
SELECT customer_id, sessions, {money_sql('COALESCE(data, 0)')} AS total_data_gb,
       {pct_sql('COALESCE(data, 0)', '(SELECT SUM(data) FROM pc)', 2)} AS share_pct
FROM pc WHERE customer_id IS NOT NULL
ORDER BY COALESCE(data, 0) DESC, customer_id ASC LIMIT 20
"""


def roaming_usage_by_province(usage: DataFrame, customers: DataFrame) -> DataFrame:
    """Per customer province: sessions, roaming sessions, roaming share and roaming data."""
    per_customer = (sessions(usage, "customer_id", "roaming", "data_used_gb")
                    .where(F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("sessions"),
                         F.count_if(_roaming()).alias("roaming_sessions"),
                         F.sum(F.when(_roaming(), F.col("data_used_gb"))).alias("roaming_data")))
    return (per_customer.join(customers.select("customer_id", "province"), "customer_id")
            .groupBy("province")
            .agg(F.sum("sessions").cast("bigint").alias("sessions"),
                 F.sum("roaming_sessions").cast("bigint").alias("roaming_sessions"),
                 pct_half_up(F.sum("roaming_sessions"), F.sum("sessions"), 1).alias("roaming_pct"),
                 money(F.coalesce(F.sum("roaming_data"), F.lit(0))).alias("roaming_data_gb"))
            .orderBy(F.desc_nulls_last("roaming_pct"), F.asc_nulls_last("province")))


ROAMING_USAGE_BY_PROVINCE_SQL = f"""
SELECT c.province, COUNT(*) AS sessions,
       CAST(SUM(CASE WHEN u.roaming = 1 THEN 1 ELSE 0 END) AS BIGINT) AS roaming_sessions,
       {pct_sql('SUM(CASE WHEN u.roaming = 1 THEN 1 ELSE 0 END)', 'COUNT(*)')} AS roaming_pct,
       {money_sql('COALESCE(SUM(CASE WHEN u.roaming = 1 THEN u.data_used_gb END), 0)')} AS roaming_data_gb
FROM {_DISTINCT_USAGE} u JOIN customers c ON u.customer_id = c.customer_id
GROUP BY c.province ORDER BY roaming_pct DESC NULLS LAST, province ASC NULLS LAST
"""


def plan_allowance_overage(usage: DataFrame, customers: DataFrame, plans: DataFrame) -> DataFrame:
    """Customer months whose data use exceeds the monthly allowance of the customer's plan.

    Usage is summed per (customer, month) first.  The plan catalogue is a fixed
    reference table of a few rows, so it is broadcast.
    """
    monthly = (sessions(usage, "customer_id", "date", "data_used_gb")
               .where(F.col("customer_id").isNotNull())
               .groupBy("customer_id", month_of("date").alias("month"))
               .agg(F.sum("data_used_gb").alias("data")))
    allowance = F.broadcast(plans.select("plan_name", F.col("data_gb").alias("allowance_gb")))
    return (monthly.join(customers.select("customer_id", "plan_name"), "customer_id")
            .join(allowance, "plan_name")
            .where(F.col("data") > F.col("allowance_gb"))
            .select("customer_id", "month", "plan_name",
                    money(F.col("data")).alias("data_used_gb"),
                    F.col("allowance_gb").cast("int").alias("allowance_gb"),
                    money(F.col("data") - F.col("allowance_gb")).alias("overage_gb"))
            .orderBy(F.desc("overage_gb"), "customer_id", "month"))


PLAN_ALLOWANCE_OVERAGE_SQL = f"""
WITH m AS (SELECT customer_id, strftime(date, '%Y-%m') AS month, SUM(data_used_gb) AS data
           FROM {_DISTINCT_USAGE} u WHERE customer_id IS NOT NULL GROUP BY 1, 2)
SELECT m.customer_id, m.month, c.plan_name, {money_sql('m.data')} AS data_used_gb,
       CAST(p.data_gb AS INTEGER) AS allowance_gb, {money_sql('m.data - p.data_gb')} AS overage_gb
FROM m JOIN customers c ON m.customer_id = c.customer_id JOIN plans p ON c.plan_name = p.plan_name
WHERE m.data > p.data_gb
ORDER BY overage_gb DESC, customer_id, month
"""
