"""Per-plan and per-province churn and revenue reports over ``customers``.

Groups are the values as stored: case and white space count, and NULL is a group of
its own.  Sorting ties are broken on the group key ascending with NULL last, so every
order is total.  Each report is one partial-then-final aggregation: map-side partial
aggregates collapse any hot group before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.functions.rounding import half_up, mean_half_up, pct_half_up
from telcoscope.functions.sqltext import half_up_sql, mean_sql, pct_sql

def _churned() -> Column:
    return F.col("churned") == 1

def _active() -> Column:
    return F.col("churned") == 0



def _lost() -> Column:
    return F.sum(F.when(_churned(), F.col("monthly_fee")).otherwise(0)).cast("bigint")


def _retained() -> Column:
    return F.sum(F.when(_active(), F.col("monthly_fee")).otherwise(0)).cast("bigint")


def _churn_rate() -> Column:
    return pct_half_up(F.sum("churned"), F.count(F.lit(1)), 1)


def _plan_groups(customers: DataFrame) -> DataFrame:
    return customers.groupBy("plan_name").agg(
        F.count(F.lit(1)).alias("total_customers"),
        F.sum("churned").cast("bigint").alias("churned_customers"),
        mean_half_up("monthly_fee", 2).alias("avg_monthly_fee"),
        F.sum("monthly_fee").cast("bigint").alias("total_monthly_revenue"),
        mean_half_up("tenure_months", 1).alias("avg_tenure_months"),
        _churn_rate().alias("churn_rate_pct"),
    )


def customer_base_overview(customers: DataFrame) -> DataFrame:
    """Per plan: size, churned count, mean fee, total fee (churned included), mean tenure, churn rate."""
    return _plan_groups(customers).orderBy(F.desc("total_monthly_revenue"), F.asc_nulls_last("plan_name"))


CUSTOMER_BASE_OVERVIEW_SQL = f"""
SELECT plan_name,
       COUNT(*) AS total_customers,
       CAST(SUM(churned) AS BIGINT) AS churned_customers,
       {mean_sql('monthly_fee', 2)} AS avg_monthly_fee,
       CAST(SUM(monthly_fee) AS BIGINT) AS total_monthly_revenue,
       {mean_sql('tenure_months', 1)} AS avg_tenure_months,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct
FROM customers GROUP BY plan_name
ORDER BY total_monthly_revenue DESC, plan_name ASC NULLS LAST
"""


def plan_overview(customers: DataFrame) -> DataFrame:
    """Exported per-plan report: customers, churned customers, churn rate and total monthly fee."""
    return (customers.groupBy("plan_name").agg(
                F.count(F.lit(1)).alias("total_customers"),
                F.sum("churned").cast("bigint").alias("churned_customers"),
                _churn_rate().alias("churn_rate_pct"),
                F.sum("monthly_fee").cast("bigint").alias("total_monthly_revenue"))
            .orderBy(F.desc("total_monthly_revenue"), F.asc_nulls_last("plan_name")))


PLAN_OVERVIEW_SQL = f"""
SELECT plan_name, COUNT(*) AS total_customers, CAST(SUM(churned) AS BIGINT) AS churned_customers,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct,
       CAST(SUM(monthly_fee) AS BIGINT) AS total_monthly_revenue
FROM customers GROUP BY plan_name
ORDER BY total_monthly_revenue DESC, plan_name ASC NULLS LAST
"""


def province_churn(customers: DataFrame) -> DataFrame:
    """Per province: customers, churned customers, churn rate and mean monthly fee."""
    return (customers.groupBy("province").agg(
                F.count(F.lit(1)).alias("total_customers"),
                F.sum("churned").cast("bigint").alias("churned"),
                _churn_rate().alias("churn_rate_pct"),
                mean_half_up("monthly_fee", 2).alias("avg_monthly_fee"))
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("province")))


PROVINCE_CHURN_SQL = f"""
SELECT province, COUNT(*) AS total_customers, CAST(SUM(churned) AS BIGINT) AS churned,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct,
       {mean_sql('monthly_fee', 2)} AS avg_monthly_fee
FROM customers GROUP BY province
ORDER BY churn_rate_pct DESC NULLS LAST, province ASC NULLS LAST
"""


def churn_by_province(customers: DataFrame) -> DataFrame:
    """Exported per-province report: customers and churn rate."""
    return (customers.groupBy("province").agg(
                F.count(F.lit(1)).alias("total_customers"),
                _churn_rate().alias("churn_rate_pct"))
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("province")))


CHURN_BY_PROVINCE_SQL = f"""
SELECT province, COUNT(*) AS total_customers, {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct
FROM customers GROUP BY province
ORDER BY churn_rate_pct DESC NULLS LAST, province ASC NULLS LAST
"""


def churn_revenue_split(customers: DataFrame) -> DataFrame:
    """Per plan: fees lost to churn, fees retained, and the lost share of the plan's fees."""
    return (customers.groupBy("plan_name").agg(
                _lost().alias("revenue_lost"),
                _retained().alias("revenue_retained"),
                pct_half_up(_lost(), F.sum("monthly_fee"), 1).alias("pct_revenue_at_risk"))
            .orderBy(F.desc("revenue_lost"), F.asc_nulls_last("plan_name")))


_LOST_SQL = "SUM(CASE WHEN churned = 1 THEN monthly_fee ELSE 0 END)"
_RETAINED_SQL = "SUM(CASE WHEN churned = 0 THEN monthly_fee ELSE 0 END)"

CHURN_REVENUE_SPLIT_SQL = f"""
SELECT plan_name, CAST({_LOST_SQL} AS BIGINT) AS revenue_lost,
       CAST({_RETAINED_SQL} AS BIGINT) AS revenue_retained,
       {pct_sql(_LOST_SQL, 'SUM(monthly_fee)')} AS pct_revenue_at_risk
FROM customers GROUP BY plan_name
ORDER BY revenue_lost DESC, plan_name ASC NULLS LAST
"""


def revenue_at_risk(customers: DataFrame) -> DataFrame:
    """Exported per-plan report: fees lost to churn and their share of the plan's fees."""
    return (customers.groupBy("plan_name").agg(
                _lost().alias("revenue_lost"),
                pct_half_up(_lost(), F.sum("monthly_fee"), 1).alias("pct_at_risk"))
            .orderBy(F.desc("revenue_lost"), F.asc_nulls_last("plan_name")))


REVENUE_AT_RISK_SQL = f"""
SELECT plan_name, CAST({_LOST_SQL} AS BIGINT) AS revenue_lost,
       {pct_sql(_LOST_SQL, 'SUM(monthly_fee)')} AS pct_at_risk
FROM customers GROUP BY plan_name
ORDER BY revenue_lost DESC, plan_name ASC NULLS LAST
"""


def revenue_at_risk_by_province(customers: DataFrame) -> DataFrame:
    """Per province: fees lost to churn, fees retained and the lost share."""
    return (customers.groupBy("province").agg(
                _lost().alias("revenue_lost"),
                _retained().alias("revenue_retained"),
                pct_half_up(_lost(), F.sum("monthly_fee"), 1).alias("pct_at_risk"))
            .orderBy(F.desc("revenue_lost"), F.asc_nulls_last("province")))


REVENUE_AT_RISK_BY_PROVINCE_SQL = f"""
SELECT province, CAST({_LOST_SQL} AS BIGINT) AS revenue_lost,
       CAST({_RETAINED_SQL} AS BIGINT) AS revenue_retained,
       {pct_sql(_LOST_SQL, 'SUM(monthly_fee)')} AS pct_at_risk
FROM customers GROUP BY province
ORDER BY revenue_lost DESC, province ASC NULLS LAST
"""


def churn_by_plan_province(customers: DataFrame) -> DataFrame:
    """Churn per (plan, province) pair."""
    return (customers.groupBy("plan_name", "province").agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("churned").cast("bigint").alias("churned"),
                _churn_rate().alias("churn_rate_pct"))
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("plan_name"),
                     F.asc_nulls_last("province")))


CHURN_BY_PLAN_PROVINCE_SQL = f"""
SELECT plan_name, province, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct
FROM customers GROUP BY plan_name, province
ORDER BY churn_rate_pct DESC NULLS LAST, plan_name ASC NULLS LAST, province ASC NULLS LAST
"""


def tenure_band(col: str = "tenure_months") -> Column:
    """Twelve-month tenure bands '01-12' .. '37-48'; anything else, NULL included, is 'other'."""
    t = F.col(col)
    return (F.when((t >= 1) & (t <= 12), "01-12").when((t >= 13) & (t <= 24), "13-24")
            .when((t >= 25) & (t <= 36), "25-36").when((t >= 37) & (t <= 48), "37-48")
            .otherwise("other"))


def churn_by_tenure_band(customers: DataFrame) -> DataFrame:
    """Churn rate and mean fee per tenure band of twelve months."""
    return (customers.groupBy(tenure_band().alias("tenure_band")).agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("churned").cast("bigint").alias("churned"),
                _churn_rate().alias("churn_rate_pct"),
                mean_half_up("monthly_fee", 2).alias("avg_monthly_fee"))
            .orderBy("tenure_band"))


CHURN_BY_TENURE_BAND_SQL = f"""
SELECT tenure_band, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct,
       {mean_sql('monthly_fee', 2)} AS avg_monthly_fee
FROM (SELECT *, CASE WHEN tenure_months BETWEEN 1 AND 12 THEN '01-12'
                     WHEN tenure_months BETWEEN 13 AND 24 THEN '13-24'
                     WHEN tenure_months BETWEEN 25 AND 36 THEN '25-36'
                     WHEN tenure_months BETWEEN 37 AND 48 THEN '37-48'
                     ELSE 'other' END AS tenure_band FROM customers) c
GROUP BY tenure_band ORDER BY tenure_band
"""


def kpi_total_customers(customers: DataFrame) -> DataFrame:
    """Count of all customers, churned or not."""
    return customers.agg(F.count(F.lit(1)).alias("total_customers"))


KPI_TOTAL_CUSTOMERS_SQL = "SELECT COUNT(*) AS total_customers FROM customers"


def kpi_active_monthly_revenue(customers: DataFrame) -> DataFrame:
    """Sum of monthly fees of customers who have not churned; NULL if there are none."""
    return customers.agg(F.sum(F.when(_active(), F.col("monthly_fee"))).cast("bigint")
                         .alias("active_monthly_revenue"))


KPI_ACTIVE_MONTHLY_REVENUE_SQL = """
SELECT CAST(SUM(CASE WHEN churned = 0 THEN monthly_fee END) AS BIGINT) AS active_monthly_revenue
FROM customers
"""


def kpi_churn_rate_pct(customers: DataFrame) -> DataFrame:
    """Overall churn rate in percent; NULL for an empty table."""
    return customers.agg(_churn_rate().alias("churn_rate_pct"))


KPI_CHURN_RATE_PCT_SQL = f"SELECT {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct FROM customers"


def top_churn_plan(customers: DataFrame) -> DataFrame:
    """The plan with the highest churn rate; ties go to the smallest plan name."""
    return (plan_overview(customers).select("plan_name", "churn_rate_pct")
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("plan_name")).limit(1))


TOP_CHURN_PLAN_SQL = f"""
SELECT plan_name, {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct
FROM customers GROUP BY plan_name
ORDER BY churn_rate_pct DESC NULLS LAST, plan_name ASC NULLS LAST LIMIT 1
"""


def top_churn_province(customers: DataFrame) -> DataFrame:
    """The province with the highest churn rate; ties go to the smallest province."""
    return (churn_by_province(customers).select("province", "churn_rate_pct")
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("province")).limit(1))


TOP_CHURN_PROVINCE_SQL = f"""
SELECT province, {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct
FROM customers GROUP BY province
ORDER BY churn_rate_pct DESC NULLS LAST, province ASC NULLS LAST LIMIT 1
"""


def churn_band(rate: Column, amber: float = 20, red: float = 30) -> Column:
    """Traffic light: green below ``amber``, amber below ``red``, otherwise red."""
    return F.when(rate < amber, "green").when(rate < red, "amber").otherwise("red")


def churn_bands(customers: DataFrame, amber: float = 20, red: float = 30) -> DataFrame:
    """Per plan churn rate with a traffic-light band, in plan_overview's order."""
    return (plan_overview(customers)
            .select("plan_name", "churn_rate_pct",
                    churn_band(F.col("churn_rate_pct"), amber, red).alias("band")))


CHURN_BANDS_SQL = f"""
SELECT plan_name, churn_rate_pct,
       CASE WHEN churn_rate_pct < 20 THEN 'green' WHEN churn_rate_pct < 30 THEN 'amber' ELSE 'red' END AS band
FROM (SELECT plan_name, {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct,
             SUM(monthly_fee) AS total_monthly_revenue
      FROM customers GROUP BY plan_name) p
ORDER BY total_monthly_revenue DESC, plan_name ASC NULLS LAST
"""


def lost_revenue_share(customers: DataFrame) -> DataFrame:
    """Each plan's share of all monthly fees lost to churn, in revenue_at_risk's order.

    The window runs over the aggregated rows only, one per distinct plan value, so the
    single partition it needs holds a handful of rows whatever the data size.
    """
    per_plan = customers.groupBy("plan_name").agg(_lost().alias("revenue_lost"))
    everything = Window.partitionBy()
    return (per_plan
            .select("plan_name", "revenue_lost",
                    half_up(F.lit(100) * F.col("revenue_lost"),
                            F.sum("revenue_lost").over(everything), 1).alias("share_pct"))
            .orderBy(F.desc("revenue_lost"), F.asc_nulls_last("plan_name")))


LOST_REVENUE_SHARE_SQL = f"""
SELECT plan_name, revenue_lost,
       {half_up_sql('100 * revenue_lost', 'SUM(revenue_lost) OVER ()', 1)} AS share_pct
FROM (SELECT plan_name, CAST({_LOST_SQL} AS BIGINT) AS revenue_lost FROM customers GROUP BY plan_name) p
ORDER BY revenue_lost DESC, plan_name ASC NULLS LAST
"""


def churn_by_contract_type(customers: DataFrame) -> DataFrame:
    """Per contract type as stored (NULL a group): customers, churned, churn rate and mean fee."""
    return (customers.groupBy("contract_type").agg(
                F.count(F.lit(1)).alias("customers"),
                F.sum("churned").cast("bigint").alias("churned"),
                _churn_rate().alias("churn_rate_pct"),
                mean_half_up("monthly_fee", 2).alias("avg_monthly_fee"))
            .orderBy(F.desc_nulls_last("churn_rate_pct"), F.asc_nulls_last("contract_type")))


CHURN_BY_CONTRACT_TYPE_SQL = f"""
SELECT contract_type, COUNT(*) AS customers, CAST(SUM(churned) AS BIGINT) AS churned,
       {pct_sql('SUM(churned)', 'COUNT(*)')} AS churn_rate_pct, {mean_sql('monthly_fee', 2)} AS avg_monthly_fee
FROM customers GROUP BY contract_type
ORDER BY churn_rate_pct DESC NULLS LAST, contract_type ASC NULLS LAST
"""
