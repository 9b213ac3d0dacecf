"""Approximate aggregates with bounded error: distinct counts, quantiles, heavy users.

Sketches are mergeable, so each map task summarises its split and only the small
sketches cross the shuffle: HyperLogLog++ for distinct counts and KLL for quantiles.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.functions.rounding import pct_half_up
from telcoscope.operators.dedup import one_per_key

# Relative standard deviation of the distinct-count sketch; 1% keeps every estimate
# well inside a 5% error bound.
DISTINCT_RSD = 0.01
# Items kept by a quantile sketch; at 2000 ranks are off by about 0.15% of a plan's sessions.
QUANTILE_SKETCH_SIZE = 2000


def _month(col: str):
    return F.date_format(F.col(col), "yyyy-MM")


def approx_distinct_active_customers_by_month(usage: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customer ids with usage per month of session date.

    Repeated deliveries do not change a distinct count, so no de-duplication pass runs.
    """
    return (usage.groupBy(_month("date").alias("month"))
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("active_customers_est"))
            .orderBy("month"))


def approx_distinct_complainers_by_type(complaints: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers who raised each complaint type."""
    return (complaints.groupBy("complaint_type")
            .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("complainers_est"))
            .orderBy("complaint_type"))


def approx_usage_quantiles_by_plan(usage: DataFrame, customers: DataFrame, sketch_size: int = QUANTILE_SKETCH_SIZE) -> DataFrame:
    """Median, 90th and 99th percentile of data per session for each customer plan.

    The sessions of a customer become one KLL sketch before the join, and the sketches of a plan
    are merged after it, so no customer's sessions have to come together in one task.
    """
    per_customer = (one_per_key(usage, "usage_id", "customer_id", "data_used_gb")
                    .where(F.col("data_used_gb").isNotNull() & F.col("customer_id").isNotNull())
                    .groupBy("customer_id")
                    .agg(F.count(F.lit(1)).alias("sessions"), F.kll_sketch_agg_double(F.col("data_used_gb").cast("double"), sketch_size).alias("sketch")))
    quantile = lambda rank, name: F.kll_sketch_get_quantile_double("sketch", F.lit(rank)).alias(name)
    return (per_customer.join(customers.select("customer_id", "plan_name"), "customer_id")
            .groupBy("plan_name")
            .agg(F.sum("sessions").alias("sessions"), F.kll_merge_agg_double("sketch", sketch_size).alias("sketch"))
            .select("plan_name", "sessions", quantile(0.5, "p50_gb"), quantile(0.9, "p90_gb"), quantile(0.99, "p99_gb"))
            .orderBy("plan_name"))


def approx_heavy_data_users(usage: DataFrame, min_share_pct: float = 1.0) -> DataFrame:
    """Customer ids holding at least ``min_share_pct`` percent of all data volume.

    Per-customer sums are exact partial aggregates; the grand total is a scalar
    subquery over the same aggregate, and only ids above the threshold are returned.
    """
    per_customer = (one_per_key(usage, "usage_id", "customer_id", "data_used_gb")
                    .groupBy("customer_id").agg(F.sum("data_used_gb").alias("data")))
    total = per_customer.agg(F.sum("data")).scalar()
    return (per_customer
            .where(F.col("customer_id").isNotNull()
                   & (F.col("data") * F.lit(100) >= F.lit(min_share_pct) * total))
            .select("customer_id", pct_half_up(F.col("data"), total, 2).alias("share_pct_est"))
            .orderBy(F.desc("share_pct_est"), "customer_id"))
