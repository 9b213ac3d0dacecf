"""Which attributes and habits of customers tell most about churn."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.plans.billing_reports import bills
from telcoscope.plans.usage_reports import sessions

ATTRIBUTES = ["plan_name", "province", "contract_type", "age", "tenure_months"]
COUNTS = ["complaints", "unpaid_bills", "sessions"]


def churn_factors(customers: DataFrame, usage: DataFrame, billing: DataFrame, complaints: DataFrame) -> DataFrame:
    """One row per customer: ``churned``, the attributes as stored, and how many complaints, unpaid bills and sessions."""
    facts = {"complaints": complaints, "unpaid_bills": bills(billing.where("paid = 0"), "customer_id"), "sessions": sessions(usage, "customer_id")}
    out = customers.select("customer_id", "churned", *ATTRIBUTES)
    for name in COUNTS:
        out = out.join(facts[name].groupBy("customer_id").agg(F.count(F.lit(1)).alias(name)), "customer_id", "left")
    return out.fillna(0, COUNTS)


def _n_log_n(count) -> F.Column:
    """``n * log2(n)``, 0 for n = 0."""
    return F.when(count > 0, count * F.log2(count)).otherwise(F.lit(0.0))


def churn_driver_ranking(customers: DataFrame, usage: DataFrame, billing: DataFrame, complaints: DataFrame) -> DataFrame:
    """Mutual information, in bits, between churn and each of eight factors, most telling first.

    It is 0 for a factor unrelated to churn, and reaches the entropy of churn (1 at most) for
    one that settles it.  NULL counts as a value.  Customers are reduced to two counts per factor and
    value first; sums of ``n * log2(n)`` over these give the information without a second pass.
    Factors with very many values look more telling than they are, most of all in small tables.
    """
    factors = [F.struct(F.lit(name).alias("factor"), F.col(name).cast("string").alias("value")) for name in ATTRIBUTES + COUNTS]
    per_value = (churn_factors(customers, usage, billing, complaints).select("churned", F.explode(F.array(*factors)).alias("f"))
                 .groupBy("f.factor", "f.value").agg(F.count_if(F.col("churned") == 1).alias("gone"), F.count_if(F.col("churned") != 1).alias("stayed")))
    gone, stayed = F.sum("gone"), F.sum("stayed")
    total = gone + stayed
    joint = F.sum(_n_log_n(F.col("gone")) + _n_log_n(F.col("stayed")) - _n_log_n(F.col("gone") + F.col("stayed")))
    bits = (joint - _n_log_n(gone) - _n_log_n(stayed) + _n_log_n(total)) / total
    return (per_value.groupBy("factor").agg(F.count(F.lit(1)).alias("distinct_values"), F.greatest(F.lit(0.0), bits).alias("information_bits"))
            .orderBy(F.desc("information_bits"), "factor"))
