"""Usage segments of customers for plan marketing.

Per customer (usage ids counted once): sessions, mean data and call minutes per
session, mean SMS per session and roaming share.  Segment thresholds are the 75th
percentiles of mean data and mean calls over customers with usage, estimated with a
mergeable quantile sketch, so they adapt to the data without a global sort.

Segments, checked in order: ``no usage``, ``roamer`` (at least 20% of sessions
roaming), ``heavy all-round`` (data and calls both in the top quarter), ``data heavy``,
``voice heavy``, ``texter`` (SMS per session in the top quarter), ``light``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.plans.customer_profile import usage_per_customer


def customer_usage_segmentation(customers: DataFrame, usage: DataFrame, roamer_share: float = 0.2,
                                top_quantile: float = 0.75) -> DataFrame:
    per = usage_per_customer(usage).select(
        "customer_id", "sessions",
        (F.col("data") / F.col("sessions")).cast("double").alias("avg_data_gb"),
        (F.col("calls") / F.col("sessions")).cast("double").alias("avg_call_minutes"),
        (F.col("sms") / F.col("sessions")).cast("double").alias("avg_sms"),
        (F.col("roaming_sessions") / F.col("sessions")).cast("double").alias("roaming_share"))
    cuts = per.agg(F.percentile_approx("avg_data_gb", top_quantile, 10000).alias("data_cut"),
                   F.percentile_approx("avg_call_minutes", top_quantile, 10000).alias("calls_cut"),
                   F.percentile_approx("avg_sms", top_quantile, 10000).alias("sms_cut"))
    data_cut = cuts.select("data_cut").scalar()
    calls_cut = cuts.select("calls_cut").scalar()
    sms_cut = cuts.select("sms_cut").scalar()
    heavy_data = F.col("avg_data_gb") >= data_cut
    heavy_calls = F.col("avg_call_minutes") >= calls_cut
    segment = (F.when(F.col("sessions").isNull(), "no usage")
               .when(F.col("roaming_share") >= roamer_share, "roamer")
               .when(heavy_data & heavy_calls, "heavy all-round")
               .when(heavy_data, "data heavy")
               .when(heavy_calls, "voice heavy")
               .when(F.col("avg_sms") >= sms_cut, "texter")
               .otherwise("light"))
    return (customers.select("customer_id", "plan_name").join(per, "customer_id", "left")
            .select("customer_id", "plan_name", F.coalesce(F.col("sessions"), F.lit(0)).alias("sessions"),
                    "avg_data_gb", "avg_call_minutes", "avg_sms", "roaming_share", segment.alias("segment")))
