"""Churn classifier: per-customer features from all four tables, a gradient-boosted tree
model trained with Spark ML, held-out evaluation and scoring of active customers.

Features are built with the same per-customer aggregates as the 360 profile (each fact
table reduced to one row per customer before joining), so feature building is a
handful of partial-aggregated shuffles and one co-partitioned join chain.  Customers
whose id ends in the digit 0 form the holdout and never reach training.
"""

from __future__ import annotations

import json

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.functions import domains
from telcoscope.functions.domains import category_index, normalized
from telcoscope.operators.ranking import with_rank
from telcoscope.plans.billing_reports import bills
from telcoscope.plans.customer_profile import usage_per_customer

FEATURES = [
    "monthly_fee", "tenure_months", "age", "plan_idx", "province_idx", "contract_idx",
    "sessions", "data_gb", "data_per_session", "calls", "sms", "roaming_share",
    "bills", "unpaid_bills", "unpaid_share", "outstanding", "avg_days_to_pay", "max_days_to_pay",
    "complaints", "pending", "escalated", "resolved", "avg_satisfaction", "min_satisfaction",
    "avg_days_to_resolve",
]

MODEL_SEED = 42


def churn_features(customers: DataFrame, usage: DataFrame, billing: DataFrame,
                   complaints: DataFrame) -> DataFrame:
    """One row per customer: ``customer_id``, ``churned`` and the numeric :data:`FEATURES`."""
    u = usage_per_customer(usage)
    paid = F.col("paid") == 1
    b = (bills(billing, "customer_id", "total_amount", "paid", "days_to_pay")
         .where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("bills"),
              F.count_if(F.col("paid") == 0).alias("unpaid_bills"),
              F.sum(F.when(F.col("paid") == 0, F.col("total_amount"))).alias("outstanding"),
              F.avg(F.when(paid, F.col("days_to_pay"))).alias("avg_days_to_pay"),
              F.max(F.when(paid, F.col("days_to_pay"))).alias("max_days_to_pay")))
    m = (complaints.where(F.col("customer_id").isNotNull())
         .groupBy("customer_id")
         .agg(F.count(F.lit(1)).alias("complaints"),
              F.count_if(normalized("resolution") == "pending").alias("pending"),
              F.count_if(normalized("resolution") == "escalated").alias("escalated"),
              F.count_if(normalized("resolution") == "resolved").alias("resolved"),
              F.avg("satisfaction").alias("avg_satisfaction"),
              F.min("satisfaction").alias("min_satisfaction"),
              F.avg("days_to_resolve").alias("avg_days_to_resolve")))
    base = customers.select(
        "customer_id", "churned",
        F.col("monthly_fee").cast("double").alias("monthly_fee"),
        F.col("tenure_months").cast("double").alias("tenure_months"),
        F.coalesce(F.col("age").cast("double"), F.lit(-1.0)).alias("age"),
        category_index("plan_name", domains.PLAN_NAMES).alias("plan_idx"),
        category_index("province", domains.PROVINCES).alias("province_idx"),
        category_index("contract_type", domains.CONTRACT_TYPES).alias("contract_idx"))
    joined = (base.join(u, "customer_id", "left").join(b, "customer_id", "left")
              .join(m, "customer_id", "left"))
    z = F.lit(0.0)

    def num(c, default=z):
        return F.coalesce(F.col(c).cast("double"), default)

    return joined.select(
        "customer_id", "churned", "monthly_fee", "tenure_months", "age", "plan_idx", "province_idx",
        "contract_idx",
        num("sessions").alias("sessions"), num("data").alias("data_gb"),
        F.coalesce(F.col("data").cast("double") / F.nullif(F.col("sessions"), F.lit(0)), z)
        .alias("data_per_session"),
        num("calls").alias("calls"), num("sms").alias("sms"),
        F.coalesce(F.col("roaming_sessions") / F.nullif(F.col("sessions"), F.lit(0)), z).alias("roaming_share"),
        num("bills").alias("bills"), num("unpaid_bills").alias("unpaid_bills"),
        F.coalesce(F.col("unpaid_bills") / F.nullif(F.col("bills"), F.lit(0)), z).alias("unpaid_share"),
        num("outstanding").alias("outstanding"),
        num("avg_days_to_pay", F.lit(-1.0)).alias("avg_days_to_pay"),
        num("max_days_to_pay", F.lit(-1.0)).alias("max_days_to_pay"),
        num("complaints").alias("complaints"), num("pending").alias("pending"),
        num("escalated").alias("escalated"), num("resolved").alias("resolved"),
        num("avg_satisfaction", F.lit(-1.0)).alias("avg_satisfaction"),
        num("min_satisfaction", F.lit(-1.0)).alias("min_satisfaction"),
        num("avg_days_to_resolve", F.lit(-1.0)).alias("avg_days_to_resolve"))


def in_holdout():
    return F.col("customer_id").endswith("0")


def _pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=60, maxDepth=4,
                        stepSize=0.1, subsamplingRate=1.0, seed=MODEL_SEED)
    return Pipeline(stages=[assembler, gbt])


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """``customer_id`` and ``churn_score`` (probability of churn) for each feature row."""
    return (model.transform(features)
            .select("customer_id", vector_to_array("probability")[1].alias("churn_score")))


def train_churn_model(features: DataFrame, model_dir: str) -> tuple[PipelineModel, float]:
    """Fit on non-holdout customers, save the model to ``model_dir``, return (model, holdout AUC).

    The AUC is also written next to the model as ``model_dir/metrics.json`` content in a
    one-row table, so a later scoring run can report it.
    """
    labelled = features.withColumn("label", F.col("churned").cast("double"))
    train = labelled.where(~in_holdout() & F.col("churned").isNotNull())
    model = _pipeline().fit(train)
    model.write().overwrite().save(f"{model_dir}/model")
    holdout = model.transform(labelled.where(in_holdout() & F.col("churned").isNotNull()))
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction",
                                        metricName="areaUnderROC").evaluate(holdout)
    spark = features.sparkSession
    spark.createDataFrame([(json.dumps({"holdout_auc": auc, "features": FEATURES}),)], "metrics string") \
        .write.mode("overwrite").text(f"{model_dir}/metrics")
    return model, auc


def churn_model_training(customers: DataFrame, usage: DataFrame, billing: DataFrame,
                         complaints: DataFrame, model_dir: str) -> DataFrame:
    """Train, save and evaluate the model; score every customer with ``in_holdout``."""
    path = f"{model_dir}/features"
    churn_features(customers, usage, billing, complaints).write.mode("overwrite").parquet(path)
    features = customers.sparkSession.read.parquet(path)  # built once for training, evaluation and scoring
    model, _ = train_churn_model(features, model_dir)
    return score(model, features).select("customer_id", in_holdout().alias("in_holdout"), "churn_score")


def load_model(model_dir: str) -> PipelineModel:
    return PipelineModel.load(f"{model_dir}/model")


def holdout_auc(spark: SparkSession, model_dir: str) -> float:
    text = spark.read.text(f"{model_dir}/metrics").first()[0]
    return json.loads(text)["holdout_auc"]


def churn_scoring(customers: DataFrame, usage: DataFrame, billing: DataFrame, complaints: DataFrame,
                  model_dir: str) -> DataFrame:
    """Score active customers with the saved model and rank them, highest score first.

    The rank is a global order, so ``row_number`` runs over a range-partitioned sort of
    the scored rows rather than a single-partition window.
    """
    model = load_model(model_dir)
    active = customers.where(F.col("churned") == 0)
    scored = score(model, churn_features(active, usage, billing, complaints))
    ordered = scored.orderBy(F.desc("churn_score"), F.asc("customer_id"))
    return with_rank(ordered.select("customer_id", "churn_score"), "risk_rank")
