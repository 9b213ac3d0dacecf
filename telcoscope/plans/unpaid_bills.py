"""How likely each new bill is to stay unpaid, learnt from settled bills, so that collection can start early."""

from __future__ import annotations

from datetime import timedelta

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.functions import domains
from telcoscope.functions.domains import category_index
from telcoscope.plans.billing_reports import bills
from telcoscope.plans.usage_reports import sessions

_COUNTS = ["open_bills", "paid_bills", "overdue_bills", "complaints", "sessions"]

FEATURES = ["base_fee", "overuse_charges", "day_of_month", "age", "days_since_join", "has_left", "plan", "province", "contract",
            "open_bills", "paid_bills", "overdue_bills", "complaints", "recent_sessions"]


def _change(day: Column, **counts: int) -> Column:
    return F.struct(day.alias("day"), *[F.lit(counts.get(c, 0)).cast("bigint").alias(c) for c in _COUNTS])


def known_history(billing: DataFrame, complaints: DataFrame, usage: DataFrame, overdue_days: int = 45) -> DataFrame:
    """``(customer_id, day)`` with what was known of the customer before that day, for each day on which anything changed.

    ``open_bills`` were not paid yet, ``paid_bills`` were, and ``overdue_bills`` once stayed open for ``overdue_days``.
    A payment becomes known ``days_to_pay`` after its bill, and a session when it is recorded.  Everything is summed
    per customer and day first, so the running sums see at most one row a day, however busy a customer is.
    """
    paid_on = F.when(F.col("paid") != 0, F.date_add("bill_date", F.ceil("days_to_pay").cast("int")))
    overdue_on = F.date_add("bill_date", overdue_days)
    billed = bills(billing, "customer_id", "bill_date", "paid", "days_to_pay").select("customer_id", F.inline(F.array(
        _change(F.col("bill_date"), open_bills=1), _change(paid_on, open_bills=-1, paid_bills=1),
        _change(F.when(F.coalesce(paid_on > overdue_on, F.lit(True)), overdue_on), overdue_bills=1))))
    complained = complaints.select("customer_id", F.inline(F.array(_change(F.col("date_raised"), complaints=1))))
    recorded_on = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    used = sessions(usage, "customer_id", "recorded_at").select("customer_id", F.inline(F.array(_change(recorded_on, sessions=1))))
    daily = (billed.union(complained).union(used).where("customer_id IS NOT NULL AND day IS NOT NULL")
             .groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in _COUNTS]))
    days = Window.partitionBy("customer_id").orderBy(F.unix_date("day"))
    before, lately = days.rangeBetween(Window.unboundedPreceding, -1), days.rangeBetween(-60, -1)
    return daily.select("customer_id", "day", *[F.sum(c).over(before).alias(c) for c in _COUNTS[:-1]], F.sum("sessions").over(lately).alias("recent_sessions"))


def bill_features(customers: DataFrame, churn_dates: DataFrame, billing: DataFrame, complaints: DataFrame, usage: DataFrame) -> DataFrame:
    """One row per bill: its id, date and payment, and the :data:`FEATURES`, all known before the bill was written.

    The churn flag is left out; that a customer has left counts only once the churn date has passed.
    Unknown values become -1, and customers without history have counts of 0.
    """
    people = (customers.join(churn_dates, "customer_id", "left")
              .select("customer_id", "age", "join_date", "churn_date", category_index("plan_name", domains.PLAN_NAMES).alias("plan"),
                      category_index("province", domains.PROVINCES).alias("province"), category_index("contract_type", domains.CONTRACT_TYPES).alias("contract")))
    history = known_history(billing, complaints, usage).withColumnRenamed("day", "bill_date")
    known = (bills(billing, "customer_id", "bill_date", "base_fee", "overuse_charges", "paid", "days_to_pay")
             .join(people, "customer_id", "left").join(history, ["customer_id", "bill_date"], "left")
             .withColumns({"day_of_month": F.dayofmonth("bill_date"), "days_since_join": F.datediff("bill_date", "join_date"),
                           "has_left": F.coalesce(F.col("churn_date") < F.col("bill_date"), F.lit(False)).cast("int")}))
    counts = {*_COUNTS, "recent_sessions"}
    return known.select("bill_id", "bill_date", "paid", "days_to_pay",
                        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0 if c in counts else -1.0)).alias(c) for c in FEATURES])


def unpaid_bill_prediction(customers: DataFrame, churn_dates: DataFrame, billing: DataFrame, complaints: DataFrame, usage: DataFrame,
                           model_dir: str, scored_months: int = 3, settling_days: int = 60, seed: int = 11) -> DataFrame:
    """``(bill_id, unpaid_score)``: the probability that each bill of the latest ``scored_months`` calendar months stays unpaid.

    The model learns from bills written at least ``settling_days`` before those months, by what was known of their
    payment when the months began.  It is saved in ``model_dir/model``, and ``model_dir/quality`` holds one row with the area
    under the ROC curve, the mean score and the unpaid share of the scored bills (NULL where undefined).  The forest
    counts whole bills in a fixed order, so the same tables and settings give the same scores.  Fails with a
    ``ValueError`` when no bill is old enough to learn from.
    """
    spark = billing.sparkSession
    first_day = billing.agg(F.add_months(F.trunc(F.max("bill_date"), "month"), 1 - scored_months)).first()[0]
    if first_day is None:
        raise ValueError("there are no bills")
    bill_features(customers, churn_dates, billing, complaints, usage).write.mode("overwrite").parquet(f"{model_dir}/features")
    features = spark.read.parquet(f"{model_dir}/features")  # built once for training and scoring

    settled = features.where(F.col("bill_date") < F.lit(first_day - timedelta(days=settling_days)))
    if settled.isEmpty():
        raise ValueError(f"no bill was written {settling_days} days before the scored months, so there is nothing to learn from")
    paid_in_time = (F.col("paid") != 0) & F.coalesce(F.date_add("bill_date", F.ceil("days_to_pay").cast("int")) < F.lit(first_day), F.lit(True))
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    training = (settled.select("bill_id", *FEATURES, (~paid_in_time).cast("double").alias("unpaid"))
                .repartition(partitions, "bill_id").sortWithinPartitions("bill_id"))
    forest = RandomForestClassifier(labelCol="unpaid", featuresCol="features", numTrees=40, maxDepth=5, minInstancesPerNode=25, maxBins=64,
                                    bootstrap=False, featureSubsetStrategy="onethird", seed=seed)
    trained = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(training)
    trained.write().overwrite().save(f"{model_dir}/model")
    model = PipelineModel.load(f"{model_dir}/model")  # without the training summary, which holds the session and may not reach the tasks

    scores = (model.transform(features.where(F.col("bill_date") >= F.lit(first_day)))
              .select("bill_id", vector_to_array("probability")[1].alias("unpaid_score"), (F.col("paid") == 0).cast("double").alias("unpaid")))
    scores.write.mode("overwrite").parquet(f"{model_dir}/scores")
    scores = spark.read.parquet(f"{model_dir}/scores")
    auc = BinaryClassificationEvaluator(labelCol="unpaid", rawPredictionCol="unpaid_score", numBins=0).evaluate(scores)
    (scores.agg(F.count(F.lit(1)).alias("bills"), F.nanvl(F.lit(auc), F.lit(None)).alias("auc"), F.avg("unpaid_score").alias("mean_score"),
                F.avg("unpaid").alias("unpaid_share"))
     .write.mode("overwrite").parquet(f"{model_dir}/quality"))
    return scores.select("bill_id", "unpaid_score")
