"""The unpaid-bill model uses only what was known, gives the same scores again and orders bills better than chance."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from telcoscope import schemas
from telcoscope.plans.unpaid_bills import known_history, unpaid_bill_prediction


def _tables(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    return [spark.read.parquet(f"{folder}/{name}.parquet") for name in ("customers", "churn_dates", "billing", "complaints", "usage_sessions")]


def test_scores_are_good_complete_and_repeatable(spark, data_root, scratch):
    tables = _tables(spark, data_root)
    scores = {r["bill_id"]: r["unpaid_score"] for r in unpaid_bill_prediction(*tables, f"{scratch}/a").collect()}
    billing = tables[2]
    assert set(scores) == {r[0] for r in billing.where("bill_date >= (DATE'2023-10-01')").select("bill_id").distinct().collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    quality = spark.read.parquet(f"{scratch}/a/quality").first()
    assert quality["bills"] == len(scores) and quality["auc"] >= 0.58
    assert abs(quality["mean_score"] - quality["unpaid_share"]) <= 0.03
    shuffled = [t.repartition(5) for t in tables]
    assert {r[0]: r[1] for r in unpaid_bill_prediction(*shuffled, f"{scratch}/b").collect()} == scores


def test_scores_ignore_payments_of_scored_bills(spark, data_root, scratch):
    customers, churn_dates, billing, complaints, usage = _tables(spark, data_root)
    last = billing.where("bill_date >= DATE'2023-12-31'").select("bill_id").distinct()
    changed = billing.selectExpr("* except (paid, days_to_pay)", "if(bill_date >= DATE'2023-12-31', 1 - paid, paid) AS paid",
                                 "if(bill_date >= DATE'2023-12-31', NULL, days_to_pay) AS days_to_pay")
    before, after = ({r[0]: r[1] for r in unpaid_bill_prediction(customers, churn_dates, b, complaints, usage, f"{scratch}/{i}").join(last, "bill_id").collect()}
                     for i, b in enumerate([billing, changed]))
    assert before and before == after


def test_history_counts_only_what_was_known(spark):
    day = dt.date.fromisoformat
    bill = lambda i, on, paid, days: (i, "A", day(on), 100, Decimal(0), Decimal(100), paid, days)
    # Made-up bills: one paid after 10 days (and delivered twice), one never, one after 50 days.
    billing = spark.createDataFrame([bill("B1", "2023-01-01", 1, 10.0)] * 2 + [bill("B2", "2023-01-05", 0, None), bill("B3", "2023-01-11", 1, 50.0),
                                     bill("B4", "2023-01-12", 1, 1.0), bill("B5", "2023-03-20", 1, 1.0)], schemas.RAW_BILLING)
    complaints = spark.createDataFrame([("C1", "A", day("2023-01-12"), "SIM Problem", "Pending", None, 1, None)], schemas.RAW_COMPLAINTS)
    usage = spark.createDataFrame([("U1", "A", day("2023-01-02"), Decimal(1), 0, 0, 0, "4G", dt.datetime(2023, 1, 11, 3))], schemas.USAGE)
    got = {r["day"].isoformat(): tuple(r)[2:] for r in known_history(billing, complaints, usage).collect()}
    # open, paid, overdue, complaints, recent sessions
    assert got["2023-01-11"] == (2, 0, 0, 0, 0)
    assert got["2023-01-12"] == (2, 1, 0, 0, 1)
    assert got["2023-03-20"] == (1, 3, 2, 1, 0)


def test_nothing_to_learn_from(spark, data_root, scratch):
    customers, churn_dates, billing, complaints, usage = _tables(spark, data_root)
    with pytest.raises(ValueError, match="nothing to learn from"):
        unpaid_bill_prediction(customers, churn_dates, billing.where("bill_date >= DATE'2023-11-01'"), complaints, usage, scratch)


def test_scores_after_rows_were_counted_on_the_way(spark, data_root, scratch):
    seen = Observation()
    spark.range(3).observe(seen, F.count(F.lit(1)).alias("n")).collect()
    tables = [spark.read.parquet(f"{data_root}/sf0.001/{name}.parquet") for name in ("customers", "churn_dates", "billing", "complaints", "usage_sessions")]
    assert seen.get["n"] == 3 and unpaid_bill_prediction(*tables, scratch).count() > 0
