"""The churn model beats the required holdout AUC, is reproducible, and ranks consistently."""

import os

import pytest

from telcoscope import jobs
from telcoscope.plans import churn_model as cm
from telcoscope.sources.tables import read_tables


@pytest.fixture(scope="module")
def trained(spark, data_root, tmp_path_factory):
    t = read_tables(spark, os.path.join(data_root, "sf0.001"))
    model_dir = str(tmp_path_factory.mktemp("model"))
    scores = cm.churn_model_training(t.customers, t.usage, t.billing, t.complaints, model_dir)
    return t, model_dir, scores


def test_holdout_auc_and_scores(spark, trained):
    t, model_dir, scores = trained
    assert cm.holdout_auc(spark, model_dir) >= 0.80
    got = scores.collect()
    assert len(got) == t.customers.count()
    assert all(0.0 <= r["churn_score"] <= 1.0 for r in got)
    assert {r["customer_id"] for r in got if r["in_holdout"]} == {
        r[0] for r in t.customers.select("customer_id").collect() if r[0].endswith("0")}


def test_training_is_reproducible(spark, trained, tmp_path):
    t, _, scores = trained
    again = cm.churn_model_training(t.customers, t.usage, t.billing, t.complaints, str(tmp_path))
    a = {r[0]: r[2] for r in scores.collect()}
    b = {r[0]: r[2] for r in again.collect()}
    assert a == b


def test_scoring_without_a_model_trains_on_stored_features(spark, data_root, tmp_path, monkeypatch):
    monkeypatch.setattr(jobs, "_model_dir", lambda *_: str(tmp_path))
    ranked = jobs.churn_scoring(spark, os.path.join(data_root, "sf0.001"))
    assert ranked.count() > 0 and spark.read.parquet(f"{tmp_path}/features").columns[2:] == cm.FEATURES
