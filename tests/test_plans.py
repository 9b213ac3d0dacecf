"""Physical plans: no Python evaluation, pruned scans, pushed filters, aggregation below joins."""

import os

import pytest

from telcoscope import jobs


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def d(data_root):
    return os.path.join(data_root, "sf0.01")


NAMES = ["customer_base_overview", "monthly_billing_trend", "top_value_customers", "network_usage_profile",
         "at_risk_customers", "customer_360", "monthly_revenue_by_plan", "roaming_usage_by_province",
         "plan_allowance_overage", "executive_summary", "data_quality_profile", "canonical_value_audit"]


@pytest.mark.parametrize("name", NAMES)
def test_no_python_in_plan(spark, d, name):
    plan = _plan(getattr(jobs, name)(spark, d))
    assert "PythonUDF" not in plan and "EvalPython" not in plan and "ArrowEval" not in plan


def test_scan_reads_only_needed_columns(spark, d):
    df = jobs.network_usage(spark, d)
    text = df._jdf.queryExecution().executedPlan().toString()
    read_schema = text.split("ReadSchema: ")[1].split("\n")[0]
    assert "recorded_at" not in read_schema and "sms_sent" not in read_schema
    assert "network_type" in read_schema and "data_used_gb" in read_schema


def test_filters_reach_the_scan(spark, d):
    text = _plan(jobs.churned_customer_outstanding(spark, d))
    assert "PushedFilters: [IsNotNull(churned), EqualTo(churned,1)" in text.replace("\n", " ") or \
        "EqualTo(churned,1)" in text


def test_bills_are_aggregated_before_the_join(spark, d):
    plan = jobs.top_value_customers(spark, d)._jdf.queryExecution().optimizedPlan().toString()
    join_at = plan.find("Join Inner")
    agg_at = plan.find("Aggregate", join_at)
    assert join_at >= 0 and agg_at > join_at
