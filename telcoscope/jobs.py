"""Runnable jobs: one function per report, taking a session and a data folder.

Each job reads the stored tables it needs from ``data_dir`` (``NAME.parquet`` per table)
and returns the report as a lazy DataFrame.  A folder may also be ``csv:FOLDER``.  Where a job takes
``parameters``, they are those of the report function it calls.  Jobs that write files take the folder as
``out_dir`` (``state_dir`` for streams and the rollup) and return what they wrote.  By default it is one
folder for each job and data folder, below the session's ``spark.checkpoint.dir``: a rerun replaces
earlier output, and streams and the rollup go on where they stopped.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession

from telcoscope.operators import approx, quality
from telcoscope.plans import billing_reports as br
from telcoscope.plans import complaint_reports as cr
from telcoscope.plans import customer_profile as cp
from telcoscope.plans import customer_reports as cu
from telcoscope.plans import usage_reports as ur
from telcoscope.plans import (churn_drivers, churn_history, churn_model, churn_snapshots, cleaning, complaint_follow_up, generate, ingest,
                              plan_offers, province_review, revenue_assurance, rollup, runs, segmentation, unpaid_bills)
from telcoscope.plans.summary import executive_summary as _executive_summary
from telcoscope.session import folder_exists, job_dir, new_work_dir, shared_root
from telcoscope.sources import sinks
from telcoscope.streaming import allowance_alerts as alerts
from telcoscope.streaming import live_reports as live
from telcoscope.sources.tables import load_summary, read_raw, read_tables, table_path
from telcoscope.sources.tables import load_tables as _load_tables


def _customers(spark, data_dir):
    return read_raw(spark, data_dir, "customers")


def _usage(spark, data_dir):
    return read_raw(spark, data_dir, "usage_sessions")


def _billing(spark, data_dir):
    return read_raw(spark, data_dir, "billing")


def _complaints(spark, data_dir):
    return read_raw(spark, data_dir, "complaints")


def _plans(spark, data_dir):
    return read_raw(spark, data_dir, "plans")


# Customer reports.

def customer_base_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.customer_base_overview(_customers(spark, data_dir))


def plan_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.plan_overview(_customers(spark, data_dir))


def province_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.province_churn(_customers(spark, data_dir))


def churn_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_by_province(_customers(spark, data_dir))


def churn_revenue_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_revenue_split(_customers(spark, data_dir))


def revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.revenue_at_risk(_customers(spark, data_dir))


def revenue_at_risk_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.revenue_at_risk_by_province(_customers(spark, data_dir))


def churn_by_plan_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_by_plan_province(_customers(spark, data_dir))


def churn_by_tenure_band(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_by_tenure_band(_customers(spark, data_dir))


def kpi_total_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.kpi_total_customers(_customers(spark, data_dir))


def kpi_active_monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.kpi_active_monthly_revenue(_customers(spark, data_dir))


def kpi_churn_rate_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.kpi_churn_rate_pct(_customers(spark, data_dir))


def top_churn_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.top_churn_plan(_customers(spark, data_dir))


def top_churn_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.top_churn_province(_customers(spark, data_dir))


def churn_bands(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return cu.churn_bands(_customers(spark, data_dir), **parameters)


def lost_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.lost_revenue_share(_customers(spark, data_dir))


# Billing reports.

def monthly_billing_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.monthly_billing_trend(_billing(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.monthly_revenue(_billing(spark, data_dir))


def kpi_outstanding_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.kpi_outstanding_billing(_billing(spark, data_dir))


def collection_stack(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.collection_stack(_billing(spark, data_dir))


def monthly_revenue_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.monthly_revenue_by_plan(_billing(spark, data_dir), _customers(spark, data_dir))


def payment_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.payment_delay_profile(_billing(spark, data_dir), _customers(spark, data_dir))


def churned_customer_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.churned_customer_outstanding(_customers(spark, data_dir), _billing(spark, data_dir))


def top_value_customers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return br.top_value_customers(_customers(spark, data_dir), _billing(spark, data_dir), **parameters)


# Usage reports.

def network_usage_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return ur.network_usage_profile(_usage(spark, data_dir))


def network_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ur.network_usage(_usage(spark, data_dir))


def monthly_network_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ur.monthly_network_usage(_usage(spark, data_dir))


def late_usage_records(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return ur.late_usage_records(_usage(spark, data_dir), **parameters)


def top_data_consumers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return ur.top_data_consumers(_usage(spark, data_dir), **parameters)


def roaming_usage_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    return ur.roaming_usage_by_province(_usage(spark, data_dir), _customers(spark, data_dir))


def plan_allowance_overage(spark: SparkSession, data_dir: str) -> DataFrame:
    return ur.plan_allowance_overage(_usage(spark, data_dir), _customers(spark, data_dir),
                                     _plans(spark, data_dir))


# Complaint reports.

def complaint_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.complaint_resolution(_complaints(spark, data_dir))


def complaint_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.complaint_analysis(_complaints(spark, data_dir))


def kpi_open_complaints(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.kpi_open_complaints(_complaints(spark, data_dir))


def resolution_bands(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return cr.resolution_bands(_complaints(spark, data_dir), **parameters)


def slowest_complaint_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.slowest_complaint_type(_complaints(spark, data_dir))


def monthly_complaint_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.monthly_complaint_trend(_complaints(spark, data_dir))


# Customer-level views.

def at_risk_customers(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return cp.at_risk_customers(_customers(spark, data_dir), _complaints(spark, data_dir),
                                _billing(spark, data_dir), **parameters)


def at_risk_customers_corrected(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return cp.at_risk_customers_corrected(_customers(spark, data_dir), _complaints(spark, data_dir),
                                          _billing(spark, data_dir), **parameters)


def customer_360(spark: SparkSession, data_dir: str) -> DataFrame:
    return cp.customer_360(_customers(spark, data_dir), _usage(spark, data_dir),
                           _billing(spark, data_dir), _complaints(spark, data_dir))


def executive_summary(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return _executive_summary(_customers(spark, data_dir), _complaints(spark, data_dir),
                              _billing(spark, data_dir), **parameters)


# Data quality.

def _stored(spark, data_dir):
    return read_tables(spark, data_dir).by_stored_name()


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_profile(_stored(spark, data_dir))


def duplicate_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_delivery_report(_usage(spark, data_dir), _billing(spark, data_dir))


def orphan_fact_report(spark: SparkSession, data_dir: str) -> DataFrame:
    stored = _stored(spark, data_dir)
    facts = {k: stored[k] for k in ("usage_sessions", "billing", "complaints")}
    return quality.orphan_fact_report(stored["customers"], facts,
                                      orphan_dir=new_work_dir(spark, "orphan_records"))


def canonical_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.canonical_value_audit(_stored(spark, data_dir))


# Approximate aggregates.

def approx_distinct_active_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_active_customers_by_month(_usage(spark, data_dir))


def approx_distinct_complainers_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_distinct_complainers_by_type(_complaints(spark, data_dir))


def approx_usage_quantiles_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx.approx_usage_quantiles_by_plan(_usage(spark, data_dir), _customers(spark, data_dir))


def approx_heavy_data_users(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return approx.approx_heavy_data_users(_usage(spark, data_dir), **parameters)


# Loading, writing and whole runs.

def load_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_summary(_load_tables(spark, data_dir))


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.table_row_counts(read_tables(spark, data_dir))


def run_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.run_reports(read_tables(spark, data_dir))


def query_script_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return runs.query_script_run(spark, _load_tables(spark, data_dir), out_dir or job_dir(spark, "query_script_run", data_dir))


def sql_query(spark: SparkSession, data_dir: str) -> DataFrame:
    return runs.sql_query(spark, _load_tables(spark, data_dir), runs.CONTRACT_CHURN_QUERY)


def export_dataset(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return sinks.export_dataset(spark, _stored(spark, data_dir), out_dir or job_dir(spark, "export_dataset", data_dir))


def export_reports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return sinks.export_reports(spark, runs.exported_reports(read_tables(spark, data_dir)),
                                out_dir or job_dir(spark, "export_reports", data_dir))


def report_export_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return runs.report_export_run(spark, _load_tables(spark, data_dir),
                                  out_dir or job_dir(spark, "report_export_run", data_dir))


def dashboard_dataset_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return runs.dashboard_dataset_export(spark, read_tables(spark, data_dir),
                                         out_dir or job_dir(spark, "dashboard_dataset_export", data_dir))


def raw_table_ingest(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return ingest.raw_table_ingest(spark, data_dir, out_dir or job_dir(spark, "raw_table_ingest", data_dir))


# Synthetic data.  The generated sizes follow the stored tables of ``data_dir`` so the
# work grows with the data set; the plan catalogue is read from it too.

def _stored_sizes(spark, data_dir):
    names = ["customers", "usage_sessions", "billing", "complaints"]
    counts = sinks.row_counts({n: read_raw(spark, data_dir, n) for n in names}).collect()
    return {r["table_name"]: r["row_count"] for r in counts}


def gen_customers(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    n = _stored_sizes(spark, data_dir)["customers"]
    return generate.gen_customers(spark, _plans(spark, data_dir), n=n, seed=seed)


def gen_usage(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    sizes = _stored_sizes(spark, data_dir)
    return generate.gen_usage(spark, _plans(spark, data_dir), n=sizes["usage_sessions"], n_customers=sizes["customers"], seed=seed)


def gen_billing(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    sizes = _stored_sizes(spark, data_dir)
    return generate.gen_billing(spark, _plans(spark, data_dir), n=sizes["billing"], n_customers=sizes["customers"], seed=seed)


def gen_complaints(spark: SparkSession, data_dir: str, seed: int = 7) -> DataFrame:
    sizes = _stored_sizes(spark, data_dir)
    return generate.gen_complaints(spark, n=sizes["complaints"], n_customers=sizes["customers"], seed=seed)


def dataset_generation_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    sizes = _stored_sizes(spark, data_dir)
    return generate.dataset_generation_run(
        spark, _plans(spark, data_dir), out_dir or job_dir(spark, "dataset_generation_run", data_dir),
        n_customers=sizes["customers"], n_usage=sizes["usage_sessions"], n_billing=sizes["billing"],
        n_complaints=sizes["complaints"])


# Streaming: the stored table, one file or a folder of files, is what has landed.

def _landed(data_dir, name):
    return table_path(data_dir, f"{{{name}}}")  # Spark streams a single file only where a pattern names it


def _stream_dirs(spark, name, data_dir, state_dir):
    work = state_dir or job_dir(spark, name, data_dir)
    return f"{work}/checkpoint", f"{work}/output"


def streaming_monthly_billing_trend(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    ck, out = _stream_dirs(spark, "streaming_monthly_billing_trend", data_dir, state_dir)
    return live.streaming_monthly_billing_trend(spark, _landed(data_dir, "billing"), ck, out)


def streaming_network_usage_profile(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    ck, out = _stream_dirs(spark, "streaming_network_usage_profile", data_dir, state_dir)
    return live.streaming_network_usage_profile(spark, _landed(data_dir, "usage_sessions"), ck, out)


def streaming_open_complaints(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    ck, out = _stream_dirs(spark, "streaming_open_complaints", data_dir, state_dir)
    return live.streaming_open_complaints(spark, _landed(data_dir, "complaints"), ck, out)


def streaming_daily_network_windows(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    ck, out = _stream_dirs(spark, "streaming_daily_network_windows", data_dir, state_dir)
    return live.streaming_daily_network_windows(spark, _landed(data_dir, "usage_sessions"), ck, out)


def streaming_allowance_alerts(spark: SparkSession, data_dir: str, state_dir: str | None = None, **parameters) -> DataFrame:
    ck, out = _stream_dirs(spark, "streaming_allowance_alerts", data_dir, state_dir)
    return alerts.streaming_allowance_alerts(spark, _landed(data_dir, "usage_sessions"), _customers(spark, data_dir), _plans(spark, data_dir),
                                             ck, out, **parameters)


def usage_stream_ingest(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    ck, out = _stream_dirs(spark, "usage_stream_ingest", data_dir, state_dir)
    return live.usage_stream_ingest(spark, _landed(data_dir, "usage_sessions"), ck, out)


def daily_usage_rollup_upsert(spark: SparkSession, data_dir: str, state_dir: str | None = None) -> DataFrame:
    return rollup.daily_usage_rollup_upsert(spark, _usage(spark, data_dir), state_dir or job_dir(spark, "daily_usage_rollup", data_dir))


def customer_usage_segmentation(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return segmentation.customer_usage_segmentation(_customers(spark, data_dir), _usage(spark, data_dir), **parameters)


# Churn model.  The model of a data set lives below the shared folder under a name
# derived from the data folder, so scoring finds what training saved.

def _model_dir(spark, data_dir):
    digest = hashlib.sha1(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_root(spark)}/telcoscope/churn_model/{digest}"


def _all_tables(spark, data_dir):
    return (_customers(spark, data_dir), _usage(spark, data_dir), _billing(spark, data_dir),
            _complaints(spark, data_dir))


def churn_model_training(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_model.churn_model_training(*_all_tables(spark, data_dir), _model_dir(spark, data_dir))


def churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    model_dir = _model_dir(spark, data_dir)
    tables = _all_tables(spark, data_dir)
    if not folder_exists(spark, f"{model_dir}/model"):
        churn_model.churn_model_training(*tables, model_dir)
    return churn_model.churn_scoring(*tables, model_dir)


def churn_by_contract_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return cu.churn_by_contract_type(_customers(spark, data_dir))


def complaints_by_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return cr.complaints_by_plan(_customers(spark, data_dir), _complaints(spark, data_dir))


def payment_reminder_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.payment_reminder_targets(_customers(spark, data_dir), _billing(spark, data_dir))


def complaint_backlog_ageing(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return cr.complaint_backlog_ageing(_complaints(spark, data_dir), **parameters)


# Churn over time, what drives it, and offers against it.

def _churn_dates(spark, data_dir):
    return read_raw(spark, data_dir, "churn_dates")


def churn_survival_curve(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return churn_history.churn_survival_curve(_customers(spark, data_dir), _churn_dates(spark, data_dir), **parameters)


def monthly_churn_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_history.monthly_churn_trend(_customers(spark, data_dir), _churn_dates(spark, data_dir))


def churn_driver_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    return churn_drivers.churn_driver_ranking(*_all_tables(spark, data_dir))


def best_plan_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    return plan_offers.best_plan_offers(_customers(spark, data_dir), _usage(spark, data_dir), _plans(spark, data_dir))


def monthly_arrears_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return br.monthly_arrears_balance(_billing(spark, data_dir))


def cleaned_dataset_build(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return cleaning.cleaned_dataset_build(spark, read_tables(spark, data_dir), out_dir or job_dir(spark, "cleaned_dataset", data_dir))


# Complaints and bills checked against the rest of a customer's record.

def billing_complaint_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    return complaint_follow_up.billing_complaint_evidence(_complaints(spark, data_dir), _billing(spark, data_dir), _customers(spark, data_dir))


def complaint_aftermath(spark: SparkSession, data_dir: str, **parameters) -> DataFrame:
    return complaint_follow_up.complaint_aftermath(_complaints(spark, data_dir), _customers(spark, data_dir), _churn_dates(spark, data_dir),
                                                   _billing(spark, data_dir), **parameters)


def revenue_assurance_run(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    return revenue_assurance.revenue_assurance_run(spark, _customers(spark, data_dir), _churn_dates(spark, data_dir), _usage(spark, data_dir),
                                                   _billing(spark, data_dir), out_dir or job_dir(spark, "revenue_assurance_run", data_dir))


def province_service_review(spark: SparkSession, data_dir: str) -> DataFrame:
    return province_review.province_service_review(_customers(spark, data_dir), _complaints(spark, data_dir), _usage(spark, data_dir))


def churn_feature_snapshots(spark: SparkSession, data_dir: str, out_dir: str | None = None, horizon_days: int = 90) -> DataFrame:
    found = churn_snapshots.churn_feature_snapshots(_customers(spark, data_dir), _churn_dates(spark, data_dir), _usage(spark, data_dir),
                                                    _billing(spark, data_dir), _complaints(spark, data_dir), horizon_days)
    return churn_snapshots.write_churn_snapshots(spark, found, out_dir or job_dir(spark, "churn_feature_snapshots", data_dir))


def unpaid_bill_prediction(spark: SparkSession, data_dir: str, out_dir: str | None = None, **parameters) -> DataFrame:
    return unpaid_bills.unpaid_bill_prediction(_customers(spark, data_dir), _churn_dates(spark, data_dir), _billing(spark, data_dir),
                                               _complaints(spark, data_dir), _usage(spark, data_dir),
                                               out_dir or job_dir(spark, "unpaid_bill_prediction", data_dir), **parameters)
