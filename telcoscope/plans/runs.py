"""Whole analysis runs: named report sets, row-count manifests, SQL over the tables, and
end-to-end export of reports and dashboard datasets."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.plans import billing_reports as br
from telcoscope.plans import complaint_reports as cr
from telcoscope.plans import customer_profile as cp
from telcoscope.plans import customer_reports as cu
from telcoscope.plans import usage_reports as ur
from telcoscope.plans.summary import executive_summary
from telcoscope.sources.sinks import export_reports, row_counts, write_csv
from telcoscope.sources.tables import Tables, load_tables, register

EXPORTED_REPORTS = ["plan_overview", "churn_by_province", "monthly_revenue", "complaint_analysis",
                    "revenue_at_risk", "network_usage"]

SCRIPT_QUERIES = ["customer_base_overview", "province_churn", "monthly_billing_trend",
                  "top_value_customers", "network_usage_profile", "complaint_resolution",
                  "at_risk_customers", "churn_revenue_split"]

DASHBOARD_DATASETS = ["churn_bands", "collection_stack", "resolution_bands", "lost_revenue_share",
                      "executive_summary"]


def exported_reports(t: Tables) -> dict[str, DataFrame]:
    """The six exported reports, by name, as lazy DataFrames."""
    return {
        "plan_overview": cu.plan_overview(t.customers),
        "churn_by_province": cu.churn_by_province(t.customers),
        "monthly_revenue": br.monthly_revenue(t.billing),
        "complaint_analysis": cr.complaint_analysis(t.complaints),
        "revenue_at_risk": cu.revenue_at_risk(t.customers),
        "network_usage": ur.network_usage(t.usage),
    }


def script_queries(t: Tables) -> dict[str, DataFrame]:
    """The eight standalone reports, in script order, with default parameters."""
    return {
        "customer_base_overview": cu.customer_base_overview(t.customers),
        "province_churn": cu.province_churn(t.customers),
        "monthly_billing_trend": br.monthly_billing_trend(t.billing),
        "top_value_customers": br.top_value_customers(t.customers, t.billing),
        "network_usage_profile": ur.network_usage_profile(t.usage),
        "complaint_resolution": cr.complaint_resolution(t.complaints),
        "at_risk_customers": cp.at_risk_customers(t.customers, t.complaints, t.billing),
        "churn_revenue_split": cu.churn_revenue_split(t.customers),
    }


def dashboard_datasets(t: Tables) -> dict[str, DataFrame]:
    return {
        "churn_bands": cu.churn_bands(t.customers),
        "collection_stack": br.collection_stack(t.billing),
        "resolution_bands": cr.resolution_bands(t.complaints),
        "lost_revenue_share": cu.lost_revenue_share(t.customers),
        "executive_summary": executive_summary(t.customers, t.complaints, t.billing),
    }


def insights(t: Tables) -> dict[str, DataFrame]:
    return {
        "top_churn_plan": cu.top_churn_plan(t.customers),
        "top_churn_province": cu.top_churn_province(t.customers),
        "slowest_complaint_type": cr.slowest_complaint_type(t.complaints),
    }


def run_reports(t: Tables) -> DataFrame:
    """Row count of each of the six exported reports, in one job."""
    return row_counts(exported_reports(t), "report")


def table_row_counts(t: Tables) -> DataFrame:
    """Stored rows of each base table, repeated deliveries included."""
    return row_counts(t.by_stored_name())


def query_script_run(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Run the eight standalone reports in order, keep each as one headed CSV below ``out_dir``
    and list how many rows were written."""
    register(t)
    counts = export_reports(spark, script_queries(t), out_dir)
    position = F.array_position(F.array(*[F.lit(name) for name in SCRIPT_QUERIES]), F.col("report"))
    return counts.select(position.cast("int").alias("position"), F.col("report").alias("query_name"), "row_count").orderBy("position")


def report_cells(report: DataFrame, name: str) -> DataFrame:
    """A sorted report of modest size as one row per cell: ``(query_name, row_number, column_name, text_value, number_value)``."""
    numbered = report.coalesce(1).withColumn("row_number", F.monotonically_increasing_id() + 1)  # one partition, so no gaps
    cells = [F.struct(F.lit(column).alias("column_name"), (F.col(column) if kind == "string" else F.lit(None)).cast("string").alias("text_value"),
                      (F.lit(None) if kind == "string" else F.col(column)).cast("double").alias("number_value")) for column, kind in report.dtypes]
    return numbered.select(F.lit(name).alias("query_name"), "row_number", F.explode(F.array(*cells)).alias("cell")).select("query_name", "row_number", "cell.*")


def csv_report_script_run(spark: SparkSession, csv_dir: str, out_dir: str) -> DataFrame:
    """Run the eight standalone reports on CSV files and write every cell of their results, in order.

    ``csv_dir`` has a headed CSV file or folder per table, as ``export_dataset`` writes them.  A value
    that does not fit its declared type fails the run.  Earlier output in ``out_dir`` is replaced.
    """
    tables = load_tables(spark, csv_dir, file_format="csv")
    parts = [report_cells(report, name) for name, report in script_queries(tables).items()]
    cells = reduce(DataFrame.union, parts)
    cells.write.mode("overwrite").parquet(out_dir)
    return spark.read.schema(cells.schema).parquet(out_dir)


def sql_query(spark: SparkSession, t: Tables, text: str) -> DataFrame:
    """Run SQL text against the tables registered as customers, usage, billing and complaints."""
    register(t)
    return spark.sql(text)


CONTRACT_CHURN_QUERY = """
SELECT contract_type, COUNT(*) AS customers, SUM(churned) AS churned,
       CAST(ROUND(100.0 * SUM(churned) / COUNT(*), 1) AS DOUBLE) AS churn_rate_pct
FROM customers GROUP BY contract_type ORDER BY churn_rate_pct DESC, contract_type
"""


def report_export_run(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Build the six exported reports, write each as one headed CSV, write the executive
    summary and the three insights beside them, and return each report's row count."""
    counts = export_reports(spark, exported_reports(t), f"{out_dir}/reports")
    write_csv(executive_summary(t.customers, t.complaints, t.billing), f"{out_dir}/executive_summary",
              single_file=True)
    for name, df in insights(t).items():
        write_csv(df, f"{out_dir}/insights/{name}", single_file=True)
    return counts


def dashboard_dataset_export(spark: SparkSession, t: Tables, out_dir: str) -> DataFrame:
    """Write the five dashboard datasets, one CSV folder each, and return their row counts."""
    counts = export_reports(spark, dashboard_datasets(t), out_dir)
    return counts.withColumnRenamed("report", "dataset")


TABLE_ROW_COUNTS_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count FROM customers
UNION ALL SELECT 'usage_sessions', COUNT(*) FROM usage_sessions
UNION ALL SELECT 'billing', COUNT(*) FROM billing
UNION ALL SELECT 'complaints', COUNT(*) FROM complaints
"""

LOAD_TABLES_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS row_count, 9 AS column_count FROM customers
UNION ALL SELECT 'usage', COUNT(*), 9 FROM usage_sessions
UNION ALL SELECT 'billing', COUNT(*), 8 FROM billing
UNION ALL SELECT 'complaints', COUNT(*), 8 FROM complaints
"""

# Row counts of the six exported reports: one row per distinct group value.
RUN_REPORTS_SQL = """
SELECT 'plan_overview' AS report, COUNT(*) AS row_count FROM (SELECT DISTINCT plan_name FROM customers) a
UNION ALL SELECT 'churn_by_province', COUNT(*) FROM (SELECT DISTINCT province FROM customers) b
UNION ALL SELECT 'monthly_revenue', COUNT(*) FROM (SELECT DISTINCT strftime(bill_date, '%Y-%m') FROM billing) c
UNION ALL SELECT 'complaint_analysis', COUNT(*) FROM (SELECT DISTINCT complaint_type FROM complaints) d
UNION ALL SELECT 'revenue_at_risk', COUNT(*) FROM (SELECT DISTINCT plan_name FROM customers) e
UNION ALL SELECT 'network_usage', COUNT(*) FROM (SELECT DISTINCT network_type FROM usage_sessions) f
"""

EXPORT_REPORTS_SQL = RUN_REPORTS_SQL
REPORT_EXPORT_RUN_SQL = RUN_REPORTS_SQL

DASHBOARD_DATASET_EXPORT_SQL = """
SELECT 'churn_bands' AS dataset, COUNT(*) AS row_count FROM (SELECT DISTINCT plan_name FROM customers) a
UNION ALL SELECT 'collection_stack', 2 * COUNT(*) FROM (SELECT DISTINCT strftime(bill_date, '%Y-%m') FROM billing) b
UNION ALL SELECT 'resolution_bands', COUNT(*) FROM (SELECT DISTINCT complaint_type FROM complaints) c
UNION ALL SELECT 'lost_revenue_share', COUNT(*) FROM (SELECT DISTINCT plan_name FROM customers) d
UNION ALL SELECT 'executive_summary', 1
"""

EXPORT_DATASET_SQL = TABLE_ROW_COUNTS_SQL

RAW_TABLE_INGEST_SQL = """
SELECT 'customers' AS table_name, COUNT(*) AS rows_read, COUNT(*) AS rows_written, 0 AS rows_quarantined
FROM customers
UNION ALL SELECT 'usage_sessions', COUNT(*), COUNT(DISTINCT usage_id), 0 FROM usage_sessions
UNION ALL SELECT 'billing', (SELECT COUNT(*) FROM billing),
          COUNT(*) FILTER (WHERE days_to_pay IS NULL OR (days_to_pay = floor(days_to_pay)
                                                         AND days_to_pay BETWEEN 0 AND 10000)),
          COUNT(*) FILTER (WHERE NOT (days_to_pay IS NULL OR (days_to_pay = floor(days_to_pay)
                                                              AND days_to_pay BETWEEN 0 AND 10000)))
FROM (SELECT DISTINCT ON (bill_id) * FROM billing) b
UNION ALL SELECT 'complaints', COUNT(*),
          COUNT(*) FILTER (WHERE days_to_resolve IS NULL OR (days_to_resolve = floor(days_to_resolve)
                                                             AND days_to_resolve BETWEEN 0 AND 10000)),
          COUNT(*) FILTER (WHERE NOT (days_to_resolve IS NULL OR (days_to_resolve = floor(days_to_resolve)
                                                                  AND days_to_resolve BETWEEN 0 AND 10000)))
FROM complaints
"""

QUERY_SCRIPT_RUN_SQL = """
SELECT 1 AS position, 'customer_base_overview' AS query_name, COUNT(*) AS row_count
FROM (SELECT DISTINCT plan_name FROM customers) a
UNION ALL SELECT 2, 'province_churn', COUNT(*) FROM (SELECT DISTINCT province FROM customers) b
UNION ALL SELECT 3, 'monthly_billing_trend', COUNT(*) FROM (SELECT DISTINCT strftime(bill_date, '%Y-%m') FROM billing) c
UNION ALL SELECT 4, 'top_value_customers', LEAST(10, COUNT(*))
          FROM (SELECT DISTINCT b.customer_id FROM billing b JOIN customers c ON b.customer_id = c.customer_id) d
UNION ALL SELECT 5, 'network_usage_profile', COUNT(*) FROM (SELECT DISTINCT network_type FROM usage_sessions) e
UNION ALL SELECT 6, 'complaint_resolution', COUNT(*) FROM (SELECT DISTINCT complaint_type FROM complaints) f
UNION ALL SELECT 7, 'at_risk_customers', LEAST(20, COUNT(*)) FROM (
          SELECT c.customer_id FROM customers c
          JOIN (SELECT customer_id, COUNT(DISTINCT complaint_id) AS n FROM complaints GROUP BY 1) m
            ON c.customer_id = m.customer_id
          JOIN (SELECT customer_id, COUNT(DISTINCT bill_id) AS u FROM billing WHERE paid = 0 GROUP BY 1) b
            ON c.customer_id = b.customer_id
          WHERE m.n >= 2 AND b.u >= 1) g
UNION ALL SELECT 8, 'churn_revenue_split', COUNT(*) FROM (SELECT DISTINCT plan_name FROM customers) h
ORDER BY position
"""
