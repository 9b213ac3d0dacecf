"""Data-quality checks against brute force, and sketches within their error bounds."""

import os

import duckdb
import pytest
from pyspark.sql import functions as F

from telcoscope.operators import approx, dedup, quality
from telcoscope.plans.summary import executive_summary
from telcoscope.sources.tables import read_tables
from tests.fixture_tables import edge_tables, rows


@pytest.fixture(scope="module")
def sf(data_root):
    path = os.path.join(data_root, "sf0.01")
    con = duckdb.connect()
    for t in ["customers", "usage_sessions", "billing", "complaints"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}/{t}.parquet')")
    return path, con


def test_profile_counts_nulls_and_distincts(spark):
    t = edge_tables(spark, repeat_deliveries=True)
    prof = {(r[0], r[1]): r[2:] for r in quality.data_quality_profile(t.by_stored_name()).collect()}
    assert prof[("billing", "bill_id")] == (9, 0, 7)
    assert prof[("billing", "days_to_pay")] == (9, 5, 3)
    assert prof[("complaints", "days_to_resolve")] == (8, 2, 5)


def test_duplicate_report_law(spark):
    t = edge_tables(spark, repeat_deliveries=True)
    got = {r[0]: r[1:] for r in quality.duplicate_delivery_report(t.usage, t.billing).collect()}
    assert got["usage_sessions"] == (7, 4, 2, 3)
    assert got["billing"] == (9, 7, 2, 2)


def test_orphans_are_counted_and_written(spark, scratch):
    t = edge_tables(spark, repeat_deliveries=True)
    facts = {"usage_sessions": t.usage, "billing": t.billing, "complaints": t.complaints}
    got = {r[0]: r[1:] for r in quality.orphan_fact_report(t.customers, facts, scratch).collect()}
    assert got["billing"] == (7, 0, 1, 1)
    written = spark.read.parquet(scratch)
    assert rows(written.select("record_id", "customer_id", "table_name")) == [("BIL00005", "CUS9999", "billing")]


def test_canonical_audit_maps_dirty_spellings(spark):
    from telcoscope import schemas
    # Invented dirty spellings of provinces and plans.
    cust = spark.createDataFrame(
        [("C1", 1, "  gauteng ", "smart   50", 1, None, 50, 0, None),
         ("C2", 1, "Gauteng", "Smart 50", 1, None, 50, 0, None),
         ("C3", 1, "Atlantis", "Smart 50", 1, None, 50, 0, None)], schemas.CUSTOMERS)
    got = rows(quality.canonical_value_audit({"customers": cust}))
    assert got == [("customers", "plan_name", "smart   50", 1, "Smart 50"),
                   ("customers", "province", "  gauteng ", 1, "Gauteng"),
                   ("customers", "province", "Atlantis", 1, None)]


def test_distinct_estimates_within_five_percent(spark, sf):
    path, con = sf
    t = read_tables(spark, path)
    exact = dict(con.execute("SELECT strftime(date, '%Y-%m'), COUNT(DISTINCT customer_id) "
                             "FROM usage_sessions GROUP BY 1").fetchall())
    for month, est in approx.approx_distinct_active_customers_by_month(t.usage).collect():
        assert abs(est - exact[month]) <= 0.05 * exact[month]
    exact = dict(con.execute("SELECT complaint_type, COUNT(DISTINCT customer_id) FROM complaints GROUP BY 1")
                 .fetchall())
    for ctype, est in approx.approx_distinct_complainers_by_type(t.complaints).collect():
        assert abs(est - exact[ctype]) <= 0.05 * exact[ctype]


def test_quantiles_within_rank_bound(spark, sf):
    path, con = sf
    t = read_tables(spark, path)
    for plan, n, p50, p90, p99 in approx.approx_usage_quantiles_by_plan(t.usage, t.customers).collect():
        values = [float(v[0]) for v in con.execute(
            "SELECT data_used_gb FROM (SELECT DISTINCT * FROM usage_sessions) u JOIN customers c "
            "USING (customer_id) WHERE data_used_gb IS NOT NULL AND c.plan_name = ? ORDER BY 1", [plan]).fetchall()]
        assert n == len(values) and p50 <= p90 <= p99
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            lo = sum(1 for x in values if x < v)
            hi = sum(1 for x in values if x <= v)
            assert lo - 0.01 * n - 1 <= q * n <= hi + 0.01 * n + 1


def test_heavy_users_cover_every_one_percent_holder(spark, sf):
    path, con = sf
    t = read_tables(spark, path)
    exact = dict(con.execute(
        "WITH u AS (SELECT DISTINCT * FROM usage_sessions) SELECT customer_id, "
        "100 * SUM(data_used_gb) / (SELECT SUM(data_used_gb) FROM u) FROM u GROUP BY 1").fetchall())
    got = dict(approx.approx_heavy_data_users(t.usage).collect())
    assert {k for k, v in exact.items() if k is not None and v >= 1.0} <= set(got)
    for k, v in got.items():
        assert exact[k] >= 0.9 and abs(float(exact[k]) - v) <= 0.1


def test_executive_summary_formatted(spark):
    t = edge_tables(spark, repeat_deliveries=True)
    assert rows(executive_summary(t.customers, t.complaints, t.billing)) == [(5, 1197, 40.0, 3, 628.25)]
    assert rows(executive_summary(t.customers, t.complaints, t.billing, formatted=True)) == [
        ("5", "R1,197", "40.0%", "3", "R628.25")]
    empty = executive_summary(t.customers.limit(0), t.complaints.limit(0), t.billing.limit(0), formatted=True)
    assert rows(empty) == [("0", None, None, "0", None)]


def test_hot_key_join_equals_plain_join(spark):
    from telcoscope.operators.skew import hot_key_join, hot_keys
    # Invented facts: one key owns half of the rows, one fact has no key.
    facts = spark.createDataFrame([("HOT", i) for i in range(50)] + [(f"K{i}", i) for i in range(49)]
                                  + [(None, 0)], "k string, v int")
    dim = spark.createDataFrame([("HOT", "a")] + [(f"K{i}", "b") for i in range(40)], "k string, d string")
    assert hot_keys(facts, "k", 0.05) == ["HOT"]
    for how in ("inner", "left"):
        got = sorted(map(repr, hot_key_join(facts, dim, "k", how, 0.05).collect()))
        want = sorted(map(repr, facts.join(dim, "k", how).collect()))
        assert got == want


def test_large_tables_lose_their_copies_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(dedup, "ROWS_PER_TASK", 100)
    records = spark.range(6000).select((F.col("id") % 5000).cast("string").alias("record_id"), (F.col("id") % 5000 % 7).alias("value"))
    parts = dedup.one_per_key(records, "record_id").groupBy(F.spark_partition_id()).count().toPandas()["count"]
    assert parts.sum() == 5000 and parts.max() < 200
