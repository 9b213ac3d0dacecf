"""Jobs that write: reruns replace earlier output, streams and the rollup go on where they stopped."""

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest

from telcoscope import jobs, schemas
from telcoscope.plans.cleaning import KEPT, NO_CUSTOMER, UNKNOWN_CUSTOMER, _with_reason, cleaned_dataset_build, read_cleaned, read_set_aside
from telcoscope.sources.tables import Tables, read_tables


@pytest.fixture(scope="module")
def stored(data_root):
    return os.path.join(data_root, "sf0.001")


def part_files(folder):
    return sorted(os.path.relpath(os.path.join(at, name), folder) for at, _, names in os.walk(folder) for name in names if name.startswith("part-"))


@pytest.mark.parametrize("job", ["export_dataset", "export_reports", "report_export_run", "dashboard_dataset_export", "raw_table_ingest", "dataset_generation_run"])
def test_two_runs_leave_one_copy(spark, stored, scratch, job):
    run = lambda: (sorted(map(tuple, getattr(jobs, job)(spark, stored, scratch).collect())), len(part_files(scratch)))
    assert run() == run()


def test_jobs_share_a_folder_by_default(spark, stored):
    first = jobs.export_reports(spark, stored).inputFiles()
    assert {os.path.dirname(f) for f in jobs.export_reports(spark, stored).inputFiles()} == {os.path.dirname(f) for f in first}


def test_cleaned_tables_stay_as_they_are_when_cleaned_again(spark, data_root, scratch):
    tables = read_tables(spark, os.path.join(data_root, "sf0.01"))
    counts = {row.table_name: row for row in cleaned_dataset_build(spark, tables, f"{scratch}/one").collect()}
    assert all(row.rows_read == row.copies_dropped + row.rows_set_aside + row.rows_written for row in counts.values())
    assert counts["customers"].values_corrected > 0 and counts["usage_sessions"].rows_set_aside > 0
    clean = {name: read_cleaned(spark, f"{scratch}/one", name) for name in counts}
    assert {name: df.count() for name, df in clean.items()} == {name: row.rows_written for name, row in counts.items()}
    aside = read_set_aside(spark, f"{scratch}/one", "billing")
    assert aside.count() == counts["billing"].rows_set_aside and {r.reason for r in aside.collect()} <= {"no customer id", "unknown customer"}
    again = cleaned_dataset_build(spark, Tables(clean["customers"], clean["usage_sessions"], clean["billing"], clean["complaints"], tables.plans), f"{scratch}/two")
    assert all((row.copies_dropped, row.rows_set_aside, row.values_corrected) == (0, 0, 0) for row in again.collect())
    for name, df in clean.items():
        assert df.exceptAll(read_cleaned(spark, f"{scratch}/two", name)).count() == 0


def session(i, date, arrived, network="4G"):
    return f"U{i}", "C", dt.date.fromisoformat(date), Decimal("1.50"), 1, 1, 0, network, dt.datetime.fromisoformat(arrived)


def land(spark, folder, scratch, number, records):
    """Put made-up records into the landing folder as one more file."""
    spark.createDataFrame(records, schemas.USAGE).coalesce(1).write.parquet(f"{scratch}/made-{number}")
    os.makedirs(folder, exist_ok=True)
    shutil.copy(f"{scratch}/made-{number}/{part_files(f'{scratch}/made-{number}')[0]}", f"{folder}/{number}.parquet")


def test_streams_and_the_rollup_resume(spark, stored, scratch):
    for job in ("streaming_open_complaints", "streaming_monthly_billing_trend", "usage_stream_ingest", "daily_usage_rollup_upsert"):
        run = lambda: sorted(map(repr, getattr(jobs, job)(spark, stored, f"{scratch}/{job}").collect()))
        first, files = run(), part_files(f"{scratch}/{job}")
        assert run() == first and part_files(f"{scratch}/{job}") == files, job


def test_streams_read_tables_stored_as_folders(spark, stored, scratch):
    for name in ("plans", "customers", "usage_sessions", "billing", "complaints"):
        spark.read.parquet(f"{stored}/{name}.parquet").repartition(3).write.parquet(f"{scratch}/parts/{name}.parquet")
    for job in ("streaming_monthly_billing_trend", "streaming_network_usage_profile", "streaming_open_complaints", "streaming_daily_network_windows",
                "streaming_allowance_alerts", "usage_stream_ingest"):
        parts, whole = (sorted(map(repr, getattr(jobs, job)(spark, folder, f"{scratch}/{job}/{i}").drop("recorded_at").collect()))
                        for i, folder in enumerate([f"{scratch}/parts", stored]))
        assert parts and parts == whole, job


def test_no_task_holds_all_customer_ids_while_facts_are_checked(spark, capsys):
    facts = spark.createDataFrame([(1, "a"), (2, "x"), (3, None)], "fact_id long, customer_id string")
    judged = _with_reason(facts, spark.createDataFrame([("a",), ("b",)], "customer_id string"))
    judged.explain()
    plan = capsys.readouterr().out
    assert "ShuffledHashJoin" in plan and "Broadcast" not in plan
    assert {r.fact_id: r.outcome for r in judged.collect()} == {1: KEPT, 2: UNKNOWN_CUSTOMER, 3: NO_CUSTOMER}
