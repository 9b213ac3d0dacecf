"""CSV scan, export round trips and raw ingest with validation and quarantine."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from telcoscope import schemas
from telcoscope.plans import ingest
from telcoscope.sources.tables import csv_scan, read_raw

# Invented complaint rows; the notes exercise quoting, line breaks, white space and Unicode.
ROWS = [
    ("CMP1", "CUS1", dt.date(2023, 1, 2), "Billing Error", "Resolved", 12.0, 4, "plain note"),
    ("CMP2", "CUS2", dt.date(2023, 2, 3), "SIM Problem", " Pending ", None, None,
     '  Says "hello", then\nleaves — café  '),
    ("CMP3", None, dt.date(2023, 3, 4), "Wrong Charge", "Escalated", 1.0, 1, None),
]


@pytest.mark.parametrize("bad", ["12.5", "abc"])
def test_csv_scan_fails_on_bad_int(spark, scratch, bad):
    path = f"{scratch}/bad.csv"
    with open(path, "w") as f:
        f.write("complaint_id,customer_id,date_raised,complaint_type,resolution,days_to_resolve,satisfaction,notes\n")
        f.write(f"CMP1,CUS1,2023-01-02,Billing Error,Resolved,{bad},4,x\n")
    with pytest.raises(Exception):
        csv_scan(spark, path, schemas.COMPLAINTS).collect()


def test_csv_scan_infers_without_schema(spark, scratch):
    path = f"{scratch}/inferred.csv"
    with open(path, "w") as f:
        f.write("a,b,c\n1,2.5,x\n2,,y\n")
    df = csv_scan(spark, path)
    assert [f.dataType.simpleString() for f in df.schema.fields] == ["int", "double", "string"]


def test_raw_ingest_dedups_and_quarantines(spark, data_root, scratch):
    import shutil
    src = f"{data_root}/sf0.001"
    local = f"{scratch}/raw"
    __import__("os").makedirs(local)
    for n in ("customers", "usage_sessions", "complaints", "plans"):
        shutil.copy(f"{src}/{n}.parquet", f"{local}/{n}.parquet")
    billing = read_raw(spark, src, "billing")
    # Invented bad day counts: a fraction and a negative number.
    odd = billing.limit(2).withColumn("bill_id", F.concat(F.col("bill_id"), F.lit("X"))) \
        .withColumn("paid", F.lit(1)).withColumn("days_to_pay", F.array(F.lit(2.5), F.lit(-3.0))[0])
    odd2 = billing.limit(1).withColumn("bill_id", F.lit("BILNEG")).withColumn("days_to_pay", F.lit(-3.0))
    billing.unionByName(odd).unionByName(odd2).coalesce(1).write.parquet(f"{scratch}/bill_tmp")
    part = [p for p in __import__("glob").glob(f"{scratch}/bill_tmp/*.parquet")][0]
    shutil.copy(part, f"{local}/billing.parquet")
    out = f"{scratch}/out"
    result = {r[0]: tuple(r[1:]) for r in ingest.raw_table_ingest(spark, local, out).collect()}
    raw_rows = billing.count() + 3
    distinct = billing.select("bill_id").distinct().count() + 3
    assert result["billing"] == (raw_rows, distinct - 3, 3)
    assert spark.read.parquet(f"{out}/quarantine/billing").select("reason").distinct().count() == 2
    curated = spark.read.parquet(f"{out}/curated/billing")
    assert curated.schema["days_to_pay"].dataType.simpleString() == "int"
    rerun = {r[0]: tuple(r[1:]) for r in ingest.raw_table_ingest(spark, local, out).collect()}
    assert rerun == result


def test_ingest_refuses_schema_mismatch(spark, scratch):
    df = spark.createDataFrame([("CUS1", "x")], "customer_id string, age string")
    df.coalesce(1).write.parquet(f"{scratch}/cust")
    import glob
    import shutil
    __import__("os").makedirs(f"{scratch}/d")
    shutil.copy(glob.glob(f"{scratch}/cust/*.parquet")[0], f"{scratch}/d/customers.parquet")
    with pytest.raises(ValueError):
        ingest.check_schema(spark, f"{scratch}/d", "customers")


def test_load_tables_fails_on_fractional_day_count(spark, data_root, scratch):
    import glob
    import shutil
    from telcoscope.sources.tables import load_summary, load_tables
    src = f"{data_root}/sf0.001"
    local = f"{scratch}/raw"
    __import__("os").makedirs(local)
    for n in ("customers", "usage_sessions", "billing", "plans"):
        shutil.copy(f"{src}/{n}.parquet", f"{local}/{n}.parquet")
    # An invented complaint with a fractional day count.
    bad = read_raw(spark, src, "complaints").limit(1).withColumn("days_to_resolve", F.lit(2.5))
    read_raw(spark, src, "complaints").unionByName(bad).coalesce(1).write.parquet(f"{scratch}/c")
    shutil.copy(glob.glob(f"{scratch}/c/*.parquet")[0], f"{local}/complaints.parquet")
    with pytest.raises(Exception):
        load_summary(load_tables(spark, local)).collect()
