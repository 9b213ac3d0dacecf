"""Batch ingest of the raw tables into typed, de-duplicated curated tables.

Each table is read with its declared schema (a file whose columns or types differ is
refused before any data is read), repeated deliveries are reduced to one copy per
record id, and float day counts are validated: a whole number between 0 and 10000
becomes an int, anything else sends the row to a quarantine table with the reason.
Both outputs are overwritten on rerun, so the curated tables are the same every time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope import schemas
from telcoscope.sources.tables import read_raw, table_path

INGESTED = ["customers", "usage_sessions", "billing", "complaints"]
MAX_DAYS = 10000


def check_schema(spark: SparkSession, data_dir: str, name: str) -> None:
    """Fail unless the stored file has exactly the declared column names and types."""
    stored = spark.read.parquet(table_path(data_dir, name)).schema
    declared = schemas.RAW[name]
    got = [(f.name, f.dataType.simpleString()) for f in stored.fields]
    want = [(f.name, f.dataType.simpleString()) for f in declared.fields]
    if got != want:
        raise ValueError(f"{name}: stored schema {got} does not match the declared {want}")


def split_day_counts(df: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """(valid rows with ``col`` as int, quarantined rows with a ``reason``)."""
    c = F.col(col)
    whole = (c == F.floor(c)) & ~F.isnan(c)
    in_range = (c >= 0) & (c <= MAX_DAYS)
    valid = c.isNull() | (whole & in_range)
    reason = (F.when(F.isnan(c) | (c != F.floor(c)), F.lit(f"{col} is not a whole number"))
              .otherwise(F.lit(f"{col} is outside 0..{MAX_DAYS}")))
    good = df.where(valid).withColumn(col, c.cast("int"))
    bad = df.where(~valid).withColumn("reason", reason)
    return good, bad


def raw_table_ingest(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Curate the four raw tables into ``out_dir/curated/NAME`` (Parquet).

    Quarantined rows go to ``out_dir/quarantine/NAME``.  Returns per table the rows
    read, written and quarantined; the difference is the repeated copies dropped.
    """
    parts = []
    for name in INGESTED:
        check_schema(spark, data_dir, name)
        raw = read_raw(spark, data_dir, name)
        key = schemas.RECORD_KEYS.get(name)
        once = (lambda df: df.dropDuplicates([key])) if name in ("usage_sessions", "billing") else (lambda df: df)
        col = schemas.DAY_COUNT_COLUMNS.get(name)
        curated_path = f"{out_dir}/curated/{name}"
        quarantine_path = f"{out_dir}/quarantine/{name}"
        if col is None:
            good, bad = once(raw), raw.limit(0).withColumn("reason", F.lit(None).cast("string"))
        else:
            # Copies are alike, so both sides can drop their own after the split and few rows are shuffled twice.
            good, bad = map(once, split_day_counts(raw, col))
        good.write.mode("overwrite").parquet(curated_path)
        bad.write.mode("overwrite").parquet(quarantine_path)
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        written = spark.read.parquet(curated_path).agg(F.count(F.lit(1)).alias("rows_written"))
        quarantined = spark.read.parquet(quarantine_path).agg(F.count(F.lit(1)).alias("rows_quarantined"))
        parts.append(read.select(F.lit(name).alias("table_name"), "rows_read")
                     .unionByName(written.select(F.lit(name).alias("table_name"), "rows_written"),
                                  allowMissingColumns=True)
                     .unionByName(quarantined.select(F.lit(name).alias("table_name"), "rows_quarantined"),
                                  allowMissingColumns=True)
                     .groupBy("table_name")
                     .agg(F.max("rows_read").alias("rows_read"), F.max("rows_written").alias("rows_written"),
                          F.max("rows_quarantined").alias("rows_quarantined")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
