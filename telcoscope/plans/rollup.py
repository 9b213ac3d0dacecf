"""Per-customer daily usage rollup maintained by merging arrival windows.

Each run takes the usage records whose ``recorded_at`` falls in one arrival window and
merges them into the rollup keyed by (customer_id, date).  Three folders below the
rollup folder make the merge idempotent and restartable:

- ``contributions``: per-(customer, date) partial sums of each whole UTC day of arrival, one
  partition per day; a window replaces every day that it touches, so windows may overlap,
  repeat and come in any order;
- ``rollup``: the merged table, partitioned by date; after a window is merged, only
  the dates it touches are recomputed from all contributions (late records update
  days already present);
- ``processed_windows``: a log of merged windows, written last, so a stopped run
  simply redoes the window it was in.

Repeated deliveries are exact copies sharing ``recorded_at``, so they fall on the
same day of arrival, where they are counted once.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcoscope.session import folder_exists

ROLLUP_COLUMNS = ["customer_id", "date", "sessions", "data_gb", "call_minutes", "sms"]


def _midnight(day: dt.date) -> F.Column:
    return F.timestamp_seconds(F.lit((day - dt.date(1970, 1, 1)).days * 86400))


def arrival_days(usage: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per (arrival_day, customer_id, date) sums of the records arriving on the UTC days ``first`` to ``last``."""
    batch = usage.where((F.col("recorded_at") >= _midnight(first)) & (F.col("recorded_at") < _midnight(last + dt.timedelta(days=1)))
                        & F.col("customer_id").isNotNull())
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("recorded_at") / 86400).cast("int"))
    return (batch.select("usage_id", "customer_id", "date", "data_used_gb", "calls_minutes", "sms_sent", arrived.alias("arrival_day"))
            .dropDuplicates(["usage_id"])
            .groupBy("arrival_day", "customer_id", "date")
            .agg(F.count(F.lit(1)).alias("sessions"), F.sum("data_used_gb").alias("data"),
                 F.sum("calls_minutes").alias("call_minutes"), F.sum("sms_sent").alias("sms")))


def _window_id(start: dt.datetime, end: dt.datetime) -> str:
    return f"{start:%Y%m%dT%H%M%S}-{end:%Y%m%dT%H%M%S}"


def processed_windows(spark: SparkSession, rollup_dir: str) -> set[str]:
    log = f"{rollup_dir}/processed_windows"
    return {r[0] for r in spark.read.parquet(log).select("window_id").collect()} if folder_exists(spark, log) else set()


def merge_window(spark: SparkSession, usage: DataFrame, rollup_dir: str, start: dt.datetime,
                 end: dt.datetime) -> None:
    """Upsert the records arriving in ``[start, end)``, in UTC, into the rollup; rerunning is a no-op.

    Days of arrival that the window only touches are read in full.
    """
    wid = _window_id(start, end)
    contributions = f"{rollup_dir}/contributions"
    overwrite_parts = {"partitionOverwriteMode": "dynamic"}
    first, last = start.date(), (end - dt.timedelta(microseconds=1)).date()
    (arrival_days(usage, first, last).repartition("arrival_day")
     .write.mode("overwrite").options(**overwrite_parts).partitionBy("arrival_day").parquet(contributions))
    everything = spark.read.parquet(contributions)
    # The touched days are at most the calendar days present in one window.
    days = [r[0] for r in everything.where(F.col("arrival_day").between(first, last)).select("date").distinct().collect()]
    if days:
        # A record never arrives before its day, so earlier days of arrival hold nothing for these dates.
        refreshed = (everything.where((F.col("arrival_day") >= F.lit(min(days))) & F.col("date").isin(days))
                     .groupBy("customer_id", "date")
                     .agg(F.sum("sessions").alias("sessions"), F.sum("data").alias("data"),
                          F.sum("call_minutes").alias("call_minutes"), F.sum("sms").alias("sms")))
        (refreshed.repartition("date").write.mode("overwrite").options(**overwrite_parts).partitionBy("date")
         .parquet(f"{rollup_dir}/rollup"))
    (spark.createDataFrame([(wid, start, end, dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))],
                           "window_id string, window_start timestamp, window_end timestamp, merged_at timestamp")
     .write.mode("append").parquet(f"{rollup_dir}/processed_windows"))


def monthly_windows(spark: SparkSession, usage: DataFrame) -> list[tuple[dt.datetime, dt.datetime]]:
    """Calendar-month arrival windows covering every ``recorded_at`` of ``usage``."""
    lo, hi = usage.agg(F.min("recorded_at"), F.max("recorded_at")).first()
    if lo is None:
        return []
    out, cur = [], dt.datetime(lo.year, lo.month, 1)
    while cur <= hi:
        nxt = dt.datetime(cur.year + (cur.month == 12), cur.month % 12 + 1, 1)
        out.append((cur, nxt))
        cur = nxt
    return out


def read_rollup(spark: SparkSession, rollup_dir: str) -> DataFrame:
    """The rollup as ``customer_id, date, sessions, data_gb, call_minutes, sms``."""
    r = spark.read.parquet(f"{rollup_dir}/rollup")
    return r.select("customer_id", F.col("date").cast("date").alias("date"),
                    F.col("sessions").cast("bigint").alias("sessions"),
                    F.round(F.col("data"), 2).cast("double").alias("data_gb"),
                    F.col("call_minutes").cast("bigint").alias("call_minutes"),
                    F.col("sms").cast("bigint").alias("sms"))


def daily_usage_rollup_upsert(spark: SparkSession, usage: DataFrame, rollup_dir: str,
                              windows: list[tuple[dt.datetime, dt.datetime]] | None = None) -> DataFrame:
    """Merge every not-yet-processed window (monthly by default) and return the rollup."""
    windows = windows if windows is not None else monthly_windows(spark, usage)
    done = processed_windows(spark, rollup_dir)
    for start, end in windows:
        if _window_id(start, end) not in done:
            merge_window(spark, usage, rollup_dir, start, end)
    return read_rollup(spark, rollup_dir)
