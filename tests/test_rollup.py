"""The daily rollup equals a brute-force aggregation after windows run in any order,
with a rerun in between."""

import os

import pandas as pd

from telcoscope.plans import rollup


def _expected(path):
    df = pd.read_parquet(path)
    df = df[df["customer_id"].notna()].drop_duplicates("usage_id")
    out = {}
    for (cid, d), g in df.groupby(["customer_id", "date"]):
        vals = [v for v in g["data_used_gb"] if v is not None and not pd.isna(v)]
        out[(cid, d)] = (len(g), float(round(sum(vals), 2)) if vals else None,
                         int(g["calls_minutes"].sum()), int(g["sms_sent"].sum()))
    return out


def test_rollup_any_order_with_rerun(spark, data_root, scratch):
    src = os.path.join(data_root, "odd", "usage_sessions.parquet")
    if not os.path.exists(src):
        src = os.path.join(data_root, "sf0.01", "usage_sessions.parquet")
    usage = spark.read.parquet(src)
    windows = rollup.monthly_windows(spark, usage)
    assert len(windows) > 3
    target = f"{scratch}/rollup"
    order = list(reversed(windows))
    for start, end in order[:3]:
        rollup.merge_window(spark, usage, target, start, end)
    rollup.merge_window(spark, usage, target, *order[1])
    result = rollup.daily_usage_rollup_upsert(spark, usage, target, windows=windows)
    again = rollup.daily_usage_rollup_upsert(spark, usage, target, windows=windows)
    got = {(r[0], r[1]): tuple(r[2:]) for r in result.collect()}
    assert got == _expected(src)
    assert again.count() == result.count()


def test_overlapping_and_partial_windows_count_once(spark, data_root, scratch):
    path = os.path.join(data_root, "sf0.001", "usage_sessions.parquet")
    usage = spark.read.parquet(path)
    whole = rollup.monthly_windows(spark, usage)
    half = pd.Timedelta(days=10, hours=7)
    shifted = [((pd.Timestamp(a) - half).to_pydatetime(), (pd.Timestamp(b) - half).to_pydatetime()) for a, b in whole[::3]]
    got = rollup.daily_usage_rollup_upsert(spark, usage, f"{scratch}/rollup", windows=[*shifted, *whole])
    assert {(r[0], r[1]): tuple(r[2:]) for r in got.collect()} == _expected(path)
