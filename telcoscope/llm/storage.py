"""Intermediate tables that cut lineage and outlive a lost executor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.session import new_work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the session's shared folder and read it back.

    What follows then starts from files that every executor can read, instead of
    repeating the work above whenever an executor is lost or a table is used twice.
    """
    path = f"{new_work_dir(df.sparkSession, name)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def row_key(*columns: str):
    """A 64-bit key of a row's content, by which later steps find the row again.

    Rows equal in ``columns`` share a key, and so get the same results.
    """
    return F.xxhash64(*[F.col(c) for c in columns])
