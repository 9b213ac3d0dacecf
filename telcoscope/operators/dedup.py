"""Removal of repeated deliveries.

Usage records and bills may be delivered more than once; a repeat is an exact copy
carrying the same record id.  Reports count each id once.  Because copies are
identical, de-duplicating the columns a report needs is a plain ``distinct`` over
(id, columns): a hash aggregation keyed by a near-unique id, so it spreads evenly
whatever the customer skew.  A task holds all ids of its part in memory, so large tables
are first dealt by id into parts of bounded size.  Filters on the kept columns are pushed
below both into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def one_per_key(df: DataFrame, key: str, *columns: str) -> DataFrame:
    """One row per ``key`` (repeats being exact copies), projected to ``key`` and ``columns``."""
    cols = [key] + [c for c in columns if c != key] if columns else df.columns
    parts = -(-df.count() // ROWS_PER_TASK)
    if parts < 2:
        return df.select(*cols).distinct()
    return df.select(*cols).repartition(max(parts, df.sparkSession.sparkContext.defaultParallelism), key).distinct()
