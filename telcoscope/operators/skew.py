"""Fact-to-dimension joins that split hot keys.

When a fact table cannot be aggregated before its join (per-row values are needed, as
for quantiles), a single key owning a large share of the rows would land in one join
task.  ``hot_key_join`` finds the keys holding at least ``hot_share`` of the fact rows
with a partial-aggregated count of the key column alone.  By construction there are at
most ``1 / hot_share`` of them, so their few dimension rows are broadcast to every task
holding hot fact rows, wherever those rows are.  The remaining rows, where no key
exceeds that share, take the ordinary shuffled join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def hot_keys(facts: DataFrame, key: str, hot_share: float = 0.01) -> list:
    """Keys holding at least ``hot_share`` of the rows (at most ``1 / hot_share`` keys)."""
    counts = facts.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = facts.agg(F.count(F.lit(1))).scalar()
    return [r[0] for r in counts.where(F.col("n") >= F.lit(hot_share) * total).select(key).collect()]


def hot_key_join(facts: DataFrame, dimension: DataFrame, key: str, how: str = "inner",
                 hot_share: float = 0.01) -> DataFrame:
    """``facts.join(dimension, key, how)`` with hot keys joined against a broadcast slice.

    ``dimension`` must have one row per key.  Supported ``how``: inner, left.
    """
    hot = hot_keys(facts, key, hot_share)
    if not hot:
        return facts.join(dimension, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = facts.where(is_hot).join(F.broadcast(dimension.where(is_hot)), key, how)
    rest = facts.where(~is_hot | F.col(key).isNull()).join(dimension.where(~is_hot), key, how)
    return hot_part.unionByName(rest)
