"""Consecutive ranks over a whole table without moving it to one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from telcoscope.session import shared_root


def with_rank(ordered: DataFrame, name: str) -> DataFrame:
    """Add ``name``, 1 to n in the sort order of ``ordered``.

    The sorted rows are pinned with a reliable checkpoint in the session's shared folder, so
    both passes see the same partitions.  A row's rank is the number of rows in earlier
    partitions plus its position in its own; there is one offset per partition.
    """
    shared_root(ordered.sparkSession)
    pinned = (ordered.withColumn("_part", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id())
              .checkpoint())
    sizes = pinned.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_part", (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    position = F.col("_pos") - F.shiftleft(F.col("_part").cast("bigint"), 33)
    return (pinned.join(offsets, "_part")
            .select(*ordered.columns, (F.col("_offset") + position + F.lit(1)).cast("bigint").alias(name)))
