"""Connected components of a distributed set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telcoscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Label every node of ``links(a, b)`` with the smallest node that it reaches: ``(node, label)``.

    Each pass hangs the neighbours of a node under their smallest member, first the larger
    ones and then the smaller ones, until every component is a star around its smallest
    node; the number of passes grows with the logarithm of the longest chain.  Passes are
    stored, so a lost executor costs one of them.  A node with many links is only ever
    counted by a partial minimum and joined, never gathered.  Links of a node to itself
    and repeated links do no harm; nodes without links do not appear.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("v"), F.least("a", "b").alias("u"))
                   .distinct(), "component_links")
    before = None
    while True:
        size = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if size == before:
            break
        before = size
        both = edges.union(edges.select(F.col("u").alias("v"), F.col("v").alias("u")))
        least = both.groupBy("v").agg(F.least(F.min("u"), F.col("v")).alias("m"))
        # Larger neighbours of each node move under the node's smallest neighbour.
        large = (edges.select(F.col("u").alias("n"), F.col("v").alias("far")).join(least.withColumnRenamed("v", "n"), "n")
                 .select(F.col("far").alias("v"), F.col("m").alias("u")).distinct())
        # Then each node and its smaller neighbours move under the smallest of those.
        small = large.groupBy("v").agg(F.min("u").alias("m"))
        moved = large.join(small, "v").select(F.col("u").alias("v"), F.col("m").alias("u"))
        edges = stored(moved.union(small.select("v", F.col("m").alias("u"))).where("u <> v").distinct(), "component_links")
    nodes = edges.select(F.col("v").alias("node"), F.col("u").alias("label"))
    return nodes.union(edges.select(F.col("u").alias("node"), F.col("u").alias("label")).distinct())
