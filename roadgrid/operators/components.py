"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadgrid.sources.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """Label the nodes of `links` (a, b: long) with their component.

    Returns (node, component), one row per node that has a link to another;
    equal `component` values mean connected, the values say nothing else.

    Each round merges every node into the smallest of its neighbours and
    itself, and goes on with the links between merged nodes. Node names are
    hashed from round to round (xxhash64 maps longs one to one), so the
    smallest neighbour is a random one and chains shrink too. A hub with many
    links costs no more than its links: the minimum is combined before the
    shuffle, and the joins have plain shuffles on both sides, which adaptive
    execution splits where one key is frequent.
    """
    ordered = lambda a, b: [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]
    edges = saved(links.select(*ordered("a", "b")).where("a <> b").distinct())
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct()
    labels = labels.select("node", F.col("node").alias("component"))
    while not edges.isEmpty():
        both = edges.union(edges.select("b", "a"))
        merged = saved(
            both.groupBy("a").agg(F.min("b").alias("low"))
            .select(F.xxhash64("a").alias("key"), F.xxhash64(F.least("a", "low")).alias("into"))
        )
        ends = [merged.select(F.col("key").alias(f"key_{x}"), F.col("into").alias(f"into_{x}")) for x in "ab"]
        edges = saved(
            edges.select(F.xxhash64("a").alias("key_a"), F.xxhash64("b").alias("key_b"))
            .join(ends[0], "key_a").join(ends[1], "key_b")
            .select(*ordered("into_a", "into_b")).where("a <> b").distinct()
        )
        labels = (
            labels.select("node", F.xxhash64("component").alias("key"))
            .join(merged, "key", "left")
            .select("node", F.coalesce("into", "key").alias("component"))
        )
    return labels
