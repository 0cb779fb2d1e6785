"""Connected components of a graph given as an edge table or as groups.

Each round points every node's larger neighbours, then every node and its
smaller neighbours, at the smallest node seen.  The graph shrinks to stars in
about log(n) rounds however long its chains are.  A node with many neighbours
is reduced by a partial aggregation, never gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.sources.storage import new_path, publish


def _pointed(edges: DataFrame) -> DataFrame:
    return edges.where("node <> root").distinct()


def components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` from edges ``(a, b)``: the smallest node of each
    node's component, for all nodes but the roots."""
    spark = edges.sparkSession
    stars = _pointed(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root")))
    stars = publish(stars, new_path(spark, "components"))
    before = None
    while True:
        mark = tuple(stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first())
        if mark == before or not mark[0]:
            return stars
        before = mark
        both = stars.unionAll(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("low")).withColumn("low", F.least("node", "low"))
        large = _pointed(both.where("root > node").join(least, "node").select(F.col("root").alias("node"),
                                                                                F.col("low").alias("root")))
        large = publish(large, new_path(spark, "components"))
        low = large.groupBy("node").agg(F.min("root").alias("low"))
        small = large.join(low, "node")
        small = small.select(F.col("root").alias("node"), F.col("low").alias("root")).unionAll(
            low.select("node", F.col("low").alias("root")))
        stars = publish(_pointed(small), new_path(spark, "components"))


def connected_components(nodes: DataFrame, memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """``(node, component)`` for records that are connected when they share a
    group; the component is its smallest node.

    ``memberships`` has a row for each record and group.  All members of a group
    are linked to its smallest one, so a group of a million records has a million
    links and no pairs.
    """
    links = memberships.select(F.col(node).alias("a"), F.col(group).alias("group")).where("group is not null").distinct()
    lowest = links.groupBy("group").agg(F.min("a").alias("b"))
    roots = components(links.join(lowest, "group").select("a", "b"))
    return nodes.select(F.col(node).alias("node")).distinct().join(roots, "node", "left").select(
        F.col("node").alias(node), F.coalesce("root", "node").alias("component"))
