"""Totals over a tree that is given by each node's parent."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.operators.partitioning import materialize


def nodes_above(parents: DataFrame, node: str, parent: str) -> DataFrame:
    """Every node with each node above it (``above``), at any depth, once. In a loop, nodes
    are above each other and themselves. Each pass doubles the depth that is covered, so
    a tree of depth d takes about log2(d) passes."""
    pairs = materialize(parents.where(F.col(parent).isNotNull()).select(node, F.col(parent).alias("above")).distinct())
    known = pairs.count()
    while True:
        higher = pairs.select(F.col(node).alias("above"), F.col("above").alias("_higher"))
        further = pairs.join(higher, "above").select(node, F.col("_higher").alias("above"))
        pairs = materialize(pairs.union(further).distinct())
        found = pairs.count()
        if found == known:
            return pairs
        known = found


def tree_totals(parents: DataFrame, amounts: DataFrame, node: str, parent: str, amount: str,
                own: str = "own", total: str = "total") -> DataFrame:
    """Per node its parent, its ``own`` amount and the ``total`` of itself and all nodes below.
    ``parents`` has one row per node and ``amounts`` any number. Nodes that only occur as a
    parent or in ``amounts`` have no parent of their own."""
    sums = materialize(amounts.groupBy(node).agg(F.sum(amount).alias(own)))
    named = parents.select(node, parent)
    others = (parents.select(F.col(parent).alias(node)).union(sums.select(node)).where(F.col(node).isNotNull())
              .distinct().join(named, node, "left_anti"))
    nodes = named.unionByName(others.withColumn(parent, F.lit(None).cast(parents.schema[parent].dataType)))
    above = nodes_above(parents, node, parent).where(F.col("above") != F.col(node))
    below = above.join(sums, node).groupBy(F.col("above").alias(node)).agg(F.sum(own).alias("_below"))
    return (nodes.join(sums, node, "left").join(below, node, "left")
            .select(node, parent, F.coalesce(own, F.lit(0)).alias(own),
                    (F.coalesce(own, F.lit(0)) + F.coalesce("_below", F.lit(0))).alias(total)))
