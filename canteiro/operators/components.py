"""Connected components of a graph of any size, held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from canteiro.sources.tables import stored


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """For each linked node, the smallest node that can be reached from it: ``node``, ``root``.

    Links have no direction; those with a null end or from a node to itself are left
    out. Each pass ties the neighbours of a node to the smallest of them, first from the
    larger and then from the smaller side, until every node hangs on its root alone.
    The number of passes grows with the logarithm of the longest path. A node with very
    many links is never gathered in one task.
    """
    high, low = F.greatest(left, right).alias("node"), F.least(left, right).alias("root")
    tied = stored(links.where(F.col(left) != F.col(right)).select(high, low).distinct(), "links")
    while not every_node_hangs_on_a_root(tied):
        both = tied.unionByName(tied.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("least"))
        outer = both.join(smallest, "node").where("root > node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        outer = outer.distinct()
        smallest = outer.groupBy("node").agg(F.min("root").alias("least"))
        inner = outer.join(smallest, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        hung = smallest.select("node", F.col("least").alias("root"))
        tied = stored(inner.where("node <> root").unionByName(hung).distinct(), "links")
    return tied


def every_node_hangs_on_a_root(tied: DataFrame) -> bool:
    """Whether each node has one root and no root hangs on another node."""
    below = tied.select("node", F.lit(1).alias("above"), F.lit(0).alias("under"))
    roots = tied.select(F.col("root").alias("node"), F.lit(0).alias("above"), F.lit(1).alias("under"))
    ties = below.unionByName(roots).groupBy("node").agg(F.sum("above").alias("above"), F.max("under").alias("under"))
    return ties.where("above > 1 OR above + under > 1").isEmpty()
