"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storeledger.session import frozen


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``edges`` (long columns ``node, root``,
    in either direction) that is not the smallest of its component; ``root`` is
    that smallest node.

    Edges are turned into stars by alternately linking each node's larger
    neighbours, then its smaller ones, to the smallest neighbour; the number of
    rounds grows with the logarithm of the component size and no neighbourhood
    is ever gathered in one place."""
    node, root = F.col("node"), F.col("root")
    stars = frozen(
        edges.where(node != root).select(F.greatest(node, root).alias("node"), F.least(node, root).alias("root")).distinct()
    )
    state = None
    while True:
        found = stars.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "root"))).first()
        if found == state or not found[0]:
            return stars
        state = found
        both = stars.union(stars.select(root, node))
        smallest = both.groupBy("node").agg(F.least(F.min("root"), F.first("node")).alias("low"))
        linked = (
            both.join(smallest, "node").where(root > node).select(root.alias("node"), F.col("low").alias("root")).distinct()
        )
        smallest = linked.groupBy("node").agg(F.min("root").alias("low"))
        moved = linked.join(smallest, "node").where(root != F.col("low")).select(root.alias("node"), F.col("low").alias("root"))
        stars = frozen(moved.union(smallest).distinct())
