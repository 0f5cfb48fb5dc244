"""Connected components using alternating large-star and small-star steps.

Based on Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce
and Beyond" (2014). Each step is an aggregation and a join, so no task holds a node's full adjacency
list in memory.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barwright.llm.common.groups import aggregate_by_key
from barwright.runtime.scratch import checkpointed


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` must have two columns of the same orderable type. Edges are undirected. Self-loops,
    duplicate edges and edges with a null endpoint are ignored.
    """
    endpoints = [F.col(name) for name in ("one", "other")]
    oriented = edges.toDF("one", "other").filter(endpoints[0] != endpoints[1])
    oriented = oriented.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    while True:
        oriented = checkpointed(oriented.distinct())
        symmetric = oriented.union(oriented.select("neighbour", "node"))
        min_neighbours = checkpointed(
            symmetric.groupBy("node").agg(
                F.least(F.min("neighbour"), "node").alias("lowest"),
                F.count("*").alias("degree"),
            )
        )
        # Converged to a star forest once every node with a smaller neighbour has degree 1.
        if not min_neighbours.filter("lowest < node AND degree > 1").count():
            return oriented.toDF("node", "root")
        oriented = _small_star(_large_star(oriented, min_neighbours))


def _large_star(edges: DataFrame, min_neighbours: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    reversed_edges = edges.toDF("larger", "node")
    return (
        reversed_edges.join(min_neighbours, "node")
        .select("larger", "lowest")
        .toDF("node", "neighbour")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = aggregate_by_key(edges, "node", F.min("neighbour").alias("lowest"))
    source = F.expr("if(neighbour = lowest, node, neighbour)")
    return (
        edges.join(min_neighbours, "node")
        .select(source, "lowest")
        .toDF("node", "neighbour")
    )
