"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014).

Each step only aggregates a minimum per node and joins it back, so adjacency lists are never
collected. The number of iterations grows logarithmically with path length.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marginbook.operators.joins import LookupTable
from marginbook.sources.scratch import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node (``root``).

    Roots and isolated nodes are omitted from the result.
    """
    edges = materialize(_canonicalize_edges(edge_list))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges.toDF("node", "root")


def _canonicalize_edges(edge_list: DataFrame) -> DataFrame:
    """Direct each edge from ``node`` to a smaller ``neighbour``; drop self-loops and duplicates."""
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("neighbour")
    )
    return edges.where("node != neighbour").distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    min_neighbours = edges.groupBy("node").agg(
        F.least("node", F.min("neighbour")).alias("least")
    )
    return LookupTable(min_neighbours).join_to(edges, ["node"])


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and all its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where(
        "neighbour > node"
    )
    return _canonicalize_edges(larger_neighbours.select("neighbour", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    return _canonicalize_edges(
        _with_min_neighbour(edges).select(
            F.explode(F.array("node", "neighbour")), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    edges_by_node = _symmetrize_edges(edges).groupBy("node")
    node_stats = edges_by_node.agg(
        F.count("*").alias("edges"), F.min("neighbour").alias("least")
    )
    return node_stats.where("least < node AND edges > 1").isEmpty()
