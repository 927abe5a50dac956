"""Connected components of an undirected graph given as an edge list.

See Kiveris, Lattanzi, Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond" (2014).
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least

from weekahead.llm.groups import with_group_aggregates
from weekahead.sources.storage import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``id`` in a two-column edge list to its ``component``, the minimum reachable id.

    The minimum id of each component gets no row. Large-star and small-star steps alternate until
    the graph is a star forest. They never increase the edge count, and each pair of steps ends in
    a reliable checkpoint.
    """
    endpoint_cols = links.columns
    edges = links.select(
        greatest(*endpoint_cols).alias("id"), least(*endpoint_cols).alias("component")
    )
    edges = materialize(edges.filter("id != component").distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def local_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum reachable node for nodes ``0 .. n_nodes - 1`` of an in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        left, right = roots[left], roots[right]
        is_unmerged = left != right
        left = left[is_unmerged]
        right = right[is_unmerged]
    return roots


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr(
        "stack(2, id, component, component, id) AS (node, neighbour)"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one neighbour."""
    is_inner = (count("*") > 1) & (F.min("neighbour") < col("node"))
    nodes = _symmetrize_edges(edges).groupBy("node").agg(is_inner.alias("is_inner"))
    return nodes.filter("is_inner").count() == 0


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency = with_group_aggregates(
        _symmetrize_edges(edges), ["node"], "neighbour", smallest=F.min("neighbour")
    )
    larger_neighbours = adjacency.filter("neighbour > node")
    return larger_neighbours.selectExpr(
        "neighbour AS id", "least(node, smallest) AS component"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to their minimum."""
    adjacency = with_group_aggregates(
        edges, ["id"], "component", smallest=F.min("component")
    )
    id_expr = "if(component = smallest, id, component) AS id"
    return adjacency.selectExpr(id_expr, "smallest AS component").distinct()
