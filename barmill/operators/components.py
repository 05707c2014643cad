"""Connected components of a graph, computed by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size, even for a long chain.
"""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from barmill.operators.joins import join_lookup
from barmill.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to the smallest node in its component.

    That smallest node, the ``root``, has no row of its own.
    """
    edges = _orient_edges(edge_list)
    while not _is_star_forest(edges):
        edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def find_component_roots(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest node in each node's component, given in-memory ``src``-``dst`` edges."""
    roots = np.arange(num_nodes)
    while not np.array_equal(roots[src], roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        np.minimum.at(roots, dst, roots[src])
        roots = roots[roots]
    return roots


def _orient_edges(edges: DataFrame) -> DataFrame:
    """Return distinct edges from the larger ``node`` to the smaller ``neighbour``, without loops."""
    non_loop_edges = edges.toDF("a", "b").filter("a != b")
    return materialize(
        non_loop_edges.selectExpr(
            "greatest(a, b) AS node", "least(a, b) AS neighbour"
        ).distinct()
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("neighbour", "node"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has no other neighbour."""
    return (
        _aggregate_neighbourhoods(_symmetrize_edges(edges))
        .filter("lowest < node AND degree > 1")
        .isEmpty()
    )


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(
        expr("least(min(neighbour), node) AS lowest"), expr("count(*) AS degree")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    symmetric = _symmetrize_edges(edges)
    joined = join_lookup(
        symmetric.filter("neighbour > node"),
        _aggregate_neighbourhoods(symmetric),
        ["node"],
        "degree",
    )
    return _orient_edges(joined.select("neighbour", "lowest"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _aggregate_neighbourhoods(edges), ["node"], "degree")
    return _orient_edges(
        joined.selectExpr("IF(neighbour = lowest, node, neighbour)", "lowest")
    )
