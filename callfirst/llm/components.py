"""Connected components of a graph whose node ids are longs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least

from callfirst.plans.scratch import stage
from callfirst.plans.skew import lookup_join


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return edges from each non-root node to the smallest node in its component, preserving connectivity."""
    nodes, node_indices = np.unique(np.concatenate([src, dst]), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(0), edges.min(0))
        while not np.array_equal(compressed_roots := roots[roots], roots):
            roots = compressed_roots
        edges = roots[edges]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def find_connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of a two-column edge list to its ``root``, the smallest node in its component.

    Alternates large-star and small-star steps (Kiveris et al., 2014), which never increase the edge count and
    converge quickly even on long paths. Minimum neighbours are aggregated, so no task collects all of a hub's edges.
    """
    endpoint_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("root")
    )
    edges_df = stage(oriented_df.filter("node != root").distinct(), "links")
    while not _is_star_forest(edges_df):
        edges_df = stage(_small_star(stage(_large_star(edges_df), "links")), "links")
    return edges_df


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours_df = edges_df.groupBy(col("node").alias("root")).agg(
        F.min("root").alias("lower")
    )
    return lookup_join(edges_df, min_neighbours_df, ["root"], "left").select(
        "node", coalesce("lower", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours_df = edges_df.groupBy("node").agg(F.min("root").alias("lowest"))
    joined_df = lookup_join(edges_df, min_neighbours_df, ["node"])
    return joined_df.selectExpr(
        "if(root = lowest, node, root) AS node", "lowest AS root"
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one edge."""
    endpoints_df = edges_df.selectExpr(
        "stack(2, node, true, root, false) AS (node, has_root)"
    )
    return (
        endpoints_df.groupBy("node")
        .agg(expr("any(has_root) AND count(*) > 1 AS unsettled"))
        .filter("unsettled")
        .isEmpty()
    )
