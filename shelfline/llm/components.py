"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit

from shelfline.operators.frames import salted_join
from shelfline.sources.storage import materialized


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union each `left`/`right` pair in place, compressing paths so every index points to the minimum of its set."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents


def _with_min_neighbour(edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum of each node and its parents as `lowest`, and the edges joined with that minimum.

    The join is salted to handle skew from high-degree nodes.
    """
    min_neighbours = edges.groupBy("node").agg(
        least("node", F.min("parent")).alias("lowest")
    )
    return min_neighbours, salted_join(
        edges, min_neighbours, ["node"], salt_by="parent"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood."""
    _, joined = _with_min_neighbour(edges.union(edges.select("parent", "node")))
    return (
        joined.filter(col("parent") > col("node"))
        .select("parent", "lowest")
        .toDF("node", "parent")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours, joined = _with_min_neighbour(edges)
    neighbour_edges = joined.filter(col("parent") > col("lowest")).select(
        "parent", "lowest"
    )
    return min_neighbours.union(neighbour_edges).toDF("node", "parent").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple parents, or both a parent and a child."""
    endpoints = edges.select("node", lit(1).alias("upward")).union(
        edges.select("parent", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("upward").alias("parents"), count("*").alias("links")
    )
    return degrees.filter((col("parents") > 0) & (col("links") > 1)).isEmpty()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    Runs until convergence, with an iteration count logarithmic in the length of the longest path. Each iteration is
    materialized to shared storage, so losing an executor costs at most one iteration.
    """
    endpoint_cols = edges.columns
    edges = edges.select(
        greatest(*endpoint_cols).alias("node"), least(*endpoint_cols).alias("parent")
    )
    edges = materialized(edges.filter(col("node") > col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialized(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")
