"""Distributed connected components for graphs too large for a single machine."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, isnotnull, least, lit, when

from tidemark.scratch import checkpoint_to_scratch


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union task-local node pairs in place. ``roots`` maps each node to its set's smallest node."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _with_min_parent(edges: DataFrame) -> DataFrame:
    distinct_edges = edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))
    min_parent = F.min("parent").over(Window.partitionBy("node"))
    return checkpoint_to_scratch(distinct_edges.withColumn("least", min_parent))


def _rewire_edges(edges: DataFrame) -> DataFrame:
    """Link each node and its other parents to its minimum parent, or to that parent's minimum."""
    is_min_parent = col("parent") == col("least")
    rewired_edges = edges.select(
        when(is_min_parent, col("node")).otherwise(col("parent")).alias("node"),
        "least",
        (~is_min_parent).alias("moved"),
    )
    grandparents = edges.filter(is_min_parent).select(
        col("node").alias("least"), "parent"
    )
    return rewired_edges.join(
        grandparents.hint("shuffle_merge"), "least", "left"
    ).select(
        "node",
        coalesce("parent", "least").alias("parent"),
        (col("moved") | isnotnull("parent")).alias("moved"),
    )


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in the ``left``/``right`` pairs to ``root``, its component's smallest node.

    Root nodes have no output row. Edges point from larger to smaller nodes and are rewired until
    they form stars, similar to the small-star and large-star steps of Kiveris et al. (2014). Each
    iteration roughly halves every path and never adds an edge. Edges are grouped only by their
    larger endpoint, so the centre of a very large star is just a skewed join key, whose rows Spark
    can split across tasks.
    """
    edges = _with_min_parent(
        pairs.filter(col("left") != col("right")).select(
            greatest("left", "right").alias("node"),
            least("left", "right").alias("parent"),
            lit(True).alias("moved"),
        )
    )
    while edges.filter("moved").count():
        edges = _with_min_parent(_rewire_edges(edges))
    return edges.select("node", col("parent").alias("root"))
