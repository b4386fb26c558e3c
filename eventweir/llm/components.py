"""Connected components: a task-local union-find to prune edges, and a distributed algorithm to group nodes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, greatest, least, lit, when

from eventweir.warehouse.scratch import ScratchSpace


class UnionFind:
    """Vectorized union-find over a task's nodes, indexed from 0.

    Lets a task that finds millions of edges among a few thousand near duplicates emit just one edge per node.
    """

    def __init__(self, n_nodes: int):
        self.roots = np.arange(n_nodes)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union each node in ``left`` with the node at the same index in ``right``."""
        while (is_disjoint := self.roots[left] != self.roots[right]).any():
            left = self.roots[left[is_disjoint]]
            right = self.roots[right[is_disjoint]]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def with_component_min(
    nodes: DataFrame,
    output_col: str,
    value_col: str,
    edges: DataFrame,
    scratch: ScratchSpace,
) -> DataFrame:
    """Add ``output_col``: the minimum ``value_col`` in each ``node``'s connected component, including itself."""
    components = connected_components(edges, scratch)
    component_mins = scratch.keep(
        components.join(nodes, "node")
        .groupBy("component")
        .agg(F.min(value_col).alias(output_col))
    )
    node_mins = components.join(component_mins, "component").drop("component")
    return nodes.join(node_mins, "node", "left").withColumn(
        output_col, coalesce(output_col, value_col)
    )


def connected_components(input_edges: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Label each ``node`` that has a neighbour with ``component``, the minimum node id in its connected component.

    ``input_edges`` has the columns ``node`` and ``other``. In each iteration, a node picks its smallest neighbour as
    its parent, moves its other edges to that parent and shortcuts to its grandparent (Liu and Tarjan, 2019). The
    number of iterations is logarithmic in the length of the longest path.
    """
    with ScratchSpace(input_edges.sparkSession) as temp_scratch:
        edges, changed = _materialize_edges(
            input_edges, col("node"), col("other"), lit(True), temp_scratch
        )
        while changed:
            parents = temp_scratch.keep(
                edges.groupBy("high").agg(F.min("low").alias("parent"))
            )
            with_parents = edges.join(parents, "high").join(
                parents.toDF("low", "low_parent"), "low", "left"
            )
            is_parent_edge = col("low") == col("parent")
            src = when(is_parent_edge, col("high")).otherwise(col("parent"))
            moved = ~is_parent_edge | col("low_parent").isNotNull()
            edges, changed = _materialize_edges(
                with_parents, src, coalesce("low_parent", "low"), moved, temp_scratch
            )
        roots = edges.select("low").distinct().select("low", "low")
        return scratch.keep(
            edges.select("high", "low").union(roots).toDF("node", "component")
        )


def _materialize_edges(
    df: DataFrame, src: Column, dst: Column, moved: Column, scratch: ScratchSpace
) -> tuple[DataFrame, bool]:
    """Materialize the distinct (``high``, ``low``) edges without self-loops. Return them and whether any moved."""
    endpoints = greatest(src, dst).alias("high"), least(src, dst).alias("low")
    edges = df.filter(src != dst).select(*endpoints, moved.alias("moved"))
    distinct_edges = edges.groupBy("high", "low").agg(F.max("moved").alias("moved"))
    materialized, metrics = scratch.keep_measured(
        distinct_edges, n_moved=count_if("moved")
    )
    return materialized.drop("moved"), metrics["n_moved"] > 0
