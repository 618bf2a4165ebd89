"""Connected components: union-find within a task, and hooking and shortcutting across the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from holdfast.operators.joins import lookup_join
from holdfast.session import materialize


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge linked components in place. On entry and exit, `roots` maps each node to its component's smallest node."""
    while (is_unmerged := roots[left] != roots[right]).any():
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root `node` in the graph with its `root`, the smallest node in its component.

    Each edge points from a `node` to a smaller `target`. In each iteration, a node takes its smallest target as parent.
    That edge is redirected to the grandparent, and its other edges move to the parents of both endpoints (Liu and
    Tarjan 2019). The edge count never grows, and even a chain converges in a logarithmic number of iterations.
    """
    edges = materialize(edges.distinct())
    while True:
        parents = materialize(
            edges.groupBy("node").agg(F.min("target").alias("parent"))
        )
        with_parents = lookup_join(edges, parents, ["node"], "inner")
        with_parents = lookup_join(
            with_parents, parents.toDF("target", "onward"), ["target"], "left"
        )
        new_src = F.when(F.col("target") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        new_dst = F.coalesce("onward", "target")
        progress = Observation()
        edges = materialize(
            with_parents.filter(new_src != new_dst)
            .groupBy(
                F.greatest(new_src, new_dst).alias("node"),
                F.least(new_src, new_dst).alias("target"),
            )
            .agg(
                F.bool_or(
                    (new_src != F.col("node")) | (new_dst != F.col("target"))
                ).alias("has_moved")
            )
            .observe(progress, F.count_if("has_moved").alias("moved"))
        ).drop("has_moved")
        if not progress.get["moved"]:
            return edges.toDF("node", "root")
