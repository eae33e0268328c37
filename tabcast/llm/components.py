"""Cluster near duplicates using connected components.

Each task first reduces the edges it finds to a spanning forest, so a dense cluster needs one edge
per node. Spark then contracts the graph until no edges remain, following Łącki, Mirrokni and
Włodarczyk, "Connected components at scale via local contractions" (2018). Each iteration computes
node degrees and salts the edges of high-degree nodes to avoid skewed joins.
"""

from __future__ import annotations

from contextlib import ExitStack

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from tabcast.llm.frames import salted_left_join
from tabcast.llm.hot_keys import ROWS_PER_SALT, HotKeys
from tabcast.sources.scratch import materialize, temporary_table


class UnionFind:
    """Disjoint-set structure that tracks the components of ``size`` nodes within a single task."""

    def __init__(self, size: int):
        self.roots = np.arange(size)

    def link(self, left: np.ndarray, right: np.ndarray) -> None:
        """Union ``left[i]`` and ``right[i]``, pointing each node at its component's lowest index."""
        while True:
            left, right = self.roots[left], self.roots[right]
            is_disjoint = left != right
            if not is_disjoint.any():
                return
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self.roots, np.maximum(left, right), np.minimum(left, right))
            while not np.array_equal(
                grandparents := self.roots[self.roots], self.roots
            ):
                self.roots = grandparents


def connected_components(
    nodes: DataFrame, raw_edges: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Add ``component_id``, the smallest ``id`` in each node's component (its own if isolated).

    ``nodes`` has a unique bigint ``node`` and an ``id``. ``raw_edges`` has endpoints ``a`` and
    ``b``; direction, duplicates and self-loops are ignored. The iteration count is logarithmic in
    component size, regardless of topology. A node's edges are joined in salt buckets of about
    ``rows_per_salt`` rows, which does not affect the result.
    """
    with ExitStack() as stack:
        edges = stack.enter_context(temporary_table(_canonicalize_edges(raw_edges)))
        contractions = []
        while not edges.isEmpty():
            labels, hot_keys = _propagate_labels(
                edges, len(contractions), rows_per_salt
            )
            labels = stack.enter_context(temporary_table(labels))
            edges = stack.enter_context(
                temporary_table(_contract_edges(edges, labels, hot_keys))
            )
            contractions.append(labels)
        if not contractions:
            return nodes.withColumn("component_id", col("id"))
        final_labels = _compose_labels(contractions, rows_per_salt)
        members = materialize(final_labels.join(nodes.select("node", "id"), "node"))
    min_ids = members.groupBy("label").agg(F.min("id").alias("component_id"))
    components = salted_left_join(members, min_ids, "label", "node").select(
        "node", "component_id"
    )
    joined = nodes.join(components, "node", "left")
    return joined.withColumn("component_id", coalesce("component_id", "id"))


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return ordered.filter(col("a") != col("b")).distinct()


def _propagate_labels(
    edges: DataFrame, seed: int, rows_per_salt: int
) -> tuple[DataFrame, HotKeys]:
    """Label each node with the node of lowest seeded hash within two hops; also return hot keys."""
    min_label = min_by("label", xxhash64(lit(seed), "label")).alias("label")
    pairs = edges.selectExpr("stack(4, a, a, a, b, b, a, b, b) AS (node, neighbour)")
    one_hop = (
        pairs.toDF("node", "label")
        .groupBy("node")
        .agg(min_label, count("*").alias("ends"))
    )
    one_hop = materialize(one_hop)
    hot_keys = HotKeys.among(one_hop.select("node", expr("ends DIV 2")), rows_per_salt)
    labels = one_hop.select(col("node").alias("neighbour"), "label")
    # Drop self-loops: their rows are identical, so salting cannot spread them across partitions.
    adjacency = pairs.filter(col("node") != col("neighbour"))
    return (
        hot_keys.lookup(adjacency, labels, "neighbour", "node")
        .groupBy("node")
        .agg(min_label),
        hot_keys,
    )


def _contract_edges(
    edges: DataFrame, labels: DataFrame, hot_keys: HotKeys
) -> DataFrame:
    a_labeled = hot_keys.lookup(edges, labels.toDF("a", "new_a"), "a", "b")
    labeled = hot_keys.lookup(a_labeled, labels.toDF("b", "new_b"), "b", "a")
    return _canonicalize_edges(
        labeled.select(col("new_a").alias("a"), col("new_b").alias("b"))
    )


def _compose_labels(contractions: list[DataFrame], rows_per_salt: int) -> DataFrame:
    """Resolve each original node's final label, joining in reverse from the smallest table."""
    *earlier_contractions, final_labels = contractions
    for labels in reversed(earlier_contractions):
        hot_keys = HotKeys.among(labels.groupBy("label").count(), rows_per_salt)
        joined = hot_keys.lookup(
            labels, final_labels.toDF("label", "final"), "label", "node"
        )
        final_labels = joined.select("node", coalesce("final", "label").alias("label"))
    return final_labels
