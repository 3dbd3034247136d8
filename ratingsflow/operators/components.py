"""Connected components of a graph given as a ``(left, right)`` edge list."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least

from ratingsflow.functions.batches import rebatch_by_key
from ratingsflow.operators.joins import join_skewed
from ratingsflow.runtime import stage

_LINK_BATCH_SIZE = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for each node linked to another, where ``component`` is the smallest reachable node.

    Each edge is directed from a node to a smaller parent. Two steps alternate until every component is a star (Kiveris
    et al., 2014): merging the parents of each node, and pointer jumping to its grandparent. The number of iterations
    is logarithmic in the size of the largest component, and no component has to fit in a single task.
    """
    directed_edges = edges.select(
        greatest("left", "right").alias("node"), least("left", "right").alias("parent")
    )
    forest = _contract_partitions(directed_edges.where(col("node") != col("parent")))
    while True:
        forest = stage(_contract_partitions(forest.repartition("node")))
        unconverged = stage(_find_unconverged_nodes(forest))
        if unconverged.isEmpty():
            roots = forest.select(col("parent").alias("node"), "parent").distinct()
            return forest.unionByName(roots).withColumnRenamed("parent", "component")
        with_grandparents = join_skewed(forest, unconverged, "parent", "left")
        forest = with_grandparents.select(
            "node", coalesce("grandparent", "parent").alias("parent")
        )


def _contract_partitions(forest: DataFrame) -> DataFrame:
    """Contract each partition's edges into stars, so that a high-degree node keeps only one edge per star."""

    def contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for edges in rebatch_by_key(batches, "node", _LINK_BATCH_SIZE):
            nodes, parents = build_spanning_forest(
                edges["node"].to_numpy(), edges["parent"].to_numpy()
            )
            yield pa.record_batch({"node": nodes, "parent": parents})

    return forest.sortWithinPartitions("node").mapInArrow(
        contract_batches, "node bigint, parent bigint"
    )


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return the non-root nodes that appear in more than one edge, each with its smallest parent."""
    as_child = forest.select(
        col("node").alias("parent"), col("parent").alias("grandparent")
    )
    edges_by_node = as_child.unionByName(
        forest.select("parent"), allowMissingColumns=True
    ).groupBy("parent")
    node_stats = edges_by_node.agg(
        F.min("grandparent").alias("grandparent"), count("*").alias("links")
    )
    return node_stats.where(col("grandparent").isNotNull() & (col("links") > 1)).drop(
        "links"
    )


def build_spanning_forest(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge list with the same connectivity, linking each node to the smallest in its component."""
    codes, node_ids = pd.factorize(
        np.concatenate([left, right], dtype=np.int64), sort=True
    )
    left, right, labels = (
        codes[: len(left)],
        codes[len(left) :],
        np.arange(len(node_ids)),
    )
    while (unmerged := labels[left] != labels[right]).any():
        left = labels[left[unmerged]]
        right = labels[right[unmerged]]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := labels[labels]) != labels).any():
            labels = grandparents
    non_root = labels != np.arange(len(node_ids))
    return node_ids[non_root], node_ids[labels[non_root]]
