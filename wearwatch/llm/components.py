"""Connected components by randomised contraction.

Each iteration merges every node into the neighbour with the lowest hash, using a new seed each time. This shrinks any
graph, including long chains, by a constant fraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). An iteration is one group-by with partial aggregation and two salted joins, so no task has to hold
all neighbours of a high-degree node.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    min_by,
    when,
    xxhash64,
)

from wearwatch.functions.batches import to_vector
from wearwatch.llm.corpus import salted_join
from wearwatch.runtime import materialize

# Contract the graph until at most this many edges (16 bytes each) remain, then finish in a single task.
MAX_LOCAL_EDGES = 1_000


def local_connected_components(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute connected components in memory, returning the nodes and the smallest node in each one's component."""
    nodes, indices = np.unique(np.concatenate([left, right]), return_inverse=True)
    src = indices[: len(left)]
    dst = indices[len(left) :]
    parent = np.arange(len(nodes))
    while (unmerged := src != dst).any():
        src, dst = src[unmerged], dst[unmerged]
        np.minimum.at(parent, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        src, dst = parent[src], parent[dst]
    return nodes, nodes[parent]


def connected_components(
    links: DataFrame, max_local_edges: int = MAX_LOCAL_EDGES
) -> DataFrame:
    """Return (node, component) rows for an edge list with long `left` and `right` columns.

    Each component is identified by one of its nodes. Edges are undirected and may be duplicated. Nodes connected only
    to themselves or to null are omitted.
    """
    links = materialize(_deduplicate_edges(links))
    merge_maps = []
    while links.count() > max_local_edges:
        merge_maps.append(
            materialize(_choose_merge_targets(links, seed=len(merge_maps)))
        )
        links = materialize(
            _deduplicate_edges(
                _relabel_endpoint(
                    _relabel_endpoint(links, merge_maps[-1], "left"),
                    merge_maps[-1],
                    "right",
                )
            )
        )

    labels = links.groupBy().applyInArrow(
        _label_remaining_edges, "node long, component long"
    )
    for merge_map in reversed(merge_maps):
        labels = materialize(_propagate_labels(labels, merge_map.drop("count")))
    return labels


def _deduplicate_edges(links: DataFrame) -> DataFrame:
    endpoint_cols = ("left", "right")
    normalized = links.select(
        least(*endpoint_cols).alias("left"), greatest(*endpoint_cols).alias("right")
    )
    return normalized.filter(col("left") != col("right")).distinct()


def _choose_merge_targets(links: DataFrame, seed: int) -> DataFrame:
    left_if_lower = when(
        xxhash64("left", lit(seed)) < xxhash64("right", lit(seed)), col("left")
    )
    candidates = links.select(
        explode(array("left", "right")).alias("node"),
        left_if_lower.otherwise(col("right")).alias("end"),
    )
    target = min_by("end", xxhash64("end", lit(seed)))
    return candidates.groupBy("node").agg(
        target.alias("target"), count("*").alias("count")
    )


def _relabel_endpoint(
    links: DataFrame, merge_map: DataFrame, endpoint: str
) -> DataFrame:
    return (
        salted_join(links, merge_map.withColumnRenamed("node", endpoint), endpoint)
        .drop(endpoint)
        .withColumnRenamed("target", endpoint)
    )


def _propagate_labels(labels: DataFrame, merge_map: DataFrame) -> DataFrame:
    """Undo one contraction: give each node its merge target's label, or the target's id if it had no edges left."""
    targets = (
        merge_map.groupBy("target")
        .count()
        .join(labels.toDF("target", "component"), "target", "left")
    )
    targets = materialize(
        targets.withColumn("component", coalesce("component", "target"))
    )
    return salted_join(merge_map, targets, "target").select("node", "component")


def _label_remaining_edges(links: pa.Table) -> pa.Table:
    nodes, roots = local_connected_components(
        to_vector(links, "left"), to_vector(links, "right")
    )
    return pa.table({"node": nodes, "component": roots})
