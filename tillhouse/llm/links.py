"""Connected components: each task reduces its edges to a spanning forest, then Spark merges the components."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import lookup
from tillhouse.sources.scratch import materialize

EDGE_SCHEMA = "left long, right long"


def min_doc_id_per_component(
    node_docs: DataFrame, edges: DataFrame, scratch_dir: str
) -> DataFrame:
    """Return each `node` with `least_id`, the minimum `doc_id` in its connected component.

    Isolated nodes with only one row are omitted.

    Args:
        node_docs: `node` and `doc_id`, with any number of rows per node.
        edges: Node pairs in columns `left` and `right`.
    """
    nodes = node_docs.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("copies")
    )
    components = connected_components(edges, "left", "right")
    components = components.union(
        components.select("component").distinct().select("component", "component")
    )
    members = nodes.join(components, "node", "left").where(
        "copies > 1 OR component IS NOT NULL"
    )
    members = materialize(members, scratch_dir)
    connected = members.where("component IS NOT NULL")
    min_ids = connected.groupBy("component").agg(F.min("first_id").alias("least_id"))
    isolated = members.where("component IS NULL").select("node", "first_id")
    return (
        lookup(connected, min_ids, ["component"])
        .select("node", "least_id")
        .union(isolated)
    )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Merge edges in place into the union-find array `roots`, which maps each index to its component's minimum."""
    while (unmerged := roots[left] != roots[right]).any():
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def spanning_edges(nodes: np.ndarray, roots: np.ndarray) -> pa.RecordBatch:
    """Return an edge from each non-root node to its root, preserving the components in `roots`."""
    is_non_root = nodes != nodes[roots]
    return pa.record_batch(
        {
            "left": nodes[is_non_root].view(np.int64),
            "right": nodes[roots[is_non_root]].view(np.int64),
        }
    )
