"""Distributed connected components for graphs too large for a single machine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyworks.llm.common.tasks import Batches, map_batches, to_numpy_columns
from tallyworks.operators.joins import join_lookup
from tallyworks.sources.scratch import Scratch

EDGE_SCHEMA = "node long, other long"


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Label each non-isolated ``node`` with the smallest node id in its ``component``.

    ``edges_df`` must match ``EDGE_SCHEMA`` and contain no nulls. Each iteration rewires every edge
    to the smallest neighbours of its endpoints, and tasks merge their local edges into stars. This
    roughly halves every path, until each component is a single star. Adjacency lists are never
    collected, so a component may contain any fraction of the nodes.
    """
    stars_df = scratch.store(
        map_batches(edges_df.select("node", "other"), _merge_into_stars, EDGE_SCHEMA)
    )
    while True:
        # Add a self-loop to each target node. Every node then has a single target if and only if
        # no node points to two others and no node is both a source and a target.
        pointers_df = stars_df.union(stars_df.select("other", "other"))
        min_neighbour = F.min("other").alias("component")
        is_converged = (F.min("other") == F.max("other")).alias("settled")
        labels_df = scratch.store(
            pointers_df.groupBy("node").agg(min_neighbour, is_converged)
        )
        if labels_df.filter(~F.col("settled")).isEmpty():
            scratch.release(stars_df)
            return labels_df.drop("settled")

        # In-degree can be skewed, but each node has at most one outgoing edge per batch.
        targets_df = labels_df.select(
            F.col("node").alias("other"), F.col("component").alias("target")
        )
        rewired_df = join_lookup(stars_df, targets_df, ["other"]).join(
            labels_df.drop("settled"), "node"
        )
        merged_df = scratch.store(
            map_batches(rewired_df.drop("other"), _merge_into_stars, EDGE_SCHEMA)
        )
        scratch.release(stars_df, labels_df)
        stars_df = merged_df


def _merge_into_stars(batches: Batches) -> Batches:
    """Link each node to the smallest node reachable in its batch. A row connects all its nodes."""
    for batch in batches:
        endpoints = np.stack(to_numpy_columns(batch, *batch.schema.names))
        nodes, node_indices = np.unique(endpoints, return_inverse=True)
        roots = nodes[
            _find_component_roots(len(nodes), node_indices.reshape(endpoints.shape))
        ]
        yield pa.record_batch(
            {"node": nodes[nodes != roots], "other": roots[nodes != roots]}
        )


def _find_component_roots(num_nodes: int, endpoints: np.ndarray) -> np.ndarray:
    parents = np.arange(num_nodes)
    while (endpoints != endpoints[0]).any():
        np.minimum.at(
            parents, endpoints.ravel(), np.tile(endpoints.min(axis=0), len(endpoints))
        )
        while (parents[parents] != parents).any():
            parents = parents[parents]
        endpoints = parents[endpoints]
    return parents
