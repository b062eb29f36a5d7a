"""Connected components of a distributed graph."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_set,
    explode,
    min_by,
)

from copydesk.llm import arrays, frames
from copydesk.operators.sizing import lookup_join

_EDGE_BATCH_SIZE = 1_000_000


def find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node ID for each node of a zero-indexed, in-memory graph."""
    roots = np.arange(n_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        left, right = roots[left], roots[right]
        roots_differ = left != right
        left = left[roots_differ]
        right = right[roots_differ]
    return roots


def _contract_edges(edges: list[pa.RecordBatch]) -> pa.RecordBatch:
    endpoints = np.concatenate(
        [batch[side].to_numpy() for side in (0, 1) for batch in edges]
    )
    ranks, first_indices, local_ids = np.unique(
        arrays.mix64(endpoints).view(np.int64), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    roots = find_component_roots(len(ranks), *local_ids.reshape(2, -1))
    return pa.record_batch({"node": nodes, "root": nodes[roots], "rank": ranks[roots]})


def _contract_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _EDGE_BATCH_SIZE:
            yield _contract_edges(buffer)
            buffer = []
    if buffer:
        yield _contract_edges(buffer)


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every endpoint in ``edges`` (two bigint columns).

    Each component is identified by one of its nodes. Each task contracts its edges into stars, and
    stars that share a node become the edges of the next, smaller iteration. Nodes are ranked by
    hash, so even a long chain converges in a logarithmic number of iterations. Regardless of its
    degree, a node collects only one root per edge batch. Each iteration is materialized in the
    shared directory.
    """
    stars = edges.mapInArrow(
        _contract_partition, "node bigint, root bigint, rank bigint"
    )
    node_roots = frames.settle(
        stars.groupBy("node").agg(
            min_by("root", "rank").alias("component"),
            collect_set("root").alias("roots"),
        )
    )
    labels = node_roots.select("node", "component")
    root_edges = node_roots.select(
        explode(array_remove("roots", col("component"))), "component"
    )
    if root_edges.isEmpty():
        return labels
    merged = connected_components(root_edges).toDF("component", "merged")
    component_sizes = (
        labels.groupBy("component").count().join(merged, "component", "left")
    )
    relabelled = lookup_join(
        labels, frames.settle(component_sizes), "component", "count"
    )
    return relabelled.select("node", coalesce("merged", "component").alias("component"))
