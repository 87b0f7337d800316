"""Connected components by randomised contraction.

Based on Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020): each node is merged
into its neighbour with the lowest random priority. Each iteration removes a constant fraction of the nodes on
average, so even a long chain converges in a logarithmic number of progressively smaller iterations. This
implementation also follows edges transitively within each partition, which eliminates most of the iterations.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit, min_by, xxhash64

from dropvault.operators.joins import lookup
from dropvault.session import checkpoint_to_storage

MAX_EDGES_IN_MEMORY = 2_000_000


def build_edges_by_shared_value(
    memberships: DataFrame, node_col: str, value_cols: list[str]
) -> DataFrame:
    """Connect nodes with equal ``value_cols``, linking each to the group's minimum node to avoid all-pairs edges."""
    node_bounds = memberships.groupBy(*value_cols).agg(
        F.min(node_col).alias("b"), F.max(node_col).alias("greatest")
    )
    shared_values = node_bounds.where(col("b") < col("greatest"))
    return lookup(memberships, shared_values, value_cols, "inner").select(
        col(node_col).alias("a"), "b"
    )


def connected_components(
    edges: DataFrame, edges_in_memory: int = MAX_EDGES_IN_MEMORY
) -> DataFrame:
    """Return the ``component`` ID of each ``node`` that has a neighbour, given bigint edges ``a`` - ``b``.

    The ID is an arbitrary node of the component. Each task holds at most about ``edges_in_memory`` edges at a time.
    """
    merges: list[DataFrame] = []
    while True:
        edges = _simplify_graph(edges)
        # Fuller partitions contract more. Once the graph fits in one partition, this is the last iteration.
        num_partitions = max(1, math.ceil(edges.count() / edges_in_memory))
        merges.append(
            _compute_component_merges(
                edges.coalesce(num_partitions), len(merges), edges_in_memory
            )
        )
        if num_partitions == 1:
            break
        for side in ("a", "b"):
            edges = (
                lookup(edges, merges[-1], {side: "node"}, "inner")
                .drop(side)
                .withColumnRenamed("component", side)
            )

    # Resolve the merges in reverse order, so each join is only as large as the graph was in that iteration.
    components = merges.pop()
    for prev_merges in reversed(merges):
        resolved = components.select(
            col("node").alias("merged"), col("component").alias("final")
        )
        joined = lookup(prev_merges, resolved, {"component": "merged"})
        components = checkpoint_to_storage(
            joined.select("node", coalesce("final", "component").alias("component"))
        )
    return components


def _simplify_graph(edges: DataFrame) -> DataFrame:
    """Remove self-loops and duplicate edges, then checkpoint to truncate the lineage."""
    non_loops = edges.where(col("a") != col("b"))
    return checkpoint_to_storage(
        non_loops.select(
            least("a", "b").alias("a"), greatest("a", "b").alias("b")
        ).distinct()
    )


def _compute_component_merges(
    edges: DataFrame, seed: int, edges_in_memory: int
) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: the lowest-priority node reached in this iteration."""

    def find_roots(chunk: list[pa.RecordBatch]) -> pa.RecordBatch:
        a, b, a_priority, b_priority = (
            column.to_numpy() for column in pa.Table.from_batches(chunk).columns
        )
        # Nodes are indexed in priority order, so the lowest index in a component is its root.
        priorities, indices, endpoints = np.unique(
            np.r_[a_priority, b_priority], return_index=True, return_inverse=True
        )
        nodes = np.r_[a, b][indices]
        endpoints = endpoints.reshape(2, -1)
        parent = np.arange(len(priorities))
        while endpoints.size:
            np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
            while not np.array_equal(grandparent := parent[parent], parent):
                parent = grandparent
            endpoints = parent[endpoints]
            endpoints = endpoints[:, endpoints[0] != endpoints[1]]
        return pa.record_batch(
            {"node": nodes, "leader": nodes[parent], "priority": priorities[parent]}
        )

    def merge_in_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk, num_edges = [], 0
        for batch in batches:
            chunk.append(batch)
            num_edges += batch.num_rows
            if num_edges >= edges_in_memory:
                yield find_roots(chunk)
                chunk, num_edges = [], 0
        if num_edges:
            yield find_roots(chunk)

    # For a given seed the hash of a bigint is one-to-one, so no two nodes have the same priority.
    prioritized = edges.select(
        "a", "b", xxhash64(lit(seed), "a"), xxhash64(lit(seed), "b")
    )
    local_roots = prioritized.toDF("a", "b", "a_priority", "b_priority").mapInArrow(
        merge_in_chunks, "node bigint, leader bigint, priority bigint"
    )
    return checkpoint_to_storage(
        local_roots.groupBy("node").agg(min_by("leader", "priority").alias("component"))
    )
