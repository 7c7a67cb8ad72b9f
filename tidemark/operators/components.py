"""Compute the connected components of an arbitrary graph in a logarithmic number of iterations.

Each iteration merges every node into the lowest-ranked node that any task finds connected to it, then
continues on the much smaller contracted graph. Ranks are hashes reseeded on every iteration, so no
ordering of node IDs along a long chain can slow convergence. Each iteration is materialized to shared
storage to survive executor loss.

See Boegeholz et al., "In-database connected component analysis", ICDE 2020.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize, materialize_counting
from tidemark.sources.batches import Batches

# Edges that a task buffers in memory. Partitions are coalesced to this size because larger batches merge more nodes.
_EDGES_PER_BATCH = 500_000


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Return a `component` label for each `node` in the (`a`, `b`) edge list, ignoring self-loops."""
    mappings = []
    edges_df, edge_count = _deduplicate_edges(edges_df)
    while edge_count:
        coalesced_df = edges_df.coalesce(math.ceil(edge_count / _EDGES_PER_BATCH))
        mappings.append(_choose_representatives(coalesced_df, seed=len(mappings)))
        edges_df, edge_count = _deduplicate_edges(
            _contract_edges(edges_df, mappings[-1])
        )

    labels_df = mappings.pop() if mappings else edges_df.toDF("node", "leader")
    for mapping_df in reversed(mappings):
        joined_df = lookup_join(
            mapping_df, labels_df.toDF("leader", "final"), ["leader"], "node"
        )
        labels_df = joined_df.selectExpr("node", "coalesce(final, leader) AS leader")
    return labels_df.toDF("node", "component")


def _deduplicate_edges(edges_df: DataFrame) -> tuple[DataFrame, int]:
    distinct_df = (
        edges_df.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )
    return materialize_counting(distinct_df, F.lit(True))


def _choose_representatives(edges_df: DataFrame, seed: int) -> DataFrame:
    ranked_df = edges_df.selectExpr(
        "a", "b", f"xxhash64(a, {seed}) AS rank_a", f"xxhash64(b, {seed}) AS rank_b"
    )
    node_type = edges_df.schema["a"].dataType.simpleString()
    candidates_df = ranked_df.mapInArrow(
        _propose_representatives, f"node {node_type}, leader {node_type}, rank BIGINT"
    )
    return materialize(
        candidates_df.groupBy("node").agg(
            F.min_by("leader", F.struct("rank", "leader")).alias("leader")
        )
    )


def _contract_edges(edges_df: DataFrame, representatives_df: DataFrame) -> DataFrame:
    for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
        joined_df = lookup_join(
            edges_df,
            representatives_df.toDF(endpoint, "leader"),
            [endpoint],
            other_endpoint,
            "inner",
        )
        edges_df = joined_df.selectExpr(f"leader AS {endpoint}", other_endpoint)
    return edges_df


def _propose_representatives(batches: Batches) -> Batches:
    """Buffer edges into bounded batches and map each node to the lowest-ranked connected node in its batch."""
    buffered_batches, edge_count = [], 0
    for batch in batches:
        buffered_batches.append(batch)
        edge_count += batch.num_rows
        if edge_count >= _EDGES_PER_BATCH:
            yield _find_local_representatives(pa.concat_batches(buffered_batches))
            buffered_batches, edge_count = [], 0
    if edge_count:
        yield _find_local_representatives(pa.concat_batches(buffered_batches))


def _find_local_representatives(edges: pa.RecordBatch) -> pa.RecordBatch:
    """Run vectorized union-find on nodes indexed by rank, linking each edge's higher root to its lower root."""
    endpoints = pa.concat_arrays([edges["a"], edges["b"]]).dictionary_encode()
    ranks = np.empty(len(endpoints.dictionary), np.int64)
    ranks[endpoints.indices] = np.concatenate([edges["rank_a"], edges["rank_b"]])
    rank_order = np.argsort(ranks)
    a, b = np.argsort(rank_order)[endpoints.indices].reshape(2, -1)
    parent = np.arange(len(ranks))
    while (parent[a] != parent[b]).any():
        np.minimum.at(
            parent, np.maximum(parent[a], parent[b]), np.minimum(parent[a], parent[b])
        )
        while (parent[parent] != parent).any():
            parent = parent[parent]
    nodes = endpoints.dictionary.take(rank_order)
    return pa.record_batch(
        {"node": nodes, "leader": nodes.take(parent), "rank": ranks[rank_order][parent]}
    )
