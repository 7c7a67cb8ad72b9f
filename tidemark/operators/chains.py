"""Resolve pointer chains and dependency depths of any length using pointer jumping.

Each iteration roughly doubles the distance covered, so a chain of a million rows takes about
20 iterations. Every iteration is materialized to shared storage, which truncates the query plan
and lets the loop survive executor loss.
"""

from __future__ import annotations

import math
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize_counting
from tidemark.sources.batches import Batches, add_columns

# Number of unresolved ancestors tracked per row. Affects the iteration count, but not the result.
_FRONTIER_WIDTH = 8

# Distances double indefinitely on a cycle. This cap prevents overflow and far exceeds any real path length.
_ENDLESS = 1 << 60

# Target number of unresolved rows that a task holds in memory. Also affects only the iteration count.
_ROWS_PER_RANGE = 100_000

_FINAL_DEPTH = pa.schema([("final_depth", pa.int64())])


def resolve_chains(pointers_df: DataFrame) -> DataFrame:
    """Follow each `node`'s `next` pointer to a terminal node, whose `next` is null.

    Returns the nodes with a non-null `next` and their `outcome`: 'resolved', 'dangling' (the chain
    references a missing node) or 'loop'. Resolved rows also have the `last` node and the number of `hops`.
    """
    sources_df = pointers_df.filter("next IS NOT NULL").selectExpr(
        "node", "next AS last", "1L AS hops"
    )
    targets_df = pointers_df.selectExpr("node AS last", "next IS NULL AS is_end")
    outcome_sql = "CASE WHEN is_end THEN 'resolved' WHEN is_end IS NULL THEN 'dangling' END AS outcome"
    first_hop_df = lookup_join(sources_df, targets_df, ["last"], "node").selectExpr(
        "node", "last", "hops", outcome_sql
    )
    is_pending = F.isnull("outcome")
    state_df, pending_count = materialize_counting(first_hop_df, is_pending)

    # If an iteration resolves no chains, no longer chain can terminate either, so the rest are loops.
    prev_pending_count = None
    while pending_count and pending_count != prev_pending_count:
        successors_df = state_df.selectExpr(
            "node AS last", "struct(last, hops, outcome) AS ahead"
        )
        advanced_df = lookup_join(
            state_df.filter(is_pending), successors_df, ["last"], "node", "inner"
        ).selectExpr("node", "ahead.last", "hops + ahead.hops AS hops", "ahead.outcome")
        prev_pending_count = pending_count
        state_df, pending_count = materialize_counting(
            advanced_df.union(state_df.filter(~is_pending)).hint("rebalance"),
            is_pending,
        )

    return state_df.selectExpr(
        "node",
        "coalesce(outcome, 'loop') AS outcome",
        "IF(outcome = 'resolved', last, NULL) AS last",
        "IF(outcome = 'resolved', hops, NULL) AS hops",
    )


def compute_dependency_depths(edges_df: DataFrame) -> DataFrame:
    """Compute the length of the longest dependency chain for each `node` that `needs` another.

    Returns `node` and `depth`, which is null for nodes that are in a cycle or depend on one. A node may
    have any number of dependents but should have only a few direct dependencies.

    Each row tracks its maximum known depth and a frontier of unresolved ancestors with their distances.
    Each iteration advances every frontier, which halves linear chains. It then range-partitions the rows
    by estimated depth and resolves as many as possible within each partition, so densely connected chains
    are resolved one partition at a time. Resolved rows are not rewritten.
    """
    is_pending = F.expr("size(frontier) > 0")
    initial_frontier = F.expr(
        "collect_set(struct(needs AS ancestor, 1L AS distance)) AS frontier"
    )
    nodes_df = _estimate_depths(edges_df).join(
        edges_df.groupBy("node").agg(F.expr("1L AS depth"), initial_frontier), "node"
    )
    pending_df, pending_count = materialize_counting(nodes_df, is_pending)
    resolved_df = pending_df.limit(0)

    # Each iteration resolves at least one node, unless every pending node is in a cycle or depends on one.
    prev_pending_count = None
    while pending_count and pending_count != prev_pending_count:
        advanced_df = _advance_frontiers(pending_df, pending_df.union(resolved_df))
        partitioned_df = advanced_df.repartitionByRange(
            math.ceil(pending_count / _ROWS_PER_RANGE),
            F.asc_nulls_last("rough"),
            "node",
        )
        updated_df = add_columns(
            partitioned_df, _FINAL_DEPTH, _resolve_partition_depths
        ).selectExpr(
            "node",
            "rough",
            "coalesce(final_depth, depth) AS depth",
            "IF(final_depth IS NULL, frontier, array()) AS frontier",
        )
        prev_pending_count = pending_count
        state_df, pending_count = materialize_counting(updated_df, is_pending)
        pending_df = state_df.filter(is_pending)
        resolved_df = resolved_df.union(state_df.filter(~is_pending))

    return resolved_df.select("node", "depth").union(
        pending_df.selectExpr("node", "NULL")
    )


def _estimate_depths(edges_df: DataFrame) -> DataFrame:
    """Estimate each node's depth from one dependency chain (null if it loops). Related nodes get similar values."""
    pointers_df = edges_df.select("node", "needs").union(
        edges_df.selectExpr("needs", "NULL")
    )
    return resolve_chains(
        pointers_df.groupBy("node").agg(F.min("needs").alias("next"))
    ).selectExpr("node", "hops AS rough")


def _advance_frontiers(pending_df: DataFrame, all_nodes_df: DataFrame) -> DataFrame:
    """Replace each ancestor in a pending row's frontier with that ancestor's own frontier.

    If the result would exceed `_FRONTIER_WIDTH`, only non-branching ancestors are replaced.
    `waits_for` lists the ancestors that were still unresolved.
    """
    ancestors_df = all_nodes_df.selectExpr(
        "node AS ancestor", "struct(depth, frontier) AS ahead"
    )
    expand_all_sql = (
        "transform(coalesce(ahead.frontier, array()), "
        f"far -> struct(far.ancestor, least(far.distance + distance, {_ENDLESS}) AS distance))"
    )
    expand_linear_sql = f"IF(size(ahead.frontier) > 1, array(struct(ancestor, distance)), {expand_all_sql})"
    dedup_template = (
        "filter({0}, (far, i) -> NOT far.ancestor <=> get({0}, i - 1).ancestor) AS {0}"
    )
    return (
        lookup_join(
            pending_df.selectExpr("* EXCEPT (frontier)", "inline(frontier)"),
            ancestors_df,
            ["ancestor"],
            "node",
        )
        .groupBy("node", "rough")
        .agg(
            F.expr(
                f"max(greatest(depth, least(distance + coalesce(ahead.depth, 0), {_ENDLESS}))) AS depth"
            ),
            F.expr(
                "collect_list(IF(size(ahead.frontier) > 0, struct(ancestor, distance), NULL)) AS waits_for"
            ),
            F.expr(
                f"sort_array(flatten(collect_list({expand_all_sql})), false) AS wide"
            ),
            F.expr(
                f"sort_array(flatten(collect_list({expand_linear_sql})), false) AS narrow"
            ),
        )
        .selectExpr(
            "* EXCEPT (wide, narrow)",
            dedup_template.format("wide"),
            dedup_template.format("narrow"),
        )
        .selectExpr(
            "* EXCEPT (wide, narrow)",
            f"IF(size(wide) <= {_FRONTIER_WIDTH}, wide, narrow) AS frontier",
        )
    )


def _resolve_partition_depths(batches: Batches) -> Batches:
    """Resolve depths in topological order for rows with no unresolved dependencies outside the partition."""
    buffered_batches = list(batches)
    depths = {}
    in_degree = {}
    dependents = defaultdict(list)
    for batch in buffered_batches:
        for node, depth, dependencies in zip(
            *batch.select(["node", "depth", "waits_for"]).to_pydict().values()
        ):
            depths[node], in_degree[node] = depth, len(dependencies)
            for dependency in dependencies:
                dependents[dependency["ancestor"]].append(
                    (node, dependency["distance"])
                )
    ready_nodes = [node for node, count in in_degree.items() if not count]
    while ready_nodes:
        resolved_node = ready_nodes.pop()
        for node, distance in dependents.pop(resolved_node, ()):
            depths[node] = max(depths[node], depths[resolved_node] + distance)
            in_degree[node] -= 1
            if not in_degree[node]:
                ready_nodes.append(node)
    for batch in buffered_batches:
        final_depths = [
            None if in_degree[node] else depths[node]
            for node in batch["node"].to_pylist()
        ]
        yield batch.append_column(_FINAL_DEPTH[0], pa.array(final_depths, pa.int64()))
