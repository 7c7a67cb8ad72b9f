"""Test chain resolution, dependency depths and connected components against in-memory reference implementations."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest

from tests.support import data_dir, connect_duckdb, rows
from tidemark.operators import chains
from tidemark.operators.components import connected_components
from tidemark.queries.audits import document_sharing_groups
from tidemark.session import create_local_df


def reference_components(edges) -> list[set]:
    neighbours = defaultdict(set)
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    components, unvisited = [], set(neighbours)
    while unvisited:
        component, frontier = set(), {unvisited.pop()}
        while frontier:
            component |= frontier
            frontier = {
                neighbour for node in frontier for neighbour in neighbours[node]
            } - component
        components.append(component)
        unvisited -= component
    return components


def reference_depths(edges) -> list[tuple]:
    dependencies = defaultdict(set)
    for node, dependency in edges:
        dependencies[node].add(dependency)
    depth = {dependency: 0 for _, dependency in edges if dependency not in dependencies}
    while ready := [
        node
        for node in dependencies
        if node not in depth and dependencies[node] <= depth.keys()
    ]:
        depth |= {node: 1 + max(map(depth.get, dependencies[node])) for node in ready}
    return sorted((node, depth.get(node)) for node in dependencies)


@pytest.fixture
def steps(monkeypatch) -> list:
    """Return a list that records one entry per materialized iteration."""
    calls, original = [], chains.materialize_counting
    monkeypatch.setattr(
        chains, "materialize_counting", lambda *args: calls.append(1) or original(*args)
    )
    return calls


def test_classifies_resolved_dangling_and_cyclic_chains(spark, steps):
    pointers = [(0, None), *((n, n - 1) for n in range(1, 301))]
    pointers += [
        (400, 999),
        (401, 400),
        (500, 500),
        (501, 500),
        (600, 601),
        (601, 602),
        (602, 600),
        (603, 602),
    ]
    assert rows(
        chains.resolve_chains(create_local_df(spark, pointers, "node INT, next INT"))
    ) == [
        *((n, "resolved", 0, n) for n in range(1, 301)),
        *((n, "dangling", None, None) for n in (400, 401)),
        *((n, "loop", None, None) for n in (500, 501, 600, 601, 602, 603)),
    ]
    assert len(steps) <= 12


def test_depths_of_deep_graph_converge_in_few_iterations(spark, steps):
    edges = [(n, max(n - offset, 0)) for n in range(1, 500) for offset in (1, 2)]
    edges += [(900, 901), (901, 900), (902, 901), (902, 5)]
    assert rows(
        chains.compute_dependency_depths(
            create_local_df(spark, edges, "node INT, needs INT")
        )
    ) == reference_depths(edges)
    assert len(steps) <= 14


@pytest.mark.parametrize(("size", "most_steps"), [(12_000, 16), (36_000, 25)])
def test_cross_linked_chains_take_about_one_iteration_per_range(
    spark, monkeypatch, steps, size, most_steps
):
    monkeypatch.setattr(chains, "_ROWS_PER_RANGE", 6_000)
    rng = random.Random(size)
    node_ids = rng.sample(range(size), size)
    edge_offsets = [
        (n, offset)
        for n in range(1, size)
        for offset in (1, rng.randrange(2, 200))
        if offset <= n
    ]
    edges = create_local_df(
        spark,
        [(node_ids[n], node_ids[n - offset]) for n, offset in edge_offsets],
        "node INT, needs INT",
    )
    assert rows(chains.compute_dependency_depths(edges)) == sorted(
        (node_ids[n], n) for n in range(1, size)
    )
    assert len(steps) <= most_steps


def test_depths_stay_exact_when_frontiers_overflow(spark, monkeypatch):
    monkeypatch.setattr(chains, "_FRONTIER_WIDTH", 2)
    monkeypatch.setattr(chains, "_ROWS_PER_RANGE", 15)
    rng = random.Random(5)
    edges = [(n, rng.randrange(n)) for n in range(1, 60) for _ in range(2)] + [(50, 50)]
    assert rows(
        chains.compute_dependency_depths(
            create_local_df(spark, edges, "node INT, needs INT")
        )
    ) == reference_depths(edges)


def test_components_are_independent_of_partitioning(spark, as_if_large):
    rng = random.Random(2)
    edges = [(f"p{n:04d}", f"p{n + 1:04d}") for n in range(300)] + [
        ("hub", f"s{n}") for n in range(200)
    ]
    edges += [
        (f"r{n}", f"r{n + rng.randrange(1, 50)}") for n in rng.choices(range(150), k=90)
    ]
    nodes_by_component = defaultdict(set)
    for node, component in connected_components(
        create_local_df(spark, edges, "a STRING, b STRING")
    ).collect():
        nodes_by_component[component].add(node)
    assert sorted(map(sorted, nodes_by_component.values())) == sorted(
        map(sorted, reference_components(edges))
    )


def test_self_loop_yields_no_components(spark):
    assert (
        rows(
            connected_components(
                create_local_df(spark, [("x", "x")], "a STRING, b STRING")
            )
        )
        == []
    )


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_sharing_groups_match_reference_components(spark, awkward_dir, tables):
    folder = awkward_dir if tables == "awkward" else data_dir("sf0.01")
    links = connect_duckdb(folder).execute(
        "SELECT content_document_id AS d, linked_entity_id AS e FROM link_replica "
        "WHERE is_deleted IS NOT TRUE AND d <> '' AND e <> ''"
    )
    edges = [
        (("document", d), ("document", d) if e.startswith("USR") else ("entity", e))
        for d, e in links.fetchall()
    ]
    expected = []
    for component in reference_components(edges):
        documents = [
            node_id for node_type, node_id in component if node_type == "document"
        ]
        expected += [
            (
                document_id,
                min(documents),
                len(documents),
                len(component) - len(documents),
            )
            for document_id in documents
        ]
    assert rows(document_sharing_groups(spark, folder)) == sorted(expected)
