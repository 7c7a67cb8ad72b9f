"""Tiled comparison of unconnected sets that share a hub, skipping duplicate pairs and pairs that cannot match.

A set's *exclusive* shingles appear in no candidate match; the rest are *shared*. The intersection of two sets is
bounded by the shared shingles of either, and their union includes the exclusive shingles of both. A set is
*high-overlap* if this bound would let it match a set with the same counts. Every matching pair includes such a
set, so pages that share a template and little else are never compared with each other, however many there are.
The remaining pairs are compared in size-bounded tiles, each pair at the minimum hub its two sets share.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import starmap

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.arrays import is_first_occurrence, list_offsets, ranges
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize

_SHINGLES_PER_TILE_SIDE = 250_000
_SETS_PER_TILE_SIDE = 512

_SET = ("node", "component", "size")
_FINDINGS = pa.schema(
    {
        "a": pa.int64(),
        "b": pa.int64(),
        "similarity": pa.float64(),
        "compared": pa.int64(),
    }
)


def meets_jaccard_threshold(
    common: Column | np.ndarray, union: Column | np.ndarray, least: Fraction
) -> Column | np.ndarray:
    """Check whether `common / union >= least`, using exact integer arithmetic."""
    return common * least.denominator >= union * least.numerator


def link_components(
    stars: DataFrame,
    sets: DataFrame,
    components: DataFrame,
    least: Fraction,
    every_link: bool,
) -> DataFrame:
    """Return links (`a`, `b`, `similarity`) between components that share a hub in `stars`.

    Each tile also emits a metrics row with no link, whose `compared` column counts the pairs it compared.
    """
    nodes = sets.join(components, "node", "left").withColumn(
        "component", F.coalesce("component", "node")
    )
    # A set may have many hubs, so collect them into one array before each join.
    node_hubs = (
        stars.groupBy("node")
        .agg(F.collect_list("hub").alias("hubs"))
        .join(nodes, "node")
    )
    hub_members = materialize(
        node_hubs.select(*_SET, "shared", F.explode("hubs").alias("hub"))
    )
    multi_component_hubs = materialize(
        hub_members.groupBy("hub", "component")
        .agg(F.sum("size").alias("weight"))
        .groupBy("hub")
        .agg(
            F.max_by("component", "weight").alias("main"),
            F.count("*").alias("components"),
        )
        .where("components > 1")
        .drop("components")
    )
    candidates = _assign_grid_roles(
        lookup_join(hub_members, multi_component_hubs, ["hub"], "node", "inner"), least
    )
    candidate_hubs = candidates.groupBy(*_SET).agg(
        F.collect_set(F.struct("hub", "main")).alias("meetings")
    )
    candidate_sets = materialize(
        candidate_hubs.join(sets.select("node", "shingles"), "node")
    )

    recounted = candidate_sets.join(
        _count_cross_component_shingles(candidate_sets), "node"
    )
    hub_roles = _assign_grid_roles(
        materialize(recounted.select(*_SET, "shared", F.inline("meetings"))), least
    )
    node_roles = hub_roles.groupBy("node", "shared").agg(
        F.flatten(F.collect_list("roles")).alias("roles")
    )
    tiles_sql = """IF(is_row,
        transform(sequence(1, tile_columns), j -> (pmod(xxhash64(node), tile_rows) + 1 AS i, j AS j)),
        transform(sequence(1, tile_rows), i -> (i AS i, pmod(xxhash64(node), tile_columns) + 1 AS j)))"""
    return (
        candidate_sets.join(node_roles, "node")
        .selectExpr(
            *_SET, "shared", "shingles", "meetings.hub AS hubs", "inline(roles)"
        )
        .selectExpr(
            "* EXCEPT (hubs)",
            "filter(hubs, other -> other < hub) AS lesser_hubs",
            f"inline({tiles_sql})",
        )
        .groupBy("hub", "grid", "i", "j")
        .applyInArrow(
            lambda tile: _link_tile(tile, least, every_link),
            from_arrow_schema(_FINDINGS),
        )
    )


def _assign_grid_roles(members: DataFrame, least: Fraction) -> DataFrame:
    """Add row or column `roles` in each hub's two grids, with tile counts per axis. Drop members with no role.

    Grid 0 compares high-overlap sets outside the `main` component with all sets. Grid 1 compares high-overlap
    sets inside it with the remaining outside sets. A grid with no rows or no columns is skipped.
    """
    is_high_overlap = meets_jaccard_threshold(
        F.col("shared"), 2 * F.col("size") - F.col("shared"), least
    )
    is_outside_main = F.col("component") != F.col("main")
    role_conditions = {
        (0, True): is_outside_main & is_high_overlap,
        (0, False): F.lit(True),
        (1, True): ~is_outside_main & is_high_overlap,
        (1, False): is_outside_main & ~is_high_overlap,
    }
    tile_fraction = F.greatest(
        F.col("size") / _SHINGLES_PER_TILE_SIDE, F.lit(1 / _SETS_PER_TILE_SIDE)
    )
    count_cols = {role: f"tiles_{index}" for index, role in enumerate(role_conditions)}
    tile_counts = [
        F.ceil(F.sum(F.when(role_conditions[role], tile_fraction))).alias(name)
        for role, name in count_cols.items()
    ]

    def build_role(grid: int, is_row: bool) -> Column:
        tile_rows = F.col(count_cols[grid, True])
        tile_columns = F.col(count_cols[grid, False])
        fields = {
            "grid": F.lit(grid),
            "is_row": F.lit(is_row),
            "tile_rows": tile_rows,
            "tile_columns": tile_columns,
        }
        role = F.struct(
            "hub", "main", *(value.alias(name) for name, value in fields.items())
        )
        return F.when(
            role_conditions[grid, is_row]
            & tile_rows.isNotNull()
            & tile_columns.isNotNull(),
            role,
        )

    with_counts = lookup_join(
        members,
        materialize(members.groupBy("hub").agg(*tile_counts)),
        ["hub"],
        "node",
        "inner",
    )
    return with_counts.withColumn(
        "roles", F.array_compact(F.array(*starmap(build_role, role_conditions)))
    ).where("size(roles) > 0")


def _count_cross_component_shingles(sets: DataFrame) -> DataFrame:
    """Recompute `shared` using only shingles that also occur in another component. Sets with none are omitted."""
    postings = sets.select("node", "component", F.explode("shingles").alias("shingle"))
    shingle_flags = postings.groupBy("shingle").agg(
        (F.min("component") != F.max("component")).alias("differ")
    )
    cross_component = lookup_join(
        postings,
        materialize(shingle_flags.where("differ").drop("differ")),
        ["shingle"],
        "node",
        "left_semi",
    )
    return materialize(
        cross_component.groupBy("node").agg(F.count("*").alias("shared"))
    )


class _ListOverlapCounter:
    """Counts the elements that one row of a list column has in common with each of several other rows."""

    def __init__(self, lists: pa.ChunkedArray) -> None:
        self._sizes = pc.list_value_length(lists).to_numpy()
        self._offsets = list_offsets(self._sizes)
        self._codes, uniques = pd.factorize(pc.list_flatten(lists).to_numpy())
        self._last_holder = np.full(len(uniques), -1, np.int32)

    def common(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        self._last_holder[self._codes[self._offsets[row] : self._offsets[row + 1]]] = (
            row
        )
        sizes = self._sizes[other_rows]
        is_common = (
            self._last_holder[self._codes[ranges(self._offsets[other_rows], sizes)]]
            == row
        )
        return np.diff(list_offsets(is_common)[list_offsets(sizes)])


def _link_tile(tile: pa.Table, least: Fraction, every_link: bool) -> pa.Table:
    """Find a tile's links. Unless `every_link` is set, emit one per component merge, so fewer links than sets."""
    tile = tile.sort_by([("is_row", "ascending"), ("node", "ascending")])
    columns = np.arange(len(tile) - pc.sum(tile["is_row"]).as_py())
    nodes, sizes, shared = (
        tile[name].to_numpy() for name in ("node", "size", "shared")
    )
    components = tile["component"].to_numpy().copy()
    is_similar = partial(meets_jaccard_threshold, least=least)
    is_also_row = (components != tile["main"].to_numpy()) & is_similar(
        shared, 2 * sizes - shared
    )
    hub_overlap = _ListOverlapCounter(tile["lesser_hubs"])
    shingle_overlap = _ListOverlapCounter(tile["shingles"])
    links, n_compared = [], 0
    for row in range(len(columns), len(tile)):
        max_overlap = np.minimum(shared, shared[row])
        is_candidate = (components != components[row]) & is_similar(
            max_overlap, sizes + sizes[row] - max_overlap
        )
        candidates = columns[
            (is_candidate & ~(is_also_row & (nodes < nodes[row])))[columns]
        ]
        candidates = candidates[hub_overlap.common(row, candidates) == 0]
        n_compared += len(candidates)
        common = shingle_overlap.common(row, candidates)
        union = sizes[row] + sizes[candidates] - common
        matches = np.flatnonzero(is_similar(common, union))
        for idx in matches[is_first_occurrence(components[candidates[matches]])]:
            links.append(
                {
                    "a": nodes[row],
                    "b": nodes[candidates[idx]],
                    "similarity": common[idx] / union[idx],
                }
            )
        if not every_link:
            components[np.isin(components, components[candidates[matches]])] = (
                components[row]
            )
    return pa.Table.from_pylist([*links, {"compared": n_compared}], _FINDINGS)
