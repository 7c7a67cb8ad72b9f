"""Tests for each branch of the merge operators."""

from __future__ import annotations

import re

from hypothesis import given
from hypothesis import strategies as st

from tests.support import timestamp_at, get_physical_plan, rows, shuffled_columns
from tidemark.operators import merge
from tidemark.operators.latest import get_latest_per_key
from tidemark.session import create_local_df

SCHEMA = "key STRING, version INT, value STRING"


def test_newer_wins_replaces_only_strictly_older_rows(spark):
    target_rows = [
        ("older", 3, "a"),
        ("nulled", 3, "a"),
        ("tied", 5, "a"),
        ("newer", 7, "a"),
        ("unstamped", None, "a"),
    ]
    source_rows = [
        (key, 5, "b") for key in ("new", "older", "tied", "newer", "unstamped")
    ] + [("nulled", 5, None)]
    target = create_local_df(spark, [*target_rows, ("OLDER", 3, "a")], SCHEMA)
    assert rows(
        merge.merge_newer_wins(
            target, create_local_df(spark, source_rows, SCHEMA), "key", "version"
        )
    ) == [
        ("OLDER", 3, "a", "unchanged"),
        ("new", 5, "b", "inserted"),
        ("newer", 7, "a", "unchanged"),
        ("nulled", 5, None, "updated"),
        ("older", 5, "b", "updated"),
        ("tied", 5, "a", "unchanged"),
        ("unstamped", None, "a", "unchanged"),
    ]


def test_preserves_target_columns_missing_from_source(spark):
    source = create_local_df(spark, [("x", 2), ("y", 2)], "key STRING, version INT")
    merged = merge.merge_newer_wins(
        create_local_df(spark, [("x", 1, "kept")], SCHEMA), source, "key", "version"
    )
    assert rows(merged) == [("x", 2, "kept", "updated"), ("y", 2, None, "inserted")]


def test_unconditional_merges(spark):
    target = create_local_df(spark, [("both", 9, "old"), ("stored", 9, "old")], SCHEMA)
    source = create_local_df(spark, [("both", 4, None), ("fresh", 4, "new")], SCHEMA)
    unchanged = ("stored", 9, "old", "unchanged")
    inserted = ("fresh", 4, "new", "inserted")

    assert rows(merge.upsert_overwrite(target, source, "key")) == [
        ("both", 4, None, "updated"),
        inserted,
        unchanged,
    ]
    assert rows(merge.insert_if_absent(target, source, "key")) == [
        ("both", 9, "old", "unchanged"),
        inserted,
        unchanged,
    ]
    assert rows(merge.upsert_columns(target, source, "key", ["version"])) == [
        ("both", 4, "old", "updated"),
        ("fresh", 4, None, "inserted"),
        unchanged,
    ]


def test_small_source_is_merged_without_shuffling_large_target(spark):
    target = spark.range(2_000_000).selectExpr(
        "string(id) AS key", "5 AS version", "'old' AS value"
    )
    source = create_local_df(
        spark, [("1", 6, None), ("2", 5, "tied"), ("fresh", 1, "new")], SCHEMA
    )
    merged = merge.merge_newer_wins(target, source, "key", "version")
    assert "hashpartitioning" not in get_physical_plan(merged)
    assert rows(
        merged.filter("value IS DISTINCT FROM 'old' OR action != 'unchanged'")
    ) == [
        ("1", 6, None, "updated"),
        ("fresh", 1, "new", "inserted"),
    ]
    assert merged.count() == 2_000_001


def test_audit_timestamp_is_set_only_on_changed_rows(spark):
    merged = create_local_df(
        spark,
        [("inserted", None), ("unchanged", timestamp_at(1))],
        "action STRING, seen TIMESTAMP_NTZ",
    )
    assert rows(merge.set_audit_timestamp(merged, "seen", timestamp_at(9))) == [
        ("inserted", timestamp_at(9)),
        ("unchanged", timestamp_at(1)),
    ]
    assert rows(
        merge.set_audit_timestamp(merged, "added", timestamp_at(9)), "added"
    ) == [(None,), (timestamp_at(9),)]


def test_update_from_join_updates_all_matching_rows_without_inserting(spark):
    target = create_local_df(
        spark,
        [("V1", 1, "old"), ("V2", 1, None), ("V3", 2, "old"), ("V4", None, "old")],
        SCHEMA,
    )
    source = create_local_df(
        spark,
        [(1, "new"), (9, "stray"), (None, "nobody's")],
        "version INT, value STRING",
    )
    assert rows(
        merge.update_from_join(target, source, "key", "version", ["value"])
    ) == [
        ("V1", 1, "new", "updated"),
        ("V2", 1, "new", "updated"),
        ("V3", 2, "old", "unchanged"),
        ("V4", None, "old", "unchanged"),
    ]


def test_unmatched_target_rows_bypass_shuffle(spark, as_if_large):
    target = spark.range(5000).selectExpr(
        "string(id) AS key", "int(id DIV 2) AS version", "string(-id) AS value"
    )
    source = create_local_df(
        spark, [(1, "new"), (-1, "stray")], "version INT, value STRING"
    )
    updated = merge.update_from_join(target, source, "key", "version", ["value"])
    assert sum("key" in columns for columns in shuffled_columns(updated)) == 1
    assert re.search(
        r"Exchange.*\n(.*Project.*\n)?.*Filter.*pythonUDF", get_physical_plan(updated)
    )
    assert rows(updated.groupBy("action").count()) == [
        ("unchanged", 4998),
        ("updated", 2),
    ]


def test_stale_flag_is_set_if_any_matched_row_differs_including_nulls(spark):
    target_rows = [(1, "x"), (1, "x"), (2, "x"), (2, None), (3, None), (4, "x")]
    target = create_local_df(
        spark, [(str(i), *row) for i, row in enumerate(target_rows)], SCHEMA
    )
    source = create_local_df(
        spark,
        [(1, "x"), (2, "x"), (3, None), (4, None), (5, "x")],
        "version INT, value STRING",
    )
    matches = rows(
        merge.get_matching_updates(target, source, "version"),
        "version",
        "_matched",
        "_stale",
    )
    assert matches == [(1, 2, False), (2, 2, True), (3, 1, False), (4, 1, True)]


def test_latest_per_key_returns_whole_row_and_orders_null_versions_last(spark):
    changes = [
        ("x", 1, "full"),
        ("x", 2, None),
        ("x", None, "z"),
        ("y", None, "b"),
        ("y", None, "a"),
    ]
    assert rows(
        get_latest_per_key(create_local_df(spark, changes, SCHEMA), ["key"], "version")
    ) == [
        ("x", 2, None),
        ("y", None, "a"),
    ]


@given(
    st.lists(
        st.tuples(st.sampled_from("abc"), st.integers(0, 3)), min_size=4, max_size=12
    ),
    st.integers(0, 12),
)
def test_splitting_or_replaying_feed_does_not_change_merge_result(
    spark, changes, split_at
):
    records = [(key, version, f"{i:02d}") for i, (key, version) in enumerate(changes)]

    def merge_increments(*increments):
        table = []
        for increment in increments:
            latest_df = get_latest_per_key(
                create_local_df(spark, increment, SCHEMA), ["key"], "version", ["value"]
            )
            table = rows(
                merge.merge_newer_wins(
                    create_local_df(spark, table, SCHEMA), latest_df, "key", "version"
                ).drop("action")
            )
        return table

    assert merge_increments(
        records[:split_at], records[split_at:], records[:split_at]
    ) == merge_increments(records)
