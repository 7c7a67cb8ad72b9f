"""Tests for Parquet tables, the state table, catalog tables and scratch space."""

from __future__ import annotations

import uuid
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from tests.support import timestamp_at, get_physical_plan, rows
from tidemark.operators.cursor import Cursor, get_cursor
from tidemark.operators.incremental import scan_incremental
from tidemark.plans.setup import create_tables, migrate_object_urls
from tidemark.scratch import materialize, scratch_scope, get_checkpoint_dir
from tidemark.session import create_local_df
from tidemark.sources.catalog import (
    CatalogTable,
    JdbcTable,
    add_column_if_missing,
    describe_table,
)
from tidemark.sources.state import STATE_TABLE, SyncState
from tidemark.sources.tables import Journal, SnapshotTable
from tidemark.specs import ColumnSpec, TableSpec

NOTES = TableSpec(
    "notes",
    (ColumnSpec("id", max_length=18, is_key=True), ColumnSpec("changed", "DateTime")),
)


@pytest.fixture
def database(spark, tmp_path):
    name = f"test_{uuid.uuid4().hex}"
    create_tables(spark, name, str(tmp_path / "warehouse"), [NOTES])
    return name


def test_partial_write_leaves_last_committed_snapshot_current(spark, tmp_path):
    table = SnapshotTable(spark, str(tmp_path), NOTES)
    table.merge_newer(
        create_local_df(spark, [("a", timestamp_at(1))], NOTES.schema), "changed"
    )
    # Simulate the uncommitted output of a killed writer.
    (tmp_path / "00000002").mkdir()
    (tmp_path / "00000002" / "part-0.parquet").write_bytes(b"half a file")
    assert rows(table.read()) == [("a", timestamp_at(1))]

    table.merge_newer(
        create_local_df(spark, [("a", timestamp_at(2))], NOTES.schema), "changed"
    )
    assert rows(table.read()) == [("a", timestamp_at(2))]
    assert table.superseded() == [str(tmp_path / "00000001")]


def test_journal_append_is_idempotent_per_label(spark, tmp_path):
    journal = Journal(spark, str(tmp_path))
    assert rows(journal.entries("id BIGINT")) == []
    for i, label in enumerate(["first", "first", None, None]):
        journal.append(spark.range(i, i + 1), label)
    assert rows(journal.entries()) == [(0,), (2,), (3,)]
    with pytest.raises(ValueError, match="label"):
        journal.append(spark.range(1), "../outside")


def test_cursors_are_seeded_reset_and_committed(spark, tmp_path):
    state = SyncState(
        spark,
        str(tmp_path),
        create_local_df(
            spark, [("a", "x", timestamp_at(9), timestamp_at(0))], STATE_TABLE.schema
        ),
    )
    state.seed(["a", "A"], now=timestamp_at(100))
    assert rows(state.read()) == [
        ("A", None, None, timestamp_at(100)),
        ("a", "x", timestamp_at(9), timestamp_at(0)),
    ]
    assert (
        state.cursor("A").start(timestamp_at(3))
        == state.cursor("absent").start(timestamp_at(3))
        == timestamp_at(3)
    )

    state.reset({"a": timestamp_at(2), "b": timestamp_at(2)}, now=timestamp_at(200))
    state.commit("A", Cursor(timestamp_at(4), "y"), now=timestamp_at(300))
    assert rows(state.read()) == [
        ("A", "y", timestamp_at(4), timestamp_at(300)),
        ("a", "x", timestamp_at(2), timestamp_at(200)),
        ("b", None, timestamp_at(2), timestamp_at(200)),
    ]


def test_duplicate_cursor_name_raises(spark):
    with pytest.raises(ValueError, match="more than one"):
        get_cursor(
            create_local_df(spark, [("a", None, None, None)] * 2, STATE_TABLE.schema),
            "a",
        )


def test_rerunning_create_tables_preserves_rows_and_spec(spark, tmp_path, database):
    table = CatalogTable(spark, f"{database}.notes")
    table.append(
        create_local_df(
            spark,
            [(timestamp_at(1), "extra", "a")],
            "changed TIMESTAMP_NTZ, other STRING, id STRING",
        )
    )
    create_tables(spark, database, str(tmp_path / "warehouse"), [NOTES])
    assert (rows(table.read()), table.spec) == ([("a", timestamp_at(1))], NOTES)


def test_add_column_is_idempotent_and_skips_missing_table(spark, database):
    table_name = f"{database}.notes"
    column = ColumnSpec("secret_url", max_length=9)
    assert [
        add_column_if_missing(spark, table, column)
        for table in (table_name, table_name, f"{database}.absent")
    ] == [True, False, False]
    assert describe_table(spark, table_name).columns == (*NOTES.columns, column)


def test_url_migration_backfills_nulls_and_is_safe_to_rerun(spark, tmp_path, database):
    table_name = f"{database}.notes"
    CatalogTable(spark, table_name).append(
        create_local_df(
            spark,
            [("a", timestamp_at(1)), ("b", timestamp_at(2)), ("c", None)],
            NOTES.schema,
        )
    )
    for objects in (
        [
            ("a_old", timestamp_at(1)),
            ("a_z", timestamp_at(2)),
            ("a_y", timestamp_at(2)),
            ("c", timestamp_at(1)),
        ],
        [("a_later", timestamp_at(9)), ("b_x", timestamp_at(9))],
    ):
        inventory_df = create_local_df(
            spark, objects, "object_key STRING, stored_at TIMESTAMP_NTZ"
        )
        migrate_object_urls(
            spark,
            table_name,
            inventory_df,
            "at/",
            Journal(spark, str(tmp_path / "rewrites")),
        )
    assert rows(spark.table(table_name)) == [
        ("a", timestamp_at(1), "at/a_y"),
        ("b", timestamp_at(2), "at/b_x"),
        ("c", None, None),
    ]


def test_jdbc_table_supports_append_and_cursor_predicate_pushdown(spark, tmp_path):
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    table = JdbcTable(
        spark, NOTES, {"url": f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"}
    )
    table.append(
        create_local_df(
            spark,
            [("a", timestamp_at(1)), ("b", timestamp_at(2)), ("c", None)],
            NOTES.schema,
        )
    )
    changed_df = scan_incremental(table.read(), ["id"], "changed", timestamp_at(1))
    assert rows(changed_df) == [("b",)]
    assert "*GreaterThan(changed" in get_physical_plan(changed_df)


def test_scratch_scope_drops_only_tables_created_inside_it(spark):
    outer_df = materialize(spark.range(3))
    with scratch_scope(spark):
        scoped_file = Path(urlsplit(materialize(spark.range(3)).inputFiles()[0]).path)
        assert scoped_file.is_relative_to(urlsplit(get_checkpoint_dir(spark)).path)
    assert not scoped_file.exists()
    assert outer_df.count() == 3


def test_cluster_requires_explicit_checkpoint_dir():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(cluster_session)
