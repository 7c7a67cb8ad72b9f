"""Tests for range-partitioned tables and indexes: partition rewrites on write and file pruning on lookup."""

from __future__ import annotations

import uuid
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.support import fail_once, capture_parquet_writes, rows, shuffled_columns
from tidemark.operators.merge import merge_newer_wins
from tidemark.plans.copy_ledger import LatestCopies
from tidemark.session import create_local_df
from tidemark.sources.indexes import KeyIndex
from tidemark.sources.ranged_table import RangePartitionedTable
from tidemark.sources.ranges import PARTITION_COL
from tidemark.sources.tables import Journal
from tidemark.specs import ColumnSpec, TableSpec

NOTES = TableSpec(
    "notes",
    (
        ColumnSpec("id", is_key=True),
        ColumnSpec("version", "Int32"),
        ColumnSpec("topic"),
        ColumnSpec("text"),
    ),
)


def make_notes_df(spark, ids, version=1, text="old"):
    return create_local_df(
        spark, [(id_, version, id_[:3], text) for id_ in ids], NOTES.schema
    )


def make_note_ids(*bounds: int) -> list[str]:
    return [f"N{number:03d}" for number in range(*bounds)]


def files(table) -> set[str]:
    return set(table.read().inputFiles())


def commit(journal_dir: Path, commit_no: int, **columns: list) -> None:
    """Write a journal commit with PyArrow, bypassing Spark so that long histories are fast to build."""
    commit_dir = journal_dir / f"{commit_no:08d}"
    commit_dir.mkdir()
    pq.write_table(pa.table(columns), commit_dir / "part-0.parquet")
    (commit_dir / "_SUCCESS").touch()


@pytest.fixture
def table(spark, tmp_path):
    notes_table = RangePartitionedTable(
        spark,
        str(tmp_path),
        NOTES,
        50,
        make_notes_df(spark, make_note_ids(400)),
        f"notes_{uuid.uuid4().hex}",
    )
    notes_table.create()
    return notes_table


def test_merge_rewrites_only_changed_partitions(spark, table):
    files_before = files(table)
    changes_df = make_notes_df(spark, ["N001", "N0015"], 2, "new").union(
        make_notes_df(spark, ["N399"], 0, "stale")
    )
    expected = rows(merge_newer_wins(table.read(), changes_df, "id", "version"))
    result = table.merge_newer(changes_df, "version")

    assert (result.rows_inserted, result.rows_updated, rows(result.rows)) == (
        1,
        1,
        expected,
    )
    assert (
        len(files_before),
        len(files_before - files(table)),
        len(table.superseded()),
    ) == (8, 1, 1)
    assert (
        rows(spark.table(table.catalog_name), *NOTES.names)
        == rows(table.read())
        == [row[:-1] for row in expected]
    )
    files_after = files(table)
    assert (
        table.merge_newer(changes_df, "version").rows_updated == 0
        and files(table) == files_after
    )


def test_update_rewrites_only_partitions_with_changed_values(spark, table):
    files_before = files(table)
    updates_df = create_local_df(
        spark,
        [("N00", "new"), ("N39", "old"), ("N99", "stray")],
        "topic STRING, text STRING",
    )
    result = table.update_matching(updates_df, "topic")
    assert result.rows_updated == result.rows.filter("action = 'updated'").count() == 20
    assert rows(table.read().filter("text = 'new'"), "id") == list(
        zip(make_note_ids(10))
    )
    assert len(files_before - files(table)) == 1


@pytest.mark.parametrize("stop_before", ["listing", "catalog"])
def test_merge_replay_after_crash_is_idempotent(
    spark, tmp_path, table, monkeypatch, stop_before
):
    changes_df = make_notes_df(spark, ["A", "N200", "Z"], 2, "new")
    expected = rows(
        merge_newer_wins(table.read(), changes_df, "id", "version").drop("action")
    )
    if stop_before == "listing":
        fail_once(monkeypatch, table.ranges._listings, "append")
        with pytest.raises(InterruptedError):
            table.merge_newer(changes_df, "version")
        assert rows(table.read()) == rows(make_notes_df(spark, make_note_ids(400)))
    else:
        RangePartitionedTable(spark, str(tmp_path), NOTES, 50).merge_newer(
            changes_df, "version"
        )

    reopened_table = RangePartitionedTable(
        spark, str(tmp_path), NOTES, 50, catalog_name=table.catalog_name
    )
    reopened_table.merge_newer(changes_df, "version")
    assert (
        rows(reopened_table.read())
        == rows(spark.table(table.catalog_name), *NOTES.names)
        == expected
    )


def test_ranges_split_as_empty_table_grows_and_accept_edge_case_keys(
    spark, as_if_large, tmp_path
):
    table = RangePartitionedTable(spark, str(tmp_path), NOTES, 20)
    edge_case_keys = ["", " ", "é", "🙂", "ﬁ", "a'\"\\", "${x}", "n001"]
    for version, ids in enumerate(
        [
            edge_case_keys[:3],
            [*make_note_ids(0, 300, 3), *edge_case_keys[3:]],
            [*make_note_ids(90, 200), *edge_case_keys],
        ]
    ):
        table.merge_newer(make_notes_df(spark, ids, version), "version")
    ranges = table.ranges.ranges()
    assert rows(table.read(), "id") == list(
        zip(
            sorted(
                {*edge_case_keys, *make_note_ids(0, 300, 3), *make_note_ids(90, 200)}
            )
        )
    )
    assert max(key_range.rows for key_range in ranges) <= 40 and all(
        a.last < b.first for a, b in zip(ranges, ranges[1:])
    )


@pytest.mark.parametrize(
    ("range_rows", "ranges", "tasks"),
    [(1_000_000, 1, 4), (60_000, 1, 4), (40_000, 3, 3)],
)
def test_large_compaction_is_parallelized_without_shrinking_ranges(
    spark, tmp_path, range_rows, ranges, tasks
):
    journal = Journal(spark, str(tmp_path))
    journal.append(spark.range(100_000).selectExpr("format_string('N%06d', id) AS id"))
    index = KeyIndex(journal, "id", range_rows=range_rows)
    index.fold()
    assert (len(index.ranges.ranges()), len(files(index.ranges))) == (ranges, tasks)
    assert (
        sum(key_range.rows for key_range in index.ranges.ranges())
        == index.ranges.read().distinct().count()
        == 100_000
    )


def test_compaction_shuffles_existing_rows_once(spark, tmp_path, monkeypatch):
    index = KeyIndex(Journal(spark, str(tmp_path)), "id", range_rows=40)
    commit(tmp_path, 1, id=make_note_ids(100))
    index.fold()
    commit(tmp_path, 2, id=make_note_ids(0, 120, 2))
    written_dfs = capture_parquet_writes(monkeypatch)
    index.fold()
    assert [
        len(shuffled_columns(df)) for df in written_dfs if PARTITION_COL in df.columns
    ] == [1]
    assert rows(index.ranges.read()) == list(
        zip([*make_note_ids(100), *make_note_ids(100, 120, 2)])
    )


def test_key_lookup_prunes_ranges_that_cannot_match(spark, tmp_path):
    for commit_no in range(1, 21):
        commit(
            tmp_path, commit_no, id=make_note_ids(20 * commit_no, 20 * commit_no + 20)
        )
    index = KeyIndex(
        Journal(spark, str(tmp_path)),
        "id",
        make_notes_df(spark, make_note_ids(20)),
        range_rows=40,
    )

    candidates_df = index.near(make_notes_df(spark, ["N005", "N300", "A", "Z"]))
    assert (
        len(candidates_df.inputFiles()) == 2
        and {("N005",), ("N300",)} <= set(rows(candidates_df))
        and candidates_df.count() <= 100
    )
    assert index.near(make_notes_df(spark, ["A", "Z"])).inputFiles() == []
    commit(tmp_path, 21, id=["Z"])
    assert ("Z",) in rows(index.near(make_notes_df(spark, ["Z"])))


def test_incremental_lookup_file_count_stays_bounded_as_history_grows(spark, tmp_path):
    copies = LatestCopies(Journal(spark, str(tmp_path)), range_rows=100)
    file_counts = []
    lookup_keys_df = create_local_df(
        spark, [["V003_0"], ["V018_4"], ["V999_0"]], "object_key STRING"
    )
    for run in range(1, 201):
        keys = [f"V{run:03d}_{i}" for i in range(5)]
        commit(
            tmp_path,
            run,
            object_key=keys,
            content_document_id=keys,
            object_url=keys,
            store=["s"] * 5,
        )
        if run in (20, 200):
            copies.fold(spare=4)
            matched_df = copies.concerning(lookup_keys_df, "object_key", "s")
            assert rows(matched_df, "object_key") == [("V003_0",), ("V018_4",)]
            file_counts.append(len(matched_df.inputFiles()))
    assert file_counts[1] <= file_counts[0] + 1 <= 7
    assert (
        copies.objects().count() == 1000
        and copies.concerning(lookup_keys_df, "object_key", "another store").isEmpty()
    )
