"""Tests for loading CSV data into typed tables. The invalid cells and records are synthetic."""

from __future__ import annotations

import pytest

from tests.support import capture_parquet_writes, rows, shuffled_columns
from tidemark.operators.coercion import conform_schema
from tidemark.plans.csv_load import (
    TextRows,
    load_csv,
    load_files_strictly,
    load_rows,
    summarize_load,
    refresh_rows,
)
from tidemark.session import create_local_df
from tidemark.sources.tables import AppendTable, Journal, SnapshotTable
from tidemark.specs import ColumnSpec, TableSpec

PEOPLE = TableSpec(
    "people",
    (
        ColumnSpec("id", max_length=4, is_key=True),
        ColumnSpec("active", "Boolean"),
        ColumnSpec("full name", max_length=3),
        ColumnSpec("visits", "Int32"),
    ),
)


@pytest.fixture
def table(spark, tmp_path):
    return AppendTable(
        spark,
        str(tmp_path / "people"),
        PEOPLE,
        create_local_df(spark, [("old", None, None, 1)], PEOPLE.schema),
    )


@pytest.fixture
def quarantine(spark, tmp_path):
    return Journal(spark, str(tmp_path / "quarantine"))


def make_export_rows(spark, *records: tuple) -> TextRows:
    schema = "row_no INT, file_name STRING, ID STRING, Visits STRING, `Full Name` STRING, active STRING"
    padded = [
        (row_no, *record, *[None] * (5 - len(record)))
        for row_no, record in enumerate(records, 1)
    ]
    position_cols = ["row_no", "file_name"]
    return TextRows(
        conform_schema(create_local_df(spark, padded, schema), PEOPLE, position_cols),
        PEOPLE,
        position_cols,
    )


def test_every_row_is_loaded_or_quarantined_with_errors(spark, table, quarantine):
    export = make_export_rows(
        spark,
        ("f", "a", "1.5", "Al", "yes"),
        ("f", "a", "2", "🙂🙂"),
        ("f", "a", " 3 ", "", "TRUE"),
        ("f", "a", "4"),
        ("f", "", "5"),
        ("f", "old", "6"),
        ("f", "A"),
    )
    result = load_rows(export, table, quarantine)

    assert rows(table.read()) == [
        ("A", None, None, None),
        ("a", True, None, 3),
        ("old", None, None, 1),
    ]
    assert rows(quarantine.entries(), "row_no", "outcome", "errors.problem") == [
        (1, "rejected", ["bad_cell", "bad_cell"]),
        (2, "refused", ["too_long"]),
        (4, "refused", ["repeated_key"]),
        (5, "refused", ["null_key"]),
        (6, "refused", ["existing_key"]),
    ]
    rejected_row = quarantine.entries().filter("row_no = 1").first()
    assert rejected_row.cells == {
        "id": "a",
        "active": "yes",
        "full name": "Al",
        "visits": "1.5",
    }
    assert [error.message for error in rejected_row.errors] == [
        "Failed to convert 'yes' to Boolean for column 'active'.",
        "Failed to convert '1.5' to Int32 for column 'visits'.",
    ]
    assert rows(summarize_load(result)) == [(7, 1, 4, 2)]


def test_files_with_different_headers_load_together(spark, tmp_path, table, quarantine):
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    (input_dir / "1.csv").write_text("Visits,note,ID,id\n7,dropped,a,ignored\n8\n")
    (input_dir / "2.csv").write_text('id,full name\na,Two\nb,"B\n"\nc,5"\nd,"D\ne,E\n')
    (input_dir / "3.csv").write_text("")

    log_df = load_csv(
        str(input_dir), table, quarantine, Journal(spark, str(tmp_path / "log"))
    )

    assert rows(table.read()) == [
        ("a", None, None, 7),
        ("b", None, "B\n", None),
        ("c", None, '5"', None),
        ("old", None, None, 1),
    ]
    assert rows(log_df) == [
        ("1.csv", 2, 0, 1, 1, None),
        ("2.csv", 4, 1, 1, 2, None),
        ("3.csv", 0, 0, 0, 0, "The file has no records."),
    ]
    assert rows(quarantine.entries(), "file_name", "record_no", "errors.problem") == [
        ("1.csv", 2, ["null_key"]),
        ("2.csv", 1, ["repeated_key"]),
        ("2.csv", 4, ["unclosed", "null_key"]),
    ]


def test_load_deduplicates_paths_and_fails_on_file_name_collision(
    spark, tmp_path, table, quarantine
):
    log = Journal(spark, str(tmp_path / "log"))
    for dir_name in ("one", "two"):
        (tmp_path / dir_name).mkdir()
        (tmp_path / dir_name / "same.csv").write_text(f"id\n{dir_name}\n")
    with pytest.raises(ValueError, match="same.csv"):
        load_csv([str(tmp_path / "one"), str(tmp_path / "two")], table, quarantine, log)
    load_csv(
        [str(tmp_path / "one"), str(tmp_path / "one" / "same.csv")],
        table,
        quarantine,
        log,
    )
    assert rows(table.keys()) == [("old",), ("one",)]


def test_load_requires_string_key(spark):
    with pytest.raises(ValueError, match="must be a String"):
        TextRows(
            spark.range(0),
            TableSpec("numbered", (ColumnSpec("id", "Int32", is_key=True),)),
            ["row_no"],
        )


def test_strict_load_inserts_no_rows_from_refused_file(spark, table, quarantine):
    export = make_export_rows(
        spark,
        ("good", "a"),
        ("good", "a", "bad"),
        ("one", "b"),
        ("one", "twin"),
        ("two", "twin"),
    )
    summary_df = load_files_strictly(export, table, quarantine)
    assert rows(summary_df) == [
        ("good", 2, 1, 0, 1, "loaded"),
        ("one", 2, 0, 1, 0, "refused"),
        ("two", 1, 0, 1, 0, "refused"),
    ]
    assert rows(table.keys()) == [("a",), ("old",)]
    assert rows(quarantine.entries(), "row_no", "errors.problem") == [
        (2, ["bad_cell"]),
        (4, ["repeated_key"]),
        (5, ["repeated_key"]),
    ]


def test_wide_cells_column_is_shuffled_once(
    spark, as_if_large, monkeypatch, table, quarantine
):
    written_dfs = capture_parquet_writes(monkeypatch)
    load_rows(
        make_export_rows(spark, ("f", "a"), ("f", "a"), ("f", "old")), table, quarantine
    )
    assert (
        sum(
            "cells" in columns for df in written_dfs for columns in shuffled_columns(df)
        )
        == 1
    )


def test_only_rows_with_conflicting_keys_are_shuffled(
    spark, as_if_large, monkeypatch, table, quarantine
):
    export = make_export_rows(
        spark,
        *(("f", f"n{i}") for i in range(1000)),
        *[("f", "hot")] * 500,
        ("f", "old"),
    )
    written_dfs = capture_parquet_writes(monkeypatch)
    result = load_rows(export, table, quarantine)

    (shuffled_df,) = (
        df
        for df in written_dfs
        if any("cells" in columns for columns in shuffled_columns(df))
    )
    assert 501 <= shuffled_df.count() < 520
    assert rows(summarize_load(result)) == [(1501, 0, 500, 1001)]
    assert rows(result.loaded.filter("id = 'hot'"), "row_no") == [(1001,)]


def test_rows_with_null_position_column_are_loaded(spark, table, quarantine):
    result = load_rows(
        make_export_rows(spark, (None, "a"), (None, "b"), (None, "b")),
        table,
        quarantine,
    )
    assert rows(result.loaded, "id", "row_no") == [("a", 1), ("b", 2)]


def test_refresh_upserts_latest_valid_row_per_key(spark, tmp_path, quarantine):
    existing_rows = [
        ("old", True, "Old", 1),
        ("same", True, None, 5),
        ("void", True, None, None),
    ]
    target = SnapshotTable(
        spark,
        str(tmp_path / "people"),
        PEOPLE,
        create_local_df(spark, existing_rows, PEOPLE.schema),
    )
    export = make_export_rows(
        spark,
        ("f", "old", "2", ""),
        ("f", "old", "2", "Tie"),
        ("f", "old", "9", "Too long"),
        ("f", "same", "5"),
        ("f", "void", "5"),
        ("f", "new", ""),
        ("f", "", "1"),
        ("f", "bad", "x"),
    )
    assert rows(refresh_rows(export, target, "visits", quarantine).rows) == [
        ("new", None, None, None, "inserted"),
        ("old", None, None, 2, "updated"),
        ("same", True, None, 5, "unchanged"),
        ("void", True, None, None, "unchanged"),
    ]
    assert rows(quarantine.entries(), "row_no", "outcome") == [
        (3, "refused"),
        (7, "refused"),
        (8, "rejected"),
    ]
    rerun_result = refresh_rows(export, target, "visits", quarantine)
    assert (
        rerun_result.rows_inserted,
        rerun_result.rows_updated,
        target.superseded(),
    ) == (0, 0, [])
