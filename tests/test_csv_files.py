"""Tests for reading and splitting CSV files. The malformed records are synthetic."""

from __future__ import annotations

import csv
import io
import random
from pathlib import Path

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.plain_csv import normalized_records, parse_reference_records
from tests.support import rows
from tidemark.operators.ordering import number_rows
from tidemark.plans.csv_load import load_csv
from tidemark.plans.csv_split import (
    summarize_chunks,
    export_csv,
    normalize_csv,
    split_csv,
)
from tidemark.session import create_local_df
from tidemark.sources import csv_reader
from tidemark.sources.csv_reader import CsvScan, scan_csv
from tidemark.sources.listing import list_files
from tidemark.sources.tables import AppendTable, Journal
from tidemark.specs import ColumnSpec, TableSpec

CELLS = st.text(alphabet=',"\n\r \\aé🙂', max_size=12)
TABLES = st.lists(st.lists(CELLS, min_size=1, max_size=4), max_size=12)


def csv_text(records, **dialect) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, **dialect).writerows(records)
    return buffer.getvalue()


def read_csv_rows(path: Path) -> list[list[str]]:
    return list(csv.reader(io.StringIO(path.read_bytes().decode(), newline="")))


@given(st.lists(TABLES, min_size=6, max_size=10), st.integers(8, 40))
def test_records_round_trip_at_any_block_size(
    spark, tmp_path_factory, tables, block_bytes
):
    input_dir = tmp_path_factory.mktemp("drop")
    expected = []
    for i, table in enumerate(tables):
        prefix = ["", "\ufeff", "\ufeff\r\n" + "\n" * 50][i % 3]
        lines = [csv_text([record]).removesuffix("\r\n") for record in table]
        (input_dir / f"{i}.csv").write_bytes(
            (prefix + ["\n", "\r\n\r\n"][i % 2].join(lines)).encode()
        )
        expected += [
            (f"{i}.csv", record_no, table[0], record)
            for record_no, record in enumerate(table[1:], 1)
        ]
    records_df = CsvScan(list_files(spark, str(input_dir)), block_bytes).records()
    assert rows(records_df, "file_name", "record_no", "header", "cells") == expected


def test_large_file_is_read_by_multiple_tasks(spark, tmp_path):
    records = [[str(i), 'looks like\n7,"a record"\n' * 3] for i in range(1, 40_001)]
    (tmp_path / "large.csv").write_text(
        csv_text([["n", "note"], *records], lineterminator="\n")
    )
    df = (
        scan_csv(spark, str(tmp_path))
        .rows(["N"])
        .withColumn("task", F.spark_partition_id())
    )
    mismatches, total, num_tasks = df.selectExpr(
        "count_if(N != record_no)", "count(*)", "count(DISTINCT task)"
    ).first()
    assert (mismatches, total) == (0, 40_000)
    assert num_tasks > 2


def test_long_cells_are_not_truncated(spark, tmp_path):
    cell = 'a"b,\n' * 200_000
    (tmp_path / "long.csv").write_text(
        csv_text([["text", "after"], [cell, "end"]], lineterminator="\n")
    )
    assert rows(scan_csv(spark, str(tmp_path)).records(), "cells") == [([cell, "end"],)]


def test_cells_are_aligned_to_header_columns(spark, tmp_path):
    (tmp_path / "a.csv.gz").write_text('a, b\n x ,\\\nshort\n"",2,surplus\n')
    assert rows(
        scan_csv(spark, str(tmp_path / "a.csv.gz")).cells().drop("file_name")
    ) == [
        (1, 1, "a", " x "),
        (1, 2, " b", "\\"),
        (2, 1, "a", "short"),
        (2, 2, " b", None),
        (3, 1, "a", None),
        (3, 2, " b", "2"),
    ]


def test_scan_skips_marker_files_in_spark_output(spark, tmp_path):
    spark.range(0, 3, 1, 1).write.csv(str(tmp_path / "out"), header=True)
    scan = scan_csv(spark, str(tmp_path / "out"))
    assert (scan.files.count(), rows(scan.rows(["id"]), "id")) == (
        1,
        [("0",), ("1",), ("2",)],
    )


def test_split_preserves_record_order_and_repeats_header(spark, tmp_path):
    header = ["id", "note, free"]
    records = [
        ["1", " padded "],
        ["2", "two\nlines"],
        ["2", 'a "quote"'],
        ["4", ""],
        ["5", "é"],
    ]
    (tmp_path / "my file.v2.csv").write_bytes(csv_text([header, *records]).encode())
    (tmp_path / "empty.csv").write_text("")
    (tmp_path / "header.csv").write_text("id\n")

    manifest_df = summarize_chunks(split_csv(spark, str(tmp_path), max_records=2))

    chunks = sorted(tmp_path.glob("*/*"))
    assert [str(chunk.relative_to(tmp_path)) for chunk in chunks] == [
        f"my file.v2_chunks/my file.v2_chunk_00{chunk_no}.csv" for chunk_no in (1, 2, 3)
    ]
    assert list(map(read_csv_rows, chunks)) == [
        [header, *records[start : start + 2]] for start in (0, 2, 4)
    ]
    assert chunks[2].read_text(encoding="utf-8") == '"id","note, free"\n"5","é"\n'
    assert rows(manifest_df, "chunk_no", "record_count", "last_record") == [
        (1, 2, records[1]),
        (2, 2, records[3]),
        (3, 1, records[4]),
    ]


def test_split_rerun_overwrites_chunks_with_same_name(spark, tmp_path):
    for text in ("n\nold\nolder\n", "n\nnew\n"):
        (tmp_path / "a.csv").write_text(text)
        manifest_df = split_csv(spark, str(tmp_path), max_records=1)
    assert read_csv_rows(tmp_path / "a_chunks" / "a_chunk_001.csv") == [["n"], ["new"]]
    assert rows(manifest_df, "chunk_path") == [("a_chunks/a_chunk_001.csv",)]


@pytest.fixture(scope="module")
def hand_edited(tmp_path_factory) -> Path:
    """Generate CSV files with random quoting in three encodings, some truncated or containing undecodable bytes."""
    input_dir = tmp_path_factory.mktemp("uploads")
    rng = random.Random(3)
    for i in range(90):
        text = "".join(
            rng.choices([*'"",,\n\n\rabé🙂Ċ∀', '"' * 21, "\r\n"], k=rng.randrange(90))
        )
        encoding = ["utf-8", "utf-8", "utf-16-le", "utf-16-be"][i % 4]
        content = (
            ("\ufeff" + text if i % 4 else text)
            .encode(encoding)
            .replace(b"\xc3\xa9a", b"\xe9a")
        )
        (input_dir / f"{i}.csv").write_bytes(
            content[: len(content) - rng.choice([0, 1, 3])]
        )
    return input_dir


@pytest.mark.parametrize("block_bytes", [8, 15, 64, None])
def test_scan_of_malformed_files_matches_reference_parser_at_any_block_size(
    spark, hand_edited, block_bytes
):
    scan = CsvScan(list_files(spark, str(hand_edited)), block_bytes)
    records_df = scan.records(with_headers=True, skip_unclosed=True).unionByName(
        scan.unclosed(), True
    )
    files = sorted(hand_edited.iterdir())
    expected = [
        (path.name, *record)
        for path in files
        for record in enumerate(parse_reference_records(path.read_bytes()))
    ]
    assert rows(records_df, "file_name", "record_no", "cells") == expected


def test_normalize_accounts_for_every_record(spark, hand_edited, tmp_path):
    quarantine = Journal(spark, str(tmp_path / "quarantine"))
    result_df = normalize_csv(
        str(hand_edited), str(tmp_path / "out"), quarantine, max_records=3
    )
    files = sorted(hand_edited.iterdir())
    expected = [
        (path.name, *record)
        for path in files
        for record in normalized_records(path.read_bytes())
    ]
    assert rows(result_df) == expected
    assert (
        quarantine.entries().count()
        == sum(status == "unclosed" for _, _, status, _ in expected)
        > 0
    )
    for path in files:
        parts = list(map(read_csv_rows, sorted(tmp_path.glob(f"out/{path.name}*"))))
        written_records = [
            cells for i, part in enumerate(parts) for cells in part[bool(i) :]
        ]
        assert written_records == [
            cells for name, _, _, cells in expected if name == path.name and cells
        ]
        assert all(len(part) <= 4 and part[0] == parts[0][0] for part in parts)
    with pytest.raises(ValueError, match="folder of its own"):
        normalize_csv(str(hand_edited), str(hand_edited), quarantine)


def test_normalized_part_files_load_all_records_in_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("id\n" + "".join(f"{i}\n" for i in range(25)))
    quarantine, log = (
        Journal(spark, str(tmp_path / name)) for name in ("quarantine", "log")
    )
    normalize_csv(
        str(tmp_path / "a.csv"), str(tmp_path / "once"), quarantine, max_records=11
    )
    normalize_csv(
        str(tmp_path / "once"), str(tmp_path / "twice"), quarantine, max_records=1
    )
    table = AppendTable(
        spark,
        str(tmp_path / "table"),
        TableSpec("ids", (ColumnSpec("id", is_key=True),)),
    )
    load_csv(str(tmp_path / "twice"), table, quarantine, log)
    assert [
        int(id_)
        for *_, id_ in rows(table.journal.entries(), "file_name", "record_no", "id")
    ] == list(range(25))


@pytest.mark.parametrize("encoding", ["utf-8-sig", "utf-16"])
def test_oversized_unclosed_record_is_quarantined_in_pieces(
    spark, tmp_path, monkeypatch, encoding
):
    size_overrides = {
        "PIECE_BYTES": 50,
        "_SMALLEST_BLOCK": 64,
        "_LARGEST_BLOCK": 64,
        "_MAX_RECORD_BYTES": 200,
    }
    for name, size in size_overrides.items():
        monkeypatch.setattr(csv_reader, name, size)
    unclosed = '"never closed' + '🙂é,\n\n""' * 150
    input_dir = tmp_path / "drop"
    input_dir.mkdir()
    for name, text in {
        "a.csv": f"id\n1\n2\n\r\n{unclosed}",
        "b.csv": unclosed,
        "c.csv": "id\n3\n",
    }.items():
        (input_dir / name).write_bytes(text.encode(encoding))
    quarantine, log = (
        Journal(spark, str(tmp_path / name)) for name in ("quarantine", "log")
    )
    table = AppendTable(
        spark,
        str(tmp_path / "table"),
        TableSpec("ids", (ColumnSpec("id", is_key=True),)),
    )

    summary = rows(
        load_csv(str(input_dir), table, quarantine, log),
        "file_name",
        "rows_rejected",
        "rows_loaded",
    )
    assert summary == [("a.csv", 1, 2), ("b.csv", 1, 0), ("c.csv", 0, 1)]
    position_cols = "file_name", "record_no", "piece_no"
    pieces = rows(
        scan_csv(spark, str(input_dir)).unclosed(), *position_cols, "unclosed_record"
    )
    assert (
        rows(quarantine.entries().selectExpr(*position_cols, "errors[0].cell_value"))
        == pieces
    )
    for record_key in (("a.csv", 3), ("b.csv", 0)):
        assert (
            "".join(piece[3] for piece in pieces if piece[:2] == record_key) == unclosed
        )


def test_quote_inside_cell_is_parsed_as_literal(spark, tmp_path):
    (tmp_path / "a.csv").write_bytes(
        b'size,note\n5" disk,caf\xe9\n"3"" disk" or "so",next\n'
    )
    assert rows(scan_csv(spark, str(tmp_path)).records(), "record_no", "cells") == [
        (1, ['5" disk', "caf\ufffd"]),
        (2, ['3" disk or "so"', "next"]),
    ]


def test_split_fails_on_unclosed_record_unless_quarantine_is_set(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n\n1\n"2\n3\n')
    with pytest.raises(
        Exception, match="Record 2 of .*a.csv has a quote that never closes"
    ):
        split_csv(spark, str(tmp_path))
    with pytest.raises(Exception, match="never closes"):
        scan_csv(spark, str(tmp_path)).cells().count()
    assert not list(tmp_path.glob("*_chunks"))

    quarantine = Journal(spark, str(tmp_path / "quarantine"))
    assert rows(
        split_csv(spark, str(tmp_path), quarantine=quarantine), "record_count"
    ) == [(1,)]
    assert rows(quarantine.entries(), "file_name", "record_no", "unclosed_record") == [
        ("a.csv", 2, '"2\n3\n')
    ]


def test_files_with_same_stem_get_numbered_chunk_directories(spark, tmp_path):
    for name, text in {
        "a": "",
        "a.csv": "n\n1\n",
        "a.txt": "n\n2\n",
        "A.csv": "n\n3\n",
    }.items():
        (tmp_path / name).write_text(text)
    assert rows(split_csv(spark, str(tmp_path)), "file_name", "chunk_path") == [
        ("A.csv", "A_chunks/A_chunk_001.csv"),
        ("a.csv", "a_chunks_2/a_chunk_001.csv"),
        ("a.txt", "a_chunks_3/a_chunk_001.csv"),
    ]


def test_marker_files_are_skipped_and_logged_unless_requested(spark, tmp_path, caplog):
    for name in ("_SUCCESS", ".x.crc", "_c.csv"):
        (tmp_path / name).write_text("n\n1\n")
    assert rows(list_files(spark, str(tmp_path)), "file_name") == [("_c.csv",)]
    assert "Skipped 2 marker files" in caplog.text
    assert scan_csv(spark, str(tmp_path), skip_markers=False).records().count() == 3
    assert list_files(spark, str(tmp_path / "_SUCCESS")).count() == 1


def test_split_requires_existing_input_and_positive_max_records(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        split_csv(spark, str(tmp_path / "absent.csv"))
    with pytest.raises(ValueError, match="positive"):
        split_csv(spark, str(tmp_path), max_records=0)


def test_export_writes_rows_in_order(spark, tmp_path):
    df = create_local_df(spark, [(3, "c"), (1, None), (2, "b")], "n INT, text STRING")
    export_csv(
        number_rows(df, ["n"], "record_no").rows,
        str(tmp_path / "out.csv"),
        max_records=2,
    )
    assert list(map(read_csv_rows, sorted(tmp_path.glob("out_chunks/*")))) == [
        [["n", "text"], ["1", ""], ["2", "b"]],
        [["n", "text"], ["3", "c"]],
    ]
