"""Parallel CSV reader with per-file headers and record numbers.

Spark's CSV source assigns a multiline file to a single task, applies one header to all files and
does not number records. This reader splits each file into blocks instead. A first pass profiles each
block: its effect on the quote state, and its record boundaries for both initial states (unquoted and
quoted). A window over those profiles gives each block a byte range of complete records and the number
of preceding records, and a second pass reads those ranges. The text itself is never shuffled.

Only an odd-length run of quotes can change the quote state. After a comma or line feed it toggles the
state. Anywhere else it is either a closing quote or literal text, so it always resets the state to unquoted.

See Ge et al., "Speculative Distributed CSV Data Parsing for Big Data Analytics", SIGMOD 2019.
"""

from __future__ import annotations

import codecs
import re
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.csv_text import header_indexes, parse_record, split_cells
from tidemark.functions.sql import inline_struct, quote_identifier
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches, add_columns, map_batch_rows
from tidemark.sources.listing import list_files
from tidemark.sources.paths import Files
from tidemark.specs import TableSpec

PIECE_BYTES = 4 << 20

_SMALLEST_BLOCK = 256 << 10
_LARGEST_BLOCK = 4 << 20
_TASK_BYTES = 128 << 20
_TASK_FILES = 2_000
_MAX_RECORD_BYTES = 512 << 20
_QUOTE, _COMMA, _CR, _LF = b'",\r\n'

# Maps each byte-order mark (BOM) to its encoding and code unit dtype.
_ENCODINGS = {
    codecs.BOM_UTF16_LE: ("utf-16-le", "<u2"),
    codecs.BOM_UTF16_BE: ("utf-16-be", ">u2"),
    codecs.BOM_UTF8: ("utf-8", "u1"),
    b"": ("utf-8", "u1"),
}
_CONTEXT = 2

_RECORD_ENDS = pa.struct([(name, pa.int64()) for name in ("records", "first", "last")])
_NOTES = pa.schema(
    [
        ("_turns_off", pa.bool_()),
        ("_switches", pa.int64()),
        ("_ends", pa.list_(_RECORD_ENDS)),
    ]
)
_CONTENT = pa.schema([("header", pa.string()), ("_records", pa.list_(pa.string()))])


def scan_csv(
    spark: SparkSession, paths: str | Sequence[str], skip_markers: bool = True
) -> CsvScan:
    """Create a `CsvScan` over the files returned by `list_files`."""
    return CsvScan(list_files(spark, paths, skip_markers))


class CsvScan:
    """A scan of the CSV files listed in `files`, which must have `path` and `size` columns.

    Any other columns, such as `file_name`, are passed through to every record. Files are decoded as
    UTF-16 if the BOM indicates it and as UTF-8 otherwise; undecodable bytes become U+FFFD. Records end at
    LF, CRLF or EOF. The BOM and empty lines are skipped, and whitespace is not trimmed.

    Quoted cells may contain commas, line breaks and doubled quotes. A quote only opens a quoted cell as
    its first character, and any text after the closing quote is appended to the cell. An unterminated quote
    consumes the rest of the file as one *unclosed* record, which no method drops unless requested. To support
    any length, its text is split into pieces of about `PIECE_BYTES`, numbered by a 1-based `piece_no`.
    """

    def __init__(self, files: DataFrame, block_bytes: int | None = None) -> None:
        if block_bytes is not None and block_bytes < 8:
            raise ValueError("A block must hold at least 8 bytes.")
        self.files = files
        self._origin = [
            quote_identifier(name)
            for name in files.columns
            if name not in ("path", "size")
        ]
        num_files, total_bytes, max_file_bytes = (
            value or 0
            for value in files.selectExpr("count(*)", "sum(size)", "max(size)").first()
        )
        num_tasks = max(
            files.sparkSession.sparkContext.defaultParallelism,
            total_bytes // _TASK_BYTES,
            num_files // _TASK_FILES,
        )
        block_bytes = (
            (
                block_bytes
                or min(
                    max(total_bytes // (4 * num_tasks), _SMALLEST_BLOCK), _LARGEST_BLOCK
                )
            )
            // 2
            * 2
        )
        blocks = (
            files.filter("size > 0")
            .selectExpr("*", f"explode(sequence(0, size - 1, {block_bytes})) AS _start")
            .selectExpr("*", f"least(_start + {block_bytes}, size) AS _stop")
        )
        if max_file_bytes > block_bytes:
            spans = materialize(
                _align_to_records(blocks.repartition(num_tasks, "path", "_start"))
            )
        else:
            whole_file_cols = (
                "0L AS _records_before",
                "bigint(NULL) AS _header_stop",
                "int(NULL) AS _piece_no",
            )
            spans = blocks.selectExpr("*", *whole_file_cols)
        self._spans = spans.repartition(num_tasks, "path", "_start")

    def records(
        self, with_headers: bool = False, skip_unclosed: bool = False
    ) -> DataFrame:
        """Return `path`, `header`, a 1-based `record_no` and `cells`. `with_headers` adds each header as record 0.

        An unclosed record fails the job unless `skip_unclosed` is set. Use `unclosed` to read the skipped records.
        """
        spans = (
            self._spans.filter("_piece_no IS NULL") if skip_unclosed else self._spans
        )
        records = _explode_records(_add_span_content(spans), with_headers)
        valid_df = (
            records.filter("unclosed_record IS NULL")
            if skip_unclosed
            else _fail_on_unclosed_quote(records)
        )
        return valid_df.selectExpr(
            *self._origin, "path", "header", "record_no", "cells"
        )

    def unclosed(self) -> DataFrame:
        """Return `path`, `record_no`, `piece_no` and the `unclosed_record` text. Only reads the tail of each file."""
        records = _explode_records(
            _add_span_content(
                self._spans.filter("_stop = size OR _piece_no IS NOT NULL")
            )
        )
        unclosed_df = records.filter("unclosed_record IS NOT NULL")
        return unclosed_df.selectExpr(
            *self._origin, "path", "record_no", "piece_no", "unclosed_record"
        )

    def cells(self) -> DataFrame:
        """Return one row per record and header column. Empty or missing cells are null; extra cells are dropped."""
        explode_expr = "posexplode(slice(arrays_zip(header, cells), 1, size(header)))"
        cell_cols = [
            "pos + 1 AS column_no",
            "col.header AS column_name",
            "nullif(col.cells, '') AS cell_value",
        ]
        id_cols = [*self._origin, "record_no"]
        return (
            self.records()
            .selectExpr(*id_cols, explode_expr)
            .selectExpr(*id_cols, *cell_cols)
        )

    def rows(self, column_names: Sequence[str]) -> DataFrame:
        """Return `record_no` and the requested columns as strings.

        Header matching is case-insensitive and uses the first of any duplicates. Columns missing from a file are null.
        """
        spans = _add_span_content(self._spans).selectExpr(
            "*", f"{header_indexes('header', column_names)} AS _slots"
        )
        columns = [
            f"get(cells, _slots[{index}]) AS {quote_identifier(name)}"
            for index, name in enumerate(column_names)
        ]
        return _fail_on_unclosed_quote(_explode_records(spans)).selectExpr(
            *self._origin, "record_no", *columns
        )

    def conformed(self, spec: TableSpec) -> DataFrame:
        """Return `record_no`, `piece_no`, `unclosed_record`, and the key and `cells` in `conform_schema` format."""
        column_mapping = f"transform({header_indexes('header', spec.names)}, (slot, index) -> struct(slot, index))"
        spans = _add_span_content(self._spans).selectExpr(
            "*", f"filter({column_mapping}, _column -> _column.slot >= 0) AS _columns"
        )
        map_entries = "transform(_columns, _column -> struct(_column.index, get(cells, _column.slot) AS text))"
        cells_expr = inline_struct(
            f"struct(map_from_entries(filter({map_entries}, _cell -> _cell.text != '')) AS cells)"
        )
        key_expr = (
            f"cells[{spec.names.index(spec.key)}] AS {quote_identifier(spec.key)}"
        )
        records = _explode_records(spans).selectExpr(
            *self._origin, "record_no", "piece_no", "unclosed_record", cells_expr
        )
        return records.selectExpr("*", key_expr)


def _add_span_content(spans: DataFrame) -> DataFrame:
    return add_columns(spans, _CONTENT, _read_spans).withColumn(
        "header", F.expr(split_cells("header"))
    )


def _explode_records(spans: DataFrame, with_headers: bool = False) -> DataFrame:
    records = spans.selectExpr(
        "* EXCEPT (_records)", "posexplode(_records) AS (_index, _record)"
    )
    parse_expr = inline_struct(
        parse_record("_record", is_unclosed="_piece_no IS NOT NULL")
    )
    parsed_df = records.selectExpr(
        "*",
        "_records_before + _index AS record_no",
        "nvl(_piece_no, 1) AS piece_no",
        parse_expr,
    )
    return (
        parsed_df
        if with_headers
        else parsed_df.filter("record_no > 0 OR unclosed_record IS NOT NULL")
    )


def _fail_on_unclosed_quote(records: DataFrame) -> DataFrame:
    error_message = "format_string('Record %d of %s has a quote that never closes.', record_no, path)"
    return records.filter(
        f"IF(unclosed_record IS NULL, true, raise_error({error_message}))"
    )


def _align_to_records(blocks: DataFrame) -> DataFrame:
    """Align block boundaries to the preceding record boundary, and split a trailing unclosed record into pieces.

    The window only processes one small metadata row per block.
    """
    preceding_window = (
        Window.partitionBy("path")
        .orderBy("_start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    toggles_at_last_reset = F.zeroifnull(
        F.max(F.when(F.col("_turns_off"), F.col("_switched"))).over(preceding_window)
    )
    boundary_cols = {
        "_ends": F.get("_ends", "_begins_quoted"),
        "_unclosed": F.expr(
            "_stop = size AND ((IF(_turns_off, 0, _begins_quoted) + _switches) % 2 <=> 1)"
        ),
    }
    span_cols = {
        "_start": F.zeroifnull(F.max("_ends.last").over(preceding_window)),
        "_stop": F.expr("IF(_stop = size AND NOT _unclosed, size, _ends.last)"),
        "_records_before": F.zeroifnull(F.sum("_ends.records").over(preceding_window)),
        "_header_stop": F.min("_ends.first").over(preceding_window),
    }
    piece_span = f"""struct(at AS _start, least(at + {PIECE_BYTES}, size) AS _stop,
        _records_before + zeroifnull(_ends.records) AS _records_before, index + 1 AS _piece_no)"""
    piece_spans = f"transform(sequence(coalesce(_stop, _start), size - 1, {PIECE_BYTES}), (at, index) -> {piece_span})"
    closed_span = "struct(_start, _stop, _records_before, int(NULL) AS _piece_no)"
    passthrough_cols = [
        *map(quote_identifier, blocks.drop("_start", "_stop").columns),
        "_header_stop",
    ]
    return (
        add_columns(blocks, _NOTES, _profile_blocks)
        .withColumn(
            "_switched", F.zeroifnull(F.sum("_switches").over(preceding_window))
        )
        .withColumn(
            "_begins_quoted",
            (F.col("_switched") - toggles_at_last_reset).bitwiseAND(1).cast("int"),
        )
        .withColumns(boundary_cols)
        .withColumns(span_cols)
        .selectExpr(
            *passthrough_cols,
            f"inline(concat(array({closed_span}), IF(_unclosed, {piece_spans}, array())))",
        )
        .filter("_stop > _start")
    )


class _CodeUnitReader:
    """Reads byte ranges of an open file as code units of its detected encoding."""

    def __init__(self, stream: pa.NativeFile) -> None:
        self._stream = stream
        self._mark = next(filter(stream.read_at(3, 0).startswith, _ENCODINGS))
        self._encoding, self._unit = _ENCODINGS[self._mark]
        self.width = np.dtype(self._unit).itemsize

    def units(self, start: int, stop: int) -> np.ndarray:
        """Read bytes `start` to `stop` with two code units of lookbehind, padding with line feeds at the file start."""
        if stop - start > _MAX_RECORD_BYTES:
            raise ValueError(
                f"The record at byte {start} is too long for one value; check its quotes."
            )
        if start:
            data = self._stream.read_at(
                stop - start + _CONTEXT * self.width, start - _CONTEXT * self.width
            )
        else:
            padding = "\n" * (_CONTEXT + len(self._mark) // self.width)
            data = padding.encode(self._encoding) + self._stream.read_at(
                stop, 0
            ).removeprefix(self._mark)
        if len(data) % self.width:
            data = data.decode(self._encoding, "replace").encode(self._encoding)
        return np.frombuffer(data, self._unit)

    def block(self, start: int, stop: int, size: int) -> np.ndarray:
        """Like `units`, but read past `stop` to complete a run of quotes that starts within the range."""
        chunks = [self.units(start, stop)]
        in_quote_run = (
            chunks[0][-1] == _QUOTE and (chunks[0][_CONTEXT - 1 :] != _QUOTE).any()
        )
        while in_quote_run and stop < size:
            start = stop
            stop = min(size, stop + _SMALLEST_BLOCK)
            lookahead = self.units(start, stop)[_CONTEXT:]
            chunks.append(lookahead[np.logical_and.accumulate(lookahead == _QUOTE)])
            in_quote_run = len(chunks[-1]) == len(lookahead)
        return np.concatenate(chunks)

    def records(self, start: int, stop: int) -> list[str]:
        """Split a byte range that starts on a record boundary into records, dropping line endings and empty lines."""
        units = self.units(start, stop)
        line_breaks = _find_line_breaks(units)
        line_breaks = line_breaks[_compute_quote_state(units, line_breaks)[1] % 2 == 0]
        starts = np.append(_CONTEXT, line_breaks + 1) * self.width
        stops = (
            np.append(line_breaks - (units[line_breaks - 1] == _CR), len(units))
            * self.width
        )
        content = units.tobytes()
        bounds = zip(starts.tolist(), stops.tolist())
        return [
            content[begin:end].decode(self._encoding, "replace")
            for begin, end in bounds
            if end > begin
        ]

    def piece(self, start: int, stop: int, is_first: bool) -> str:
        """Decode the characters that start in a byte range. Strips leading empty lines from a record's first piece."""
        start = max(start, len(self._mark)) if is_first else self._next_character(start)
        text = self._stream.read_at(self._next_character(stop) - start, start).decode(
            self._encoding, "replace"
        )
        return re.sub(r"\A(?:\r?\n)+", "", text) if is_first else text

    def _next_character(self, offset: int) -> int:
        lookahead = self._stream.read_at(min(3, self._stream.size() - offset), offset)
        units = np.frombuffer(lookahead, self._unit, len(lookahead) // self.width)
        is_continuation = (
            units & 0xC0 == 0x80 if self.width == 1 else units & 0xFC00 == 0xDC00
        )
        return offset + self.width * int(
            np.logical_and.accumulate(is_continuation).sum()
        )


def _find_line_breaks(units: np.ndarray) -> np.ndarray:
    return np.flatnonzero(units[_CONTEXT:] == _LF) + _CONTEXT


def _compute_quote_state(
    units: np.ndarray, positions: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """For each position, return whether the quote state was reset before it, and the toggles since the last reset."""
    quote_positions = np.flatnonzero(units == _QUOTE)
    run_starts = np.flatnonzero(np.diff(quote_positions, prepend=-2) > 1)
    odd_runs = quote_positions[
        run_starts[np.diff(run_starts, append=len(quote_positions)) % 2 == 1]
    ]
    odd_runs = odd_runs[odd_runs >= _CONTEXT]
    reset_indexes = np.flatnonzero(
        (units[odd_runs - 1] != _COMMA) & (units[odd_runs - 1] != _LF)
    )
    runs_before = np.searchsorted(odd_runs, positions)
    runs_at_last_reset = np.append(0, reset_indexes + 1)[
        np.searchsorted(reset_indexes, runs_before)
    ]
    return runs_at_last_reset > 0, runs_before - runs_at_last_reset


def _profile_blocks(batches: Batches) -> Batches:
    files = Files()

    def profile_block(path: str, size: int, start: int, stop: int) -> tuple:
        if stop - start == size:
            return None, None, None
        with files.open(path) as stream:
            reader = _CodeUnitReader(stream)
            units = reader.block(start, stop, size)
        line_breaks = _find_line_breaks(units)
        line_breaks = line_breaks[
            (units[line_breaks - 1] != _LF)
            & ((units[line_breaks - 1] != _CR) | (units[line_breaks - 2] != _LF))
        ]
        was_reset, toggles = _compute_quote_state(
            units, np.append(line_breaks, len(units))
        )
        offsets = start + (line_breaks + 1 - _CONTEXT) * reader.width
        ends_by_initial_state = [
            offsets[count[:-1] % 2 == 0] for count in (toggles, toggles + ~was_reset)
        ]
        boundary_stats = [
            (len(ends), ends[0], ends[-1]) if len(ends) else None
            for ends in ends_by_initial_state
        ]
        return bool(was_reset[-1]), toggles[-1], boundary_stats

    return map_batch_rows(
        batches, ["path", "size", "_start", "_stop"], _NOTES, profile_block
    )


def _read_spans(batches: Batches) -> Batches:
    """Read each span's records along with the header of its file."""
    files = Files()

    def read_span(
        path: str, start: int, stop: int, header_stop: int | None, piece_no: int | None
    ) -> tuple:
        with files.open(path) as stream:
            reader = _CodeUnitReader(stream)
            if piece_no:
                return None, [reader.piece(start, stop, is_first=piece_no == 1)]
            records = reader.records(start, stop)
            leading_records = (
                records if header_stop is None else reader.records(0, header_stop)
            )
        return next(iter(leading_records), None), records

    input_cols = ["path", "_start", "_stop", "_header_stop", "_piece_no"]
    return map_batch_rows(
        batches,
        input_cols,
        _CONTENT,
        read_span,
        weigh=lambda _, records: sum(map(len, records)),
    )
