"""Write numbered CSV chunks with exact file names, which Spark's built-in writers do not support."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.functions.csv_text import pad_or_truncate_cells, to_quoted_line
from tidemark.operators.ordering import require_positive
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches
from tidemark.sources.paths import Files

_CHUNK_COLUMNS = ["file_name", "chunk_no", "chunk_path", "path"]
_MANIFEST_SCHEMA = pa.schema(
    [
        (name, pa.int64() if name == "chunk_no" else pa.string())
        for name in _CHUNK_COLUMNS
    ]
    + [("record_count", pa.int64()), ("size", pa.int64())]
)


def sink_csv_chunks(
    records: DataFrame, max_records: int, chunk_path: Column, with_headers: bool = False
) -> DataFrame:
    """Write each file's records as consecutive chunks of up to `max_records`, and return a manifest.

    `records` must have the schema of `CsvScan.records`; read it `with_headers` to also write header-only
    files. `chunk_path` is the output path relative to the source file's directory and may reference
    `chunk_no`. Chunks are UTF-8, include the header, quote every field and overwrite existing files of the
    same name. Rows are repartitioned by chunk, so a large file is written by many tasks in parallel.

    The manifest has `file_name`, `chunk_no`, `chunk_path`, `path`, `record_count` and `size`.
    """
    require_positive("record limit", max_records)
    needs_header = (
        f"record_no > {int(with_headers)} AND (record_no - 1) % {max_records} = 0"
    )
    header_line = f"IF({needs_header}, {to_quoted_line('header')}, '')"
    lines_df = records.selectExpr(
        "* EXCEPT (header, cells)",
        f"greatest(record_no - 1, 0) DIV {max_records} + 1 AS chunk_no",
        f"concat({header_line}, {to_quoted_line(pad_or_truncate_cells('cells', 'size(header)'))}) AS line",
    )
    sorted_df = (
        lines_df.repartition("path", "chunk_no")
        .sortWithinPartitions(F.xxhash64("path", "chunk_no"), "path", "record_no")
        .withColumn("chunk_path", chunk_path)
        .withColumn(
            "path",
            F.expr("concat(left(path, length(path) - length(file_name)), chunk_path)"),
        )
        .select(*_CHUNK_COLUMNS, "record_no", "line")
    )
    return materialize(
        sorted_df.mapInArrow(_write_chunks, from_arrow_schema(_MANIFEST_SCHEMA))
    )


def _group_by_chunk(batches: Batches) -> Iterator[tuple[dict, pa.RecordBatch]]:
    """Yield (chunk metadata, rows) for each run of consecutive rows that belong to the same chunk."""
    for batch in batches:
        run_ends = pc.run_end_encode(batch["path"]).run_ends.to_pylist()
        for start, stop in zip([0, *run_ends], run_ends):
            yield batch.select(_CHUNK_COLUMNS).slice(start, 1).to_pylist()[0], batch[
                start:stop
            ]


def _write_chunks(batches: Batches) -> Batches:
    files = Files()
    manifest = []
    for chunk, runs in groupby(_group_by_chunk(batches), key=lambda run: run[0]):
        files.make_folder(chunk["path"].rpartition("/")[0])
        record_count = size = 0
        with files.create(chunk["path"]) as stream:
            for _, rows in runs:
                record_count += pc.sum(pc.greater(rows["record_no"], 0)).as_py()
                text = pc.binary_join(
                    pa.ListArray.from_arrays([0, len(rows)], rows["line"]), ""
                )[0]
                size += stream.write(text.as_buffer())
        manifest.append({**chunk, "record_count": record_count, "size": size})
    yield pa.RecordBatch.from_pylist(manifest, _MANIFEST_SCHEMA)
