"""Rewrite CSV files and tables as well-formed chunks, preserving record order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidemark.functions.names import chunk_file_name, file_stem
from tidemark.functions.sql import quote_identifier, quote_literal, string_array_literal
from tidemark.operators.ordering import require_positive
from tidemark.sources.csv_reader import CsvScan
from tidemark.sources.csv_writer import sink_csv_chunks
from tidemark.sources.listing import list_files
from tidemark.sources.paths import qualified
from tidemark.sources.tables import Journal

CHUNK_RECORDS = 10_000
NORMALIZED_RECORDS = 1_000_000


def split_csv(
    spark: SparkSession,
    paths: str | Sequence[str],
    max_records: int = CHUNK_RECORDS,
    quarantine: Journal | None = None,
    skip_markers: bool = True,
) -> DataFrame:
    """Split each file that `list_files` finds into a sibling `<stem>_chunks` folder, and return this run's manifest.

    Files are split by record, not by line, so a quoted line break never spans chunks. A file without records
    produces no chunk. Files that share a stem get numbered folders, in name order. A record with an unclosed
    quote goes to `quarantine`; without a quarantine, it fails the job before anything is written.
    """
    require_positive("record limit", max_records)
    scan = CsvScan(_number_duplicate_stems(list_files(spark, paths, skip_markers)))
    if quarantine:
        quarantine.append(scan.unclosed().drop("namesake_no"))
    return sink_csv_chunks(
        scan.records(skip_unclosed=quarantine is not None), max_records, _chunk_path()
    )


def normalize_csv(
    path: str,
    output_dir: str,
    quarantine: Journal,
    max_records: int = NORMALIZED_RECORDS,
    skip_markers: bool = True,
) -> DataFrame:
    """Rewrite a hand-edited file, or a folder of them, as well-formed UTF-8 under the same names in `output_dir`.

    To keep a single task from writing a huge file, `a.csv` rolls over to `a.csv.part-00000002.csv` and so on
    after `max_records`. Each part repeats the header and is written directly to `output_dir`, where a load or
    split reads the parts in record order.

    Returns `file_name`, `record_no` (0 for a header), `status` and `cells` of every record, as read back.
    The status is 'replaced' if a cell contains U+FFFD, else 'read'; 'unclosed' records go to `quarantine`.
    """
    spark = quarantine.spark
    if qualified(spark, output_dir) in (
        qualified(spark, path),
        qualified(spark, path).rpartition("/")[0],
    ):
        raise ValueError("The output needs a folder of its own, apart from the input.")
    scan = CsvScan(_number_duplicate_stems(list_files(spark, path, skip_markers)))
    unclosed = quarantine.append(scan.unclosed().drop("namesake_no"))
    destination = F.concat(F.lit(qualified(spark, output_dir) + "/"), "file_name")
    records = scan.records(with_headers=True, skip_unclosed=True).withColumn(
        "path", destination
    )
    manifest = sink_csv_chunks(
        records, max_records, _part_name(scan.files), with_headers=True
    )

    written_records = (
        scan_chunks(manifest)
        .records(with_headers=True)
        .filter("chunk_no = 1 OR record_no > 0")
    )
    return written_records.selectExpr(
        "file_name",
        f"(chunk_no - 1) * {max_records} + record_no AS record_no",
        r"IF(exists(cells, cell -> contains(cell, '\uFFFD')), 'replaced', 'read') AS status",
        "cells",
    ).union(unclosed.selectExpr("file_name", "record_no", "'unclosed'", "NULL"))


def export_csv(
    numbered_df: DataFrame, path: str, max_records: int = CHUNK_RECORDS
) -> DataFrame:
    """Write a table as the chunks that splitting a file at `path` would produce, and return their manifest.

    `record_no` defines the row order and must be consecutive from 1. All other columns are written.
    """
    location = qualified(numbered_df.sparkSession, path)
    column_names = [name for name in numbered_df.columns if name != "record_no"]
    records = numbered_df.selectExpr(
        f"{quote_literal(location.rpartition('/')[2])} AS file_name",
        f"{quote_literal(location)} AS path",
        f"{string_array_literal(column_names)} AS header",
        "record_no",
        f"array({', '.join(f'string({quote_identifier(name)})' for name in column_names)}) AS cells",
    )
    return sink_csv_chunks(
        records, max_records, chunk_file_name(file_stem("file_name"), "chunk_no")
    )


def scan_chunks(manifest: DataFrame) -> CsvScan:
    """Scan the chunks in `manifest`. Records include the source `file_name`, `chunk_no` and `chunk_file`."""
    chunk_file = "substring_index(chunk_path, '/', -1) AS chunk_file"
    return CsvScan(
        manifest.selectExpr("file_name", "chunk_no", chunk_file, "path", "size")
    )


def summarize_chunks(manifest: DataFrame) -> DataFrame:
    """Read each chunk back and return its `record_count`, `header`, `first_record` and `last_record`."""
    records = CsvScan(manifest.withColumnRenamed("record_count", "written")).records()
    # Shuffle only each chunk's first and last records, plus any beyond the written count.
    boundary_records = records.filter("record_no = 1 OR record_no >= written")
    return boundary_records.groupBy("file_name", "chunk_no", "chunk_path").agg(
        F.max("record_no").alias("record_count"),
        F.first("header").alias("header"),
        F.min_by("cells", "record_no").alias("first_record"),
        F.max_by("cells", "record_no").alias("last_record"),
    )


def _number_duplicate_stems(files: DataFrame) -> DataFrame:
    """Number files in a folder that differ only by extension, so they don't overwrite each other's chunks."""
    stem_window = Window.partitionBy(
        F.regexp_replace("path", r"\.[^./]*\z", "")
    ).orderBy("file_name")
    return files.withColumn("namesake_no", F.row_number().over(stem_window))


def _chunk_path() -> Column:
    return chunk_file_name(file_stem("file_name"), "chunk_no", F.col("namesake_no"))


def _part_name(files: DataFrame) -> Column:
    """Build the output file name for each chunk.

    If `files` already contains parts, new parts get an extra dash to avoid overwriting them or breaking record order.
    """
    dashes = (
        files.agg(
            F.max(F.regexp_extract("file_name", r"\.part(-+)\d+\.csv\z", 1))
        ).first()[0]
        or ""
    )
    part_name = F.format_string(f"%s.part-{dashes}%08d.csv", "file_name", "chunk_no")
    return F.when(F.col("chunk_no") == 1, F.col("file_name")).otherwise(part_name)
