"""Read WARC records directly from ZIP packages (WACZ layout) without extracting them.

A package contains WARC files as uncompressed members under `archive/` and CDXJ indexes under `indexes/`.
`read_index` loads the indexes into a DataFrame of byte ranges, which can be filtered before reading.
`read_records` partitions the ranges across tasks, so a single large package is read in parallel.
"""

from __future__ import annotations

import gzip
import json
import zlib
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.zip_directory import DEFLATED, STORED, ZipMember, read_directory
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.session import get_parallelism
from tidemark.sources.batches import Batches
from tidemark.sources.paths import Files

_INDEX_SUFFIXES = (".cdxj", ".cdx", ".cdxj.gz", ".cdx.gz")
_GZIP_MAGIC = b"\x1f\x8b"
_RAW_DEFLATE = -zlib.MAX_WBITS
_GZIP = 16 + zlib.MAX_WBITS

_BYTES_PER_TASK_RANGE = 4 << 20
_BYTES_PER_READ = 1 << 20
_MAX_GAP_BYTES = 1 << 12
_ENTRIES_PER_BATCH = 10_000

_TEXT, _NUMBER = pa.string(), pa.int64()
_INDEX_SCHEMA = pa.schema(
    {
        "path": _TEXT,
        "offset": _NUMBER,
        "length": _NUMBER,
        "url": _TEXT,
        "timestamp": _TEXT,
        "mime": _TEXT,
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": _TEXT,
        "record_type": _TEXT,
        "url": _TEXT,
        "refers_to_id": _TEXT,
        "headers": pa.map_(_TEXT, _TEXT),
        "http_head": _TEXT,
        "payload": pa.binary(),
    }
)


class _ByteRange(NamedTuple):
    path: str
    offset: int
    length: int


def read_index(packages_df: DataFrame) -> DataFrame:
    """Return one row per indexed record in the package at each fully qualified `path`.

    Null and duplicate paths are ignored. Each row has the package `path`, the record's `offset` and `length`
    in that file, and its `url`, `timestamp` and `mime`. The job fails if a package is corrupt, has no index
    or uses ZIP compression for its WARC members.
    """

    def read_partition(batches: Batches) -> Batches:
        fs = Files()
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with fs.open(path) as file:
                try:
                    for entries in batched(
                        _iter_index_entries(file, path), _ENTRIES_PER_BATCH
                    ):
                        yield _to_record_batch(entries, _INDEX_SCHEMA)
                except (ValueError, KeyError, zlib.error) as error:
                    raise ValueError(
                        f"Cannot read the package {path}: {error}"
                    ) from error

    paths_df = (
        packages_df.select("path")
        .dropna()
        .repartition(get_parallelism(packages_df.sparkSession), "path")
        .distinct()
    )
    return paths_df.mapInArrow(read_partition, from_arrow_schema(_INDEX_SCHEMA))


def read_records(index_df: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, coalescing nearby byte ranges into a single request.

    Each row has `record_id`, `record_type`, `url`, `refers_to_id`, all WARC `headers` keyed by lowercase
    name, `http_head` if the record contains an HTTP message, and the raw `payload`.
    """

    def read_partition(batches: Batches) -> Batches:
        fs = Files()
        requested_ranges = (
            _ByteRange(*row)
            for batch in batches
            for row in zip(*batch.to_pydict().values())
        )
        for path, file_ranges in groupby(
            requested_ranges, lambda byte_range: byte_range.path
        ):
            with fs.open(path) as file:
                for group in _coalesce_ranges(file_ranges):
                    start = group[0].offset
                    data = file.read_at(
                        max(
                            byte_range.offset + byte_range.length
                            for byte_range in group
                        )
                        - start,
                        start,
                    )
                    records = [
                        parse_record(data[offset - start : offset - start + length])
                        for _, offset, length in group
                    ]
                    yield _to_record_batch(records, _RECORD_SCHEMA)

    return (
        index_df.select(*_ByteRange._fields)
        .repartition(
            get_parallelism(index_df.sparkSession),
            "path",
            F.expr(f"offset DIV {_BYTES_PER_TASK_RANGE}"),
        )
        .sortWithinPartitions("path", "offset")
        .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
    )


def resolve_revisits(records_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add an `original` struct containing `columns` from the record that each revisit refers to.

    The struct is null for non-revisit records and when the referenced record is missing. Only revisits and
    their originals are joined. `records_df` is materialized to scratch storage first, so drop the payload
    column unless it is needed.
    """
    records_df = materialize(records_df.drop("original"))
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits_df = records_df.where(is_revisit)
    non_revisits_df = records_df.where(~is_revisit)
    originals_df = non_revisits_df.select(
        F.col("record_id").alias("refers_to_id"), F.struct(*columns).alias("original")
    )
    originals_df = originals_df.join(
        revisits_df.select("refers_to_id").distinct(), "refers_to_id"
    )
    originals_df = materialize(originals_df.dropDuplicates(["refers_to_id"]))
    resolved_df = lookup_join(revisits_df, originals_df, ["refers_to_id"], "record_id")
    return non_revisits_df.unionByName(resolved_df, allowMissingColumns=True)


def parse_record(data: bytes) -> tuple:
    """Parse a plain or gzipped WARC record into a tuple matching `_RECORD_SCHEMA`."""
    record = gzip.decompress(data) if data.startswith(_GZIP_MAGIC) else data
    header_bytes, _, body = record.partition(b"\r\n\r\n")
    version, *lines = (
        header_bytes.decode(errors="replace")
        .replace("\r\n ", " ")
        .replace("\r\n\t", " ")
        .split("\r\n")
    )
    headers = {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines)
    }
    content_length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= content_length <= len(body):
        raise ValueError("An index points at bytes that are not a whole WARC record.")
    http_head, payload = None, body[:content_length]
    if headers.get("content-type", "").startswith("application/http"):
        http_head_bytes, _, payload = payload.partition(b"\r\n\r\n")
        http_head = http_head_bytes.decode("latin-1")
    header_values = map(
        headers.get,
        ("warc-record-id", "warc-type", "warc-target-uri", "warc-refers-to"),
    )
    return *header_values, list(headers.items()), http_head, payload


def _iter_index_entries(file: pa.NativeFile, path: str) -> Iterator[tuple]:
    members = {member.name: member for member in read_directory(file)}
    index_names = [
        name
        for name in members
        if name.startswith("indexes/") and name.endswith(_INDEX_SUFFIXES)
    ]
    if not index_names:
        raise ValueError("It has no index.")
    for line in (
        line for name in index_names for line in _iter_member_lines(file, members[name])
    ):
        if not line.strip() or line.startswith(b"!"):
            continue
        _, timestamp, entry_json = line.decode().split(" ", 2)
        entry = json.loads(entry_json)
        archive = members[f"archive/{entry['filename']}"]
        offset = int(entry["offset"])
        length = int(entry["length"])
        if (
            archive.method != STORED
            or not 0 <= offset <= offset + length <= archive.length
        ):
            raise ValueError(
                f"{archive.name} is compressed as a whole, or shorter than its index says."
            )
        yield path, archive.offset + offset, length, entry.get(
            "url"
        ), timestamp, entry.get("mime")


def _iter_member_lines(file: pa.NativeFile, member: ZipMember) -> Iterator[bytes]:
    """Yield the lines of an index file, reading and decompressing it in chunks."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(f"{member.name} uses compression method {member.method}.")
    end = member.offset + member.length
    chunks = (
        file.read_at(min(_BYTES_PER_READ, end - pos), pos)
        for pos in range(member.offset, end, _BYTES_PER_READ)
    )
    if member.method == DEFLATED:
        chunks = inflate(chunks, _RAW_DEFLATE)
    if member.name.endswith(".gz"):
        chunks = inflate(chunks, _GZIP)
    partial_line = b""
    for chunk in chunks:
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from lines
    yield partial_line


def inflate(chunks: Iterable[bytes], wbits: int) -> Iterator[bytes]:
    """Decompress one or more concatenated streams into bounded-size chunks, regardless of compression ratio."""
    decompressor = None
    for chunk in chunks:
        while chunk:
            if decompressor is None or decompressor.eof:
                decompressor = zlib.decompressobj(wbits)
            yield decompressor.decompress(chunk, _BYTES_PER_READ)
            chunk = (
                decompressor.unused_data
                if decompressor.eof
                else decompressor.unconsumed_tail
            )
    if decompressor and not decompressor.eof:
        yield decompressor.flush()
        if not decompressor.eof:
            raise ValueError("An index is cut short.")


def _coalesce_ranges(ranges: Iterable[_ByteRange]) -> Iterator[list[_ByteRange]]:
    """Group byte ranges sorted by offset, starting a new group after a large gap or at the read size limit."""
    group: list[_ByteRange] = []
    for byte_range in ranges:
        if group and byte_range.offset > min(
            group[-1].offset + group[-1].length + _MAX_GAP_BYTES,
            group[0].offset + _BYTES_PER_READ,
        ):
            yield group
            group = []
        group.append(byte_range)
    yield group


def _to_record_batch(rows: Sequence[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(column, field.type) for column, field in zip(zip(*rows), schema)],
        schema=schema,
    )
