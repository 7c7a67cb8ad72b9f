"""Write web pages as WARC records in ZIP packages (WACZ layout), deduplicating identical payloads."""

from __future__ import annotations

import gzip
import hashlib
import json
import string
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import text_blocks
from tidemark.operators.sparse import sparse_join
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches
from tidemark.sources.paths import Files, qualified

PAGE_ID_HEADER = "WARC-Page-ID"

_ARCHIVE_FILE_NAME = "data.warc.gz"
_MAX_RECORDS_PER_PACKAGE = 100_000
_HTTP_HEADER_TEMPLATE = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"


@dataclass(frozen=True)
class ArchiveOptions:
    """Writer options. Payloads under `min_revisit_bytes` are not deduplicated. Packages roll over at `package_bytes`."""

    min_revisit_bytes: int = 100
    package_bytes: int = 1 << 30
    compression_level: int = 1
    captured_at: datetime = field(default_factory=lambda: datetime.now(UTC))


def write_packages(
    pages_df: DataFrame, output_dir: str, options: ArchiveOptions | None = None
) -> DataFrame:
    """Write one record per (`page_id`, `url`, `html`) row and return each package's `path` and `records` count.

    Among pages with identical payloads, the lowest ID is written as a response and the rest as revisits of it.
    Null IDs sort last, null HTML becomes an empty payload, and a null or empty URL becomes 'urn:page:<id>'.
    URL characters that are invalid in a header are percent-encoded. Exact duplicate rows produce identical
    records. Other columns are ignored, and empty input produces no packages.

    Each task attempt writes to unique file names, and the result lists only files from successful attempts.
    Read the returned paths rather than the whole directory, which may contain output from failed attempts.
    """
    options = options or ArchiveOptions()
    spark = pages_df.sparkSession
    base_path = qualified(spark, output_dir)
    run_id = uuid.uuid4().hex[:12]
    payloads_df = pages_df.selectExpr(
        "BIGINT(page_id) AS page_id",
        "STRING(url) AS url",
        "BINARY(coalesce(html, '')) AS payload",
    )
    payloads_df = payloads_df.withColumn("digest", F.sha2("payload", 256))
    originals_df = materialize(
        payloads_df.filter(F.length("payload") >= options.min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.count("*").alias("copies"),
            F.expr("min(struct(page_id IS NULL AS last, page_id, url)) AS original"),
        )
        .filter("copies > 1")
        .drop("copies")
    )

    def write_partition(batches: Batches) -> Batches:
        fs = Files()
        blocks = (
            batch[block] for batch in batches for block in text_blocks(batch["payload"])
        )
        page_iter = chain.from_iterable(block.to_pylist() for block in blocks)
        for package_index, first_page in enumerate(page_iter):
            path = f"{base_path}/{run_id}-{TaskContext.get().taskAttemptId():08d}-{package_index:03d}.wacz"
            fs.make_folder(base_path)
            with fs.create(path) as stream:
                record_count = _write_package(
                    stream, chain([first_page], page_iter), options
                )
            yield pa.record_batch({"path": [path], "records": [record_count]})

    joined_df = sparse_join(payloads_df, originals_df, ["digest"], "page_id")
    return materialize(
        joined_df.mapInArrow(write_partition, "path STRING, records BIGINT")
    )


def _write_package(
    stream: pa.NativeFile, pages: Iterator[dict], options: ArchiveOptions
) -> int:
    """Write pages until the package is full or `pages` is exhausted, and return the number written."""
    date = f"{options.captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{options.captured_at:%Y%m%d%H%M%S}"
    entries: list[dict] = []

    def serialize_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            headers, block = _build_record(page, date)
            header_text = "".join(
                f"{name}: {value}\r\n"
                for name, value in headers.items()
                if value is not None
            )
            record = b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)
            compressed = gzip.compress(record, options.compression_level, mtime=0)
            mime = "warc/revisit" if headers["WARC-Type"] == "revisit" else "text/html"
            location = {
                "filename": _ARCHIVE_FILE_NAME,
                "offset": offset,
                "length": len(compressed),
            }
            entries.append(
                {
                    "url": headers["WARC-Target-URI"],
                    "mime": mime,
                    "status": 200,
                    **location,
                }
            )
            offset += len(compressed)
            yield compressed
            if (
                offset >= options.package_bytes
                or len(entries) == _MAX_RECORDS_PER_PACKAGE
            ):
                return

    with zipfile.ZipFile(stream, "w", zipfile.ZIP_STORED) as package:
        resources = [
            _write_member(package, f"archive/{_ARCHIVE_FILE_NAME}", serialize_records())
        ]
        index_lines = sorted(
            f"{_to_surt_key(entry['url'])} {timestamp} {json.dumps(entry)}\n"
            for entry in entries
        )
        resources.append(
            _write_member(
                package, "indexes/index.cdxj", ["".join(index_lines).encode()]
            )
        )
        page_list = [
            {"format": "json-pages-1.0", "id": "pages"},
            *({"url": e["url"], "ts": date} for e in entries),
        ]
        resources.append(
            _write_member(
                package,
                "pages/pages.jsonl",
                ["\n".join(map(json.dumps, page_list)).encode()],
            )
        )
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        _write_member(package, "datapackage.json", [json.dumps(manifest).encode()])
    return len(entries)


def _write_member(package: zipfile.ZipFile, name: str, chunks: Iterable[bytes]) -> dict:
    """Write a ZIP member and return its resource entry for the manifest."""
    checksum, size = hashlib.sha256(), 0
    with package.open(zipfile.ZipInfo(name), "w", force_zip64=True) as member:
        for chunk in chunks:
            checksum.update(chunk)
            size += member.write(chunk)
    return {
        "name": name.rpartition("/")[2],
        "path": name,
        "hash": f"sha256:{checksum.hexdigest()}",
        "bytes": size,
    }


def _build_record(page: dict, date: str) -> tuple[dict, bytes]:
    """Build the WARC headers and content block for a page."""
    digest = page["digest"]
    record_id, uri = _get_record_id_and_uri(page, digest)
    original_id, original_uri = (
        _get_record_id_and_uri(page["original"], digest)
        if page["original"]
        else (record_id, uri)
    )
    is_revisit = original_id != record_id
    block = _HTTP_HEADER_TEMPLATE.format(len(page["payload"])).encode() + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{digest}",
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": original_id,
            "WARC-Refers-To-Target-URI": original_uri,
            "WARC-Refers-To-Date": date,
        }
    return headers, block


def _get_record_id_and_uri(page: dict, digest: str) -> tuple[str, str]:
    """Return a page's record ID and target URI. Both are deterministic, so revisits in any task can reference them."""
    uri = quote(page["url"] or f"urn:page:{page['page_id']}", safe=string.punctuation)
    uuid_name = f"{page['page_id']} {uri} {digest}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, uuid_name).urn}>", uri


def _to_surt_key(uri: str) -> str:
    """Convert a URI to the SURT key used to sort the index, e.g. 'http://www.a.org/b' becomes 'org,a)/b'."""
    _, separator, address = uri.lower().partition("://")
    host, _, path = address.partition("/")
    return (
        f"{','.join(reversed(host.removeprefix('www.').split('.')))})/{path}"
        if separator
        else uri
    )
