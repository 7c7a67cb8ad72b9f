import gzip
import io
import json
import zipfile
import zlib
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.llm.support import with_conflicting_columns
from tests.support import fail_first_task_attempts, rows
from tidemark.llm.warc_reader import inflate, read_index, read_records, resolve_revisits
from tidemark.llm.warc_writer import ArchiveOptions, write_packages
from tidemark.llm.zip_directory import read_directory
from tidemark.session import create_local_df


def make_pages_df(spark, records):
    return create_local_df(spark, records, "page_id BIGINT, url STRING, html STRING")


def make_zip(
    members: dict[str, bytes], deflated: tuple[str, ...] = (), comment: bytes = b""
) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = comment
        for name, data in members.items():
            package.writestr(
                name,
                data,
                zipfile.ZIP_DEFLATED if name in deflated else zipfile.ZIP_STORED,
            )
    return buffer.getvalue()


def write_and_read_index(spark, path: Path, content: bytes):
    path.write_bytes(content)
    return read_index(
        create_local_df(
            spark, [(path.as_uri(),), (path.as_uri(),), (None,)], "path STRING"
        )
    )


def make_third_party_members() -> dict[str, bytes]:
    """Build the ZIP members of a third-party package: uncompressed records and an index gzipped line by line."""
    records = [
        b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nno%d\r\n\r\n" % i
        for i in range(3)
    ]
    size = len(records[0])
    entries = [
        {"url": f"u{i}", "filename": "a.warc", "offset": str(i * size), "length": size}
        for i in range(3)
    ]
    lines = ["!meta 0 {}", *(f"key 2025 {json.dumps(entry)}" for entry in entries)]
    index = b"".join(gzip.compress(f"{line}\n".encode()) for line in lines)
    return {"indexes/index.cdx.gz": index, "archive/a.warc": b"".join(records)}


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_members_in_zip_and_zip64_central_directories(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    members = {"first": b"PK\x05\x06" * 30, "ördner/empty": b"", "last": b"short"}
    content = make_zip(
        members, comment=b"PK\x05\x06 looks like the end of the directory"
    )
    assert (b"PK\x06\x06" in content) == zip64
    entries = read_directory(pa.BufferReader(content))
    assert {
        name: content[offset : offset + length] for name, _, offset, length in entries
    } == members


def test_rejects_corrupt_zip_files():
    # Corrupt a valid ZIP file in several ways.
    content = make_zip({"a": b"data"})
    for corrupted in (
        b"",
        content[:-5],
        content.replace(b"PK\x01\x02", b"????"),
        content[3:],
    ):
        with pytest.raises(ValueError, match="ZIP"):
            list(read_directory(pa.BufferReader(corrupted)))


def test_pages_round_trip_and_duplicates_become_revisits(spark, as_if_large, tmp_path):
    warc_like_html = "é" * 40 + "\r\n\r\nWARC/1.1\r\n\r\n</p>"
    assert len(warc_like_html.encode()) == 100
    htmls = [
        None,
        "",
        "x" * 99,
        "x" * 99,
        warc_like_html,
        warc_like_html,
        warc_like_html,
        "<p>" * 1_000_000,
    ]
    urls = [
        None,
        "",
        "http://a.example/\r\nWARC-Type: forged",
        "https://www.b.example/ü",
    ] * 2
    input_rows = [
        *zip(range(8), urls, htmls),
        (4, urls[4], warc_like_html),
        (None, None, warc_like_html),
    ]
    pages_df = with_conflicting_columns(
        make_pages_df(spark, input_rows), "payload", "original"
    )
    packages_df = write_packages(
        pages_df, str(tmp_path), ArchiveOptions(package_bytes=500)
    )
    assert sum(row.records for row in packages_df.collect()) == len(input_rows)
    for path in tmp_path.glob("*.wacz"):
        with zipfile.ZipFile(path) as package:
            assert package.testzip() is None
            assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
                b"WARC/1.1\r\n"
            )

    records_df = read_records(read_index(packages_df)).selectExpr(
        "*", "BIGINT(headers['warc-page-id']) AS page_id"
    )
    resolved_df = resolve_revisits(records_df, ["page_id", "payload"]).selectExpr(
        "page_id",
        "record_type",
        "original.page_id",
        "STRING(coalesce(original.payload, payload))",
    )
    type_and_original_by_id = {
        id_: ("revisit", 4) if id_ in (None, 5, 6) else ("response", None)
        for id_, _, _ in input_rows
    }
    expected = [
        (id_, *type_and_original_by_id[id_], html or "") for id_, _, html in input_rows
    ]
    assert sorted(rows(resolved_df), key=str) == sorted(expected, key=str)


def test_packages_from_failed_task_attempts_are_not_listed(
    spark, tmp_path, monkeypatch
):
    fail_first_task_attempts(spark, monkeypatch)
    packages_df = write_packages(
        make_pages_df(spark, [(i, f"u{i}", "<p>") for i in range(9)]), str(tmp_path)
    )
    assert rows(read_records(read_index(packages_df)), "url") == [
        (f"u{i}",) for i in range(9)
    ]
    assert len(list(tmp_path.glob("*.wacz"))) == 2 * packages_df.count()


def test_filtered_index_reads_only_selected_byte_ranges_of_third_party_package(
    spark, tmp_path
):
    members = make_third_party_members()
    # Corrupt the first record so that reading it would fail.
    members["archive/a.warc"] = members["archive/a.warc"].replace(b"WARC/", b"?????", 1)
    index_df = write_and_read_index(
        spark,
        tmp_path / "a.wacz",
        make_zip(members, deflated=("indexes/index.cdx.gz",)),
    )
    records_df = read_records(index_df.filter("url != 'u0'"))
    assert rows(records_df, "record_type", "payload") == [
        ("resource", b"no1"),
        ("resource", b"no2"),
    ]


@pytest.mark.parametrize("framing", [-zlib.MAX_WBITS, 16 + zlib.MAX_WBITS])
@pytest.mark.parametrize("size", [0, 1 << 20, (1 << 20) + 1, (3 << 20) + 77])
def test_inflate_yields_bounded_chunks_regardless_of_compression_ratio(framing, size):
    compressed = 2 * zlib.compress(b"\n" * size, wbits=framing)
    for read_size in (7, len(compressed)):
        chunks = list(
            inflate(
                (
                    compressed[offset : offset + read_size]
                    for offset in range(0, len(compressed), read_size)
                ),
                framing,
            )
        )
        assert b"".join(chunks) == b"\n" * 2 * size and max(map(len, chunks)) <= 1 << 20
    with pytest.raises(ValueError, match="cut short"):
        list(inflate([compressed[:-1]], framing))


def test_rejects_compressed_archive_member(spark, tmp_path):
    with pytest.raises(PythonException, match="compressed as a whole"):
        write_and_read_index(
            spark,
            tmp_path / "a.wacz",
            make_zip(make_third_party_members(), deflated=("archive/a.warc",)),
        ).collect()


def test_empty_input_writes_no_packages(spark, tmp_path):
    packages_df = write_packages(make_pages_df(spark, []), str(tmp_path))
    assert (
        rows(resolve_revisits(read_records(read_index(packages_df)), ["url"]))
        == list(tmp_path.iterdir())
        == []
    )
