"""Tests for chunked copies from a fetcher to the object store. Failures and corrupt files are simulated."""

from __future__ import annotations

import hashlib
import threading
import tracemalloc
from contextlib import contextmanager, nullcontext
from types import SimpleNamespace

import pytest

from tests.support import rows
from tidemark.session import create_local_df
from tidemark.sources.downloads import FolderFetcher, StreamingDownloader
from tidemark.sources.object_store import INVALID_KEY_MESSAGE, ObjectStore

REQUEST_SCHEMA = (
    "url STRING, object_key STRING, writes BOOLEAN, content_size INT, checksum STRING"
)


@pytest.fixture
def store(tmp_path):
    return ObjectStore(str(tmp_path), "at/")


def make_streaming_downloader(fetch) -> StreamingDownloader:
    return StreamingDownloader(
        SimpleNamespace(max_tasks=2, connect=lambda: nullcontext(contextmanager(fetch)))
    )


def test_large_file_is_copied_in_bounded_memory(spark, store):
    def iter_chunks():
        return (bytes([i]) * (1 << 20) for i in range(200))

    def fetch(url):
        tracemalloc.start()
        yield 200, iter_chunks()
        peak_bytes = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        if peak_bytes > 8 << 20:
            raise ValueError(f"{peak_bytes} bytes were held at once")

    digest = hashlib.md5()
    for chunk in iter_chunks():
        digest.update(chunk)
    request_df = create_local_df(
        spark, [("any", "large", True, None, None)], REQUEST_SCHEMA
    )
    results = rows(
        make_streaming_downloader(fetch).copy_into(store, request_df, "url"),
        "download_error",
        "size_bytes",
        "md5",
    )
    assert results == [(None, 200 << 20, digest.hexdigest())]
    assert rows(
        store.measure_objects(request_df, checksums=True), "stored_bytes", "stored_md5"
    ) == [results[0][1:]]


def test_only_complete_verified_download_overwrites_object(spark, tmp_path, store):
    def iter_chunks(url):
        yield from [b"ab"] * (url != "empty")
        if url == "breaks":
            raise ConnectionError("reset")

    def fetch(url):
        yield 503 if url == "busy" else 200, iter_chunks(url)

    cases = [
        ("ok", "a", True, 2, hashlib.md5(b"ab").hexdigest().upper()),
        ("empty", "b", True, 0, ""),
        ("breaks", "c", True, None, None),
        ("busy", "d", True, None, None),
        ("ok", "e", True, 3, None),
        ("ok", "f", True, None, "0" * 32),
        ("ok", "g", False, None, None),
        (None, "h", True, None, None),
        ("ok", "i/..", True, None, None),
        ("ok", "j", True, None, None),
    ]
    for object_key in "abcdefgh":
        (tmp_path / object_key).write_bytes(b"old")
    (tmp_path / "j").mkdir()
    results_df = make_streaming_downloader(fetch).copy_into(
        store, create_local_df(spark, cases, REQUEST_SCHEMA), "url", verify=True
    )

    *results, dir_conflict_result = rows(
        results_df, "object_key", "size_bytes", "download_error", "store_error"
    )
    assert dir_conflict_result[3] and results == [
        ("a", 2, None, None),
        ("b", 0, None, None),
        ("c", None, "ConnectionError: reset", None),
        ("d", None, "HTTP 503", None),
        *((object_key, 2, None, None) for object_key in "efg"),
        ("h", None, "No address.", None),
        ("i/..", 2, None, INVALID_KEY_MESSAGE),
    ]
    stored_objects = {
        path.name: path.read_bytes() for path in tmp_path.iterdir() if path.is_file()
    }
    assert stored_objects == dict.fromkeys("cdefgh", b"old") | {"a": b"ab", "b": b""}


def test_local_copies_run_on_main_thread(spark, tmp_path, store):
    class ThreadNameFetcher(FolderFetcher):
        def connect(self):
            return nullcontext(
                lambda url: nullcontext(
                    (200, [threading.current_thread().name.encode()])
                )
            )

    request_df = create_local_df(
        spark, [("any", "thread", True, None, None)], REQUEST_SCHEMA
    )
    StreamingDownloader(ThreadNameFetcher(f"file:{tmp_path}", max_tasks=1)).copy_into(
        store, request_df, "url"
    ).collect()
    assert (tmp_path / "thread").read_text() == "MainThread"
