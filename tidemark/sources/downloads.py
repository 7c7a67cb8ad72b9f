"""Download the file referenced by each row's URL."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass, field
from functools import partial
from itertools import chain
from typing import Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import is_valid_object_key
from tidemark.operators.skew import fits_broadcast, salted_join
from tidemark.operators.sparse import prefilter_by_keys
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches, add_columns, append_batch_columns
from tidemark.sources.object_store import INVALID_KEY_MESSAGE, ObjectStore, put_chunks
from tidemark.sources.paths import Files
from tidemark.sources.web import RequestError

MIN_ERROR_STATUS = 400

# Expected size and checksum of a file version. Null and '' values are not checked.
INTEGRITY_COLUMNS = ("content_size", "checksum")

_STATUS = pa.field("http_status", pa.int32())
_ERROR = pa.field("download_error", pa.string())
_RESPONSE_SCHEMA = pa.schema([_STATUS, ("body", pa.binary()), _ERROR])
_COPY_RESULT_SCHEMA = pa.schema(
    [
        _STATUS,
        ("size_bytes", pa.int64()),
        ("md5", pa.string()),
        _ERROR,
        ("store_error", pa.string()),
    ]
)

# Opens a URL and yields the response's status code and body chunks.
Fetch = Callable[[str], AbstractContextManager[tuple[int, Iterable[bytes]]]]


def is_corrupt(size_col: str, md5_col: str) -> Column:
    """Return whether the actual size or MD5 differs from the row's `INTEGRITY_COLUMNS`. Never null."""
    return F.expr(
        f"({size_col} != content_size OR checksum != '' AND lower(checksum) != {md5_col}) IS TRUE"
    )


class Downloader(Protocol):
    def fetch_binary(
        self, df: DataFrame, url_col: str, keep: Column | None = None
    ) -> DataFrame:
        """Add `http_status`, `body` and `download_error`. A failed request has a null body and only affects its row.

        `keep` is an optional expression over `body` that replaces it as soon as it is read.
        """
        ...

    def copy_into(
        self, store: ObjectStore, df: DataFrame, url_col: str, verify: bool = False
    ) -> DataFrame:
        """Download each row's file and, where `writes` is true, store it under `object_key` in the same task.

        Adds `http_status`, `size_bytes`, `md5`, `download_error` and `store_error`. Objects are replaced
        atomically. With `verify`, files flagged by `is_corrupt` are not written. Materialize the result once.
        """
        ...


class Fetcher(Protocol):
    """A service that serves files, such as a `WebService`. At most `max_tasks` tasks call it concurrently."""

    max_tasks: int

    def connect(self) -> AbstractContextManager[Fetch]:
        """Open a client shared by a task's threads. An `OSError` or `ValueError` from a fetch only fails that file."""
        ...


@dataclass(frozen=True)
class ArchiveDownloader:
    """Serves downloads from a table of recorded responses, with one `http_status` and `body` per URL.

    Responses that were not requested are filtered out at the scan. Requests are broadcast if they fit
    the broadcast threshold, which avoids shuffling the response bodies.
    """

    responses: DataFrame

    def fetch_binary(
        self, df: DataFrame, url_col: str, keep: Column | None = None
    ) -> DataFrame:
        requests_df = materialize(df)
        status = F.col("http_status")
        responses_df = prefilter_by_keys(
            self.responses.filter(status.isNotNull()), requests_df, [url_col]
        ).select(
            url_col,
            status,
            F.when(
                status < MIN_ERROR_STATUS, F.col("body") if keep is None else keep
            ).alias("body"),
            F.when(
                status >= MIN_ERROR_STATUS, F.format_string("HTTP %d", status)
            ).alias("download_error"),
        )
        if fits_broadcast(requests_df):
            matched_df = F.broadcast(requests_df).join(responses_df, url_col)
        else:
            # Bodies compress so well that their on-disk size is not a safe estimate for a broadcast. The hint
            # forces a shuffle hash join with the requests as the build side, so bodies are streamed without a sort.
            matched_df = salted_join(
                requests_df.hint("shuffle_hash"),
                responses_df,
                [url_col],
                F.struct(*df.columns),
                "inner",
            )
        unmatched_df = requests_df.join(
            responses_df.select(url_col), url_col, "left_anti"
        )
        return matched_df.unionByName(
            unmatched_df.withColumn("download_error", F.lit("No response.")), True
        )

    def copy_into(
        self, store: ObjectStore, df: DataFrame, url_col: str, verify: bool = False
    ) -> DataFrame:
        fingerprint_cols = "bigint(length(body)) AS size_bytes", "md5(body) AS md5"
        fetched_df = self.fetch_binary(df, url_col).selectExpr("*", *fingerprint_cols)
        should_write = (
            F.col("writes") & ~is_corrupt("size_bytes", "md5")
            if verify
            else F.col("writes")
        )
        return store.sink_objects(
            fetched_df.withColumn("body", F.when(should_write, F.col("body")))
        )


@dataclass(frozen=True)
class StreamingDownloader:
    """Downloads through a `Fetcher`, with up to `concurrency` concurrent requests per task.

    Copies are streamed to the store in chunks, so memory usage is independent of file size.
    When both source and destination are local, each task copies files sequentially.
    """

    fetcher: Fetcher
    concurrency: int = 8

    def fetch_binary(
        self, df: DataFrame, url_col: str, keep: Column | None = None
    ) -> DataFrame:
        fetched_df = add_columns(
            self._spread(df),
            _RESPONSE_SCHEMA,
            partial(_download_batches, self.fetcher, self.concurrency, url_col),
        )
        return (
            fetched_df
            if keep is None
            else fetched_df.withColumn("body", F.when(F.isnotnull("body"), keep))
        )

    def copy_into(
        self, store: ObjectStore, df: DataFrame, url_col: str, verify: bool = False
    ) -> DataFrame:
        request_fields = [
            F.col(url_col).alias("url"),
            "object_key",
            is_valid_object_key("object_key").alias("storable"),
            "writes",
        ]
        requests_df = self._spread(df).withColumn(
            "_request",
            F.struct(*request_fields, *(INTEGRITY_COLUMNS if verify else ())),
        )
        copy_fn = partial(
            _copy_batches,
            self.fetcher,
            self.concurrency,
            store.create(df.sparkSession),
            store.client_options,
        )
        return add_columns(requests_df, _COPY_RESULT_SCHEMA, copy_fn).drop("_request")

    def _spread(self, df: DataFrame) -> DataFrame:
        return df.repartition(self.fetcher.max_tasks, *df.columns)


@dataclass(frozen=True)
class FolderFetcher:
    """Serves files from a folder or bucket, such as an export. `root` includes a scheme; URLs are relative to it."""

    root: str
    max_tasks: int = 64
    client_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    @property
    def is_local(self) -> bool:
        return Files(self.client_options).is_local(self.root)

    @contextmanager
    def connect(self) -> Iterator[Fetch]:
        files = Files(self.client_options)

        @contextmanager
        def fetch(relative_path: str) -> Iterator[tuple[int, Iterable[bytes]]]:
            if ".." in relative_path.split("/"):
                raise ValueError("The address lies outside the folder.")
            uri = f"{self.root.rstrip('/')}/{relative_path.lstrip('/')}"
            yield (404, ()) if files.size(uri) is None else (200, files.chunks(uri))

        yield fetch


class _Download:
    """A lazy request, sent when `chunks` is read. Size and checksum update per chunk; an error ends the stream."""

    def __init__(self, fetch: Fetch, url: str | None) -> None:
        self.status: int | None = None
        self.error = None if url else "No address."
        self.chunks = self._read(fetch, url) if url else iter(())
        self._size = 0
        self._digest = hashlib.md5(usedforsecurity=False)

    def fingerprint(self) -> tuple[int | None, str | None]:
        """Consume any remaining chunks and return the size and MD5 digest of the whole file."""
        for _ in self.chunks:
            pass
        return (None, None) if self.error else (self._size, self._digest.hexdigest())

    def is_sound(
        self, content_size: int | None = None, checksum: str | None = None
    ) -> bool:
        size, digest = self.fingerprint()
        return (
            not self.error
            and content_size in (None, size)
            and (checksum or digest).lower() == digest
        )

    def _read(self, fetch: Fetch, url: str) -> Iterator[bytes]:
        try:
            with fetch(url) as (self.status, chunks):
                if self.status >= MIN_ERROR_STATUS:
                    self.error = f"HTTP {self.status}"
                    return
                for chunk in chunks:
                    self._size += len(chunk)
                    self._digest.update(chunk)
                    yield chunk
        except RequestError as error:
            self.error = str(error)
        except (OSError, ValueError) as error:
            self.error = f"{type(error).__name__}: {error}"


def _download_batches(
    fetcher: Fetcher, concurrency: int, url_col: str, batches: Batches
) -> Batches:
    with fetcher.connect() as fetch, ThreadPoolExecutor(concurrency) as pool:

        def download_file(url: str | None) -> tuple:
            download = _Download(fetch, url)
            body = b"".join(download.chunks)
            return download.status, None if download.error else body, download.error

        for batch in batches:
            for start in range(0, batch.num_rows, concurrency):
                rows = batch.slice(start, concurrency)
                yield append_batch_columns(
                    rows,
                    _RESPONSE_SCHEMA,
                    list(pool.map(download_file, rows[url_col].to_pylist())),
                )


def _copy_batches(
    fetcher: Fetcher,
    concurrency: int,
    root: str,
    client_options: Mapping,
    batches: Batches,
) -> Batches:
    files = Files(client_options)
    with fetcher.connect() as fetch, ThreadPoolExecutor(concurrency) as pool:

        def copy_file(
            url: str | None,
            object_key: str,
            storable: bool,
            writes: bool,
            **expected: object,
        ) -> tuple:
            download = _Download(fetch, url)
            store_error = None if storable else INVALID_KEY_MESSAGE
            first_chunk = next(download.chunks, b"")
            if storable and writes and not download.error:
                chunks = chain([first_chunk], download.chunks)
                should_commit = partial(download.is_sound, **expected)
                store_error = put_chunks(
                    files, f"{root}/{object_key}", chunks, should_commit
                )
            return download.status, *download.fingerprint(), download.error, store_error

        # Copy sequentially on local disk, where thread switching costs more than the I/O wait.
        is_local = (
            isinstance(fetcher, FolderFetcher)
            and fetcher.is_local
            and files.is_local(root)
        )
        map_fn = map if is_local else pool.map
        for batch in filter(len, batches):
            results = map_fn(
                lambda request: copy_file(**request), batch["_request"].to_pylist()
            )
            yield append_batch_columns(batch, _COPY_RESULT_SCHEMA, list(results))
