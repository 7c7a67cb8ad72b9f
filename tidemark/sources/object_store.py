"""A flat object store backed by a folder or bucket that is accessible from every executor."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, suppress
from dataclasses import dataclass, field
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tidemark.functions.names import MAX_KEY_BYTES, is_valid_object_key
from tidemark.session import get_parallelism
from tidemark.sources.batches import (
    Batches,
    add_columns,
    append_batch_columns,
    map_batch_rows,
)
from tidemark.sources.listing import list_files
from tidemark.sources.paths import Files, qualified

INVALID_KEY_MESSAGE = f"The store takes no key with '/' or over {MAX_KEY_BYTES} bytes."

_MAX_CONCURRENT_REQUESTS = 16

_BODY_SCHEMA = pa.schema([("body", pa.binary())])
_OBJECT_STATS_SCHEMA = pa.schema(
    [("stored_bytes", pa.int64()), ("stored_md5", pa.string())]
)
_STORE_ERROR_SCHEMA = pa.schema([("store_error", pa.string())])


@dataclass(frozen=True)
class ObjectStore:
    """Stores objects directly under `root`. An object's public URL is `base_url` plus its key.

    `client_options`, such as `endpoint_override`, `region` or `role_arn`, are passed to the Arrow filesystem client.
    """

    root: str
    base_url: str
    client_options: Mapping[str, object] = field(default_factory=dict, repr=False)

    def identity(self, spark: SparkSession) -> str:
        """Return the fully qualified root URI, which is the same on every machine. Ledgers record it with each copy."""
        return qualified(spark, self.root)

    def create(self, spark: SparkSession) -> str:
        """Create the root folder if it does not exist, and return the store's `identity`."""
        root = self.identity(spark)
        Files(self.client_options).make_folder(root)
        return root

    def inventory(self, spark: SparkSession) -> DataFrame:
        """List every `object_key`. This runs in a single task, so prefer an inventory report for large buckets."""
        return list_files(spark, self.root).selectExpr("file_name AS object_key")

    def sink_objects(self, objects_df: DataFrame) -> DataFrame:
        """Write each row's `body` under its `object_key`, overwriting any existing object.

        Returns the rows with `store_error` in place of `body`; a failed write only affects its own row.
        Rows with a null body are not written. The writes run in the tasks that hold the bodies
        every time the result is evaluated, so materialize it once.
        """
        root = self.create(objects_df.sparkSession)
        schema = StructType(
            [*objects_df.drop("body").schema, StructField("store_error", StringType())]
        )
        flagged_df = objects_df.withColumn(
            "_storable", is_valid_object_key("object_key")
        )
        return flagged_df.mapInArrow(
            partial(_put_objects, root, self.client_options), schema
        )

    def read_objects(self, keys_df: DataFrame) -> DataFrame:
        """Add the `body` stored under each row's `object_key`, or null if the object does not exist.

        Listing a flat store cannot be parallelized, so objects are read by key from an inventory.
        """
        return self._look_at(keys_df, _BODY_SCHEMA, _get_objects)

    def measure_objects(self, keys_df: DataFrame, checksums: bool = False) -> DataFrame:
        """Add the size of each row's object as `stored_bytes`, or null if the object does not exist.

        With `checksums`, each object is also streamed in chunks to compute `stored_md5`.
        """
        return self._look_at(
            keys_df, _OBJECT_STATS_SCHEMA, partial(_stat_objects, checksums)
        )

    def _look_at(
        self,
        keys_df: DataFrame,
        added_schema: pa.Schema,
        batch_fn: Callable[..., Batches],
    ) -> DataFrame:
        spark = keys_df.sparkSession
        # Partition by the key's hash: after a groupBy on the key, Spark would skip the shuffle and coalesce small partitions.
        partitioned_df = keys_df.repartition(
            get_parallelism(spark), F.xxhash64("object_key")
        )
        partitioned_df = partitioned_df.withColumn(
            "_storable", is_valid_object_key("object_key")
        )
        return add_columns(
            partitioned_df,
            added_schema,
            partial(batch_fn, self.identity(spark), self.client_options),
        ).drop("_storable")


class _WriteRejectedError(Exception):
    """Raised to abort a write before the file is committed under its final name."""


def put_chunks(
    files: Files, uri: str, chunks: Iterable[bytes], should_commit: Callable[[], bool]
) -> str | None:
    """Stream chunks to `uri`, replacing the object only if `should_commit` then passes. Returns any error message."""
    chunk_iter = iter(chunks)
    try:
        head = list(islice(chunk_iter, 2))
        if len(head) < 2:
            # A single-chunk file can be validated before writing, so it needs no temporary file.
            if should_commit():
                files.write(uri, b"".join(head))
            return None
        with suppress(_WriteRejectedError), files.create(uri) as stream:
            for chunk in chain(head, chunk_iter):
                stream.write(chunk)
            if not should_commit():
                raise _WriteRejectedError
    except (OSError, pa.ArrowInvalid) as error:
        return str(error)
    return None


@contextmanager
def _open_request_mapper(files: Files, root: str) -> Iterator[Callable]:
    """Yield a threaded `map` to hide a remote store's latency, or a sequential one for local disk, where it is faster."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_REQUESTS) as pool:
        yield map if files.is_local(root) else pool.map


def _stat_objects(
    checksums: bool, root: str, client_options: Mapping[str, object], batches: Batches
) -> Batches:
    files = Files(client_options)

    def stat_object(key: str, is_valid_key: bool) -> tuple[int | None, str | None]:
        size = files.size(f"{root}/{key}") if is_valid_key and "\0" not in key else None
        if size is None or not checksums:
            return size, None
        digest = hashlib.md5(usedforsecurity=False)
        for chunk in files.chunks(f"{root}/{key}"):
            digest.update(chunk)
        return size, digest.hexdigest()

    with _open_request_mapper(files, root) as map_fn:
        for batch in filter(len, batches):
            stats = list(
                map_fn(
                    stat_object,
                    *batch.select(["object_key", "_storable"]).to_pydict().values(),
                )
            )
            yield append_batch_columns(batch, _OBJECT_STATS_SCHEMA, stats)


def _put_objects(
    root: str, client_options: Mapping[str, object], batches: Batches
) -> Batches:
    files = Files(client_options)

    def put_object(
        key: str, is_valid_key: bool, body: bytes | None
    ) -> tuple[str | None]:
        if not is_valid_key:
            return (INVALID_KEY_MESSAGE,)
        try:
            if body is not None:
                files.write(f"{root}/{key}", body)
        except (OSError, pa.ArrowInvalid) as error:
            return (str(error),)
        return (None,)

    with _open_request_mapper(files, root) as map_fn:
        for batch in filter(len, batches):
            errors = list(
                map_fn(
                    put_object,
                    *batch.select(["object_key", "_storable", "body"])
                    .to_pydict()
                    .values(),
                )
            )
            yield append_batch_columns(
                batch.drop_columns(["body", "_storable"]), _STORE_ERROR_SCHEMA, errors
            )


def _get_objects(
    root: str, client_options: Mapping[str, object], batches: Batches
) -> Batches:
    files = Files(client_options)

    def get_object(key: str, is_valid_key: bool) -> tuple[bytes | None]:
        if not is_valid_key:
            return (None,)
        try:
            with files.open(f"{root}/{key}") as stream:
                return (stream.read(),)
        except FileNotFoundError:
            return (None,)

    return map_batch_rows(
        batches,
        ["object_key", "_storable"],
        _BODY_SCHEMA,
        get_object,
        weigh=lambda body: len(body or b""),
    )
