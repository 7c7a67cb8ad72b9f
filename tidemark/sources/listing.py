"""List the files in a drop folder."""

from __future__ import annotations

import logging
from collections.abc import Sequence

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.scratch import materialize_counting
from tidemark.session import create_local_df
from tidemark.sources.batches import Batches
from tidemark.sources.paths import Files, qualified

logger = logging.getLogger(__name__)

LISTING_SCHEMA = "file_name STRING, path STRING, size BIGINT"

# Matches Hadoop success markers, checksum files and in-progress copies, and our own temporary files.
MARKER_FILE_PATTERN = r"\A(_SUCCESS|\..+\.crc|.+\._COPYING_|\.[0-9a-f]{32}\.part)\z"

_FILES_PER_BATCH = 10_000
_MAX_LOGGED_NAMES = 10


def list_files(
    spark: SparkSession, paths: str | Sequence[str], skip_markers: bool = True
) -> DataFrame:
    """Return `file_name`, `path` and `size` for the given files and the files in the given folders (non-recursive).

    The listing runs once, on the executors. Unlike Spark's file sources, it includes empty files and names
    starting with '.' or '_'. With `skip_markers`, `_SUCCESS`, `.x.crc` and `x._COPYING_` files are skipped
    and logged unless they are passed explicitly. Raises `FileNotFoundError` if a path does not exist.
    """
    files = Files()
    uris = sorted(
        {
            qualified(spark, path)
            for path in ([paths] if isinstance(paths, str) else paths)
        }
    )
    for uri in uris:
        client, path = files.locate(uri)
        if client.get_file_info(path).type == fs.FileType.NotFound:
            raise FileNotFoundError(f"No file or folder at {uri!r}.")
    files_df = create_local_df(spark, zip(uris), "uri STRING").mapInArrow(
        _list_batches, LISTING_SCHEMA
    )
    is_skipped = (
        F.lit(skip_markers)
        & F.col("file_name").rlike(MARKER_FILE_PATTERN)
        & ~F.col("path").isin(uris)
    )
    listing_df, skipped_count = materialize_counting(
        files_df.distinct() if len(uris) > 1 else files_df, is_skipped
    )
    if skipped_count:
        sample_names = [
            row.file_name
            for row in listing_df.filter(is_skipped).take(_MAX_LOGGED_NAMES)
        ]
        logger.warning(
            "Skipped %d marker files, such as %s.",
            skipped_count,
            ", ".join(sample_names),
        )
    return listing_df.filter(~is_skipped)


def list_path(files: Files, uri: str) -> pa.Table:
    """List a single file, or the files in a folder (non-recursive), as a table matching `LISTING_SCHEMA`."""
    client, path = files.locate(uri)
    path_info = client.get_file_info(path)
    entries = (
        [path_info]
        if path_info.is_file
        else [e for e in client.get_file_info(fs.FileSelector(path)) if e.is_file]
    )
    names = [entry.base_name for entry in entries]
    paths = [uri if path_info.is_file else f"{uri}/{name}" for name in names]
    sizes = pa.array([entry.size for entry in entries], pa.int64())
    return pa.table(
        {
            "file_name": pa.array(names, pa.string()),
            "path": pa.array(paths, pa.string()),
            "size": sizes,
        }
    )


def _list_batches(batches: Batches) -> Batches:
    files = Files()
    for uri in (uri for batch in batches for uri in batch["uri"].to_pylist()):
        yield from list_path(files, uri).to_batches(_FILES_PER_BATCH)
