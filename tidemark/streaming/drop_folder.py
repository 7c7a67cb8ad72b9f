"""A streaming source that emits the names of files arriving in a folder.

Spark's built-in file source skips empty files and names starting with '_' or '.', and tracks every name
indefinitely. This source diffs the folder against its previous listing. If there are new names, it saves the
listing under the next sequence number, which is the stream's offset. A trigger with no new files therefore
starts no job, and a replayed micro-batch contains exactly the same files as before.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from tidemark.session import clone_session
from tidemark.sources.listing import LISTING_SCHEMA, MARKER_FILE_PATTERN, list_path
from tidemark.sources.paths import Files, exists, qualified


def read_file_arrivals(
    spark: SparkSession, folder: str, listings: str, skip_markers: bool = True
) -> DataFrame:
    """Stream the `file_name`, `path` and `size` of each file that appears directly in `folder`.

    `listings` is a folder that is part of the stream's checkpoint. Removed files are no longer tracked, so memory
    use scales with the folder's current size rather than its history. See `list_files` for `skip_markers`.
    """
    if not exists(spark, folder):
        raise FileNotFoundError(f"No folder at {folder!r}.")
    spark = clone_session(spark)
    # Without this, an availableNow run of a Python source would stop after replaying an uncommitted micro-batch.
    spark.conf.set("spark.sql.streaming.triggerAvailableNowWrapper.enabled", "true")
    spark.dataSource.register(DropFolderDataSource)
    path_options = {
        "folder": qualified(spark, folder),
        "listings": qualified(spark, listings),
    }
    return spark.readStream.load(
        format=DropFolderDataSource.name(), skip_markers=skip_markers, **path_options
    )


class DropFolderDataSource(DataSource):
    @classmethod
    def name(cls) -> str:
        return "tidemark_drop_folder"

    def schema(self) -> str:
        return LISTING_SCHEMA

    def streamReader(self, schema: object) -> FileArrivalStreamReader:
        return FileArrivalStreamReader(
            self.options["folder"],
            self.options["listings"],
            self.options["skip_markers"] == "true",
        )


class FileArrivalStreamReader(DataSourceStreamReader):
    """A reader whose offsets number the saved listings. Each listing has every file present, with an `is_new` flag."""

    def __init__(self, folder: str, listings: str, skip_markers: bool) -> None:
        self._folder = folder
        self._listings = listings
        self._skip_markers = skip_markers
        self._number: int | None = None
        self._known = pa.array([], pa.string())

    def initialOffset(self) -> dict:
        return {"listing": 0}

    def latestOffset(self) -> dict:
        fs = Files()
        if self._number is None:
            self._resume(fs)
        listing = list_path(fs, self._folder)
        if self._skip_markers:
            listing = listing.filter(
                pc.invert(
                    pc.match_substring_regex(listing["file_name"], MARKER_FILE_PATTERN)
                )
            )
        is_new = pc.invert(pc.is_in(listing["file_name"], self._known))
        if pc.any(is_new).as_py():
            with fs.create(self._path(self._number + 1)) as stream:
                pq.write_table(listing.append_column("is_new", is_new), stream)
            self._number += 1
        self._known = listing["file_name"]
        return {"listing": self._number}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        return [
            InputPartition(offset + 1)
            for offset in range(start["listing"], end["listing"])
        ]

    def read(self, partition: InputPartition) -> Iterator[pa.RecordBatch]:
        listing = self._stored(Files(), partition.value)
        yield from listing.filter(listing["is_new"]).drop_columns("is_new").to_batches()

    def _resume(self, fs: Files) -> None:
        fs.make_folder(self._listings)
        stems = (
            name.partition(".")[0]
            for name in list_path(fs, self._listings)["file_name"].to_pylist()
        )
        self._number = max((int(stem) for stem in stems if stem.isdigit()), default=0)
        if self._number:
            self._known = self._stored(fs, self._number)["file_name"]

    def _stored(self, fs: Files, offset: int) -> pa.Table:
        with fs.open(self._path(offset)) as stream:
            return pq.read_table(stream)

    def _path(self, offset: int) -> str:
        return f"{self._listings}/{offset:08d}.parquet"
