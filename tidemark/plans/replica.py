"""The standard directory layout of a replica."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tidemark.crm import LINK_TABLE, LINKS, VERSION_TABLE
from tidemark.plans.file_sync import FileSync
from tidemark.plans.record_sync import RecordSync
from tidemark.plans.sync import SyncOptions
from tidemark.sources.downloads import Downloader
from tidemark.sources.object_store import ObjectStore
from tidemark.sources.paths import exists
from tidemark.sources.ranged_table import RangePartitionedTable
from tidemark.sources.ranges import MANIFESTS_DIR
from tidemark.sources.state import STATE_TABLE, SyncState
from tidemark.sources.tables import AppendTable, BucketedTable, Journal, SnapshotTable
from tidemark.specs import TableSpec

LINK_LEDGER = "link_ledger"
FILE_LEDGER = "file_ledger"


class Replica:
    """Tables, cursors, ledgers and quarantines, each stored in a subfolder of `root` with the same name.

    `initial` returns a table's initial rows by name; without it, tables start empty. With `range_rows`,
    merge targets are `RangePartitionedTable`s, registered in the `catalog` database if one is given.
    With `num_buckets`, the link table is a `BucketedTable` instead.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        initial: Callable[[str], DataFrame | None] | None = None,
        num_buckets: int | None = None,
        range_rows: int | None = None,
        catalog: str = "",
    ) -> None:
        self.spark = spark
        self.root = root.rstrip("/")
        self._initial = initial or (lambda name: None)
        self._buckets = num_buckets
        self._range_rows = range_rows
        self._catalog = catalog

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def journal(self, name: str) -> Journal:
        return Journal(self.spark, self.path(name))

    def snapshot_table(self, spec: TableSpec) -> SnapshotTable:
        path = self.path(spec.name)
        initial_df = self._initial(spec.name)
        if self._range_rows is None:
            if exists(self.spark, f"{path}/{MANIFESTS_DIR}"):
                raise ValueError(
                    f"{path} is partitioned by key range, so it needs the setting range_rows."
                )
            return SnapshotTable(self.spark, path, spec, initial_df)
        catalog_name = f"{self._catalog}.{spec.name}" if self._catalog else None
        return RangePartitionedTable(
            self.spark, path, spec, self._range_rows, initial_df, catalog_name
        )

    def append_table(self, spec: TableSpec) -> AppendTable:
        return AppendTable(
            self.spark, self.path(spec.name), spec, self._initial(spec.name)
        )

    @cached_property
    def links(self) -> SnapshotTable:
        if self._buckets is None:
            return self.snapshot_table(LINK_TABLE)
        name = LINK_TABLE.name
        return BucketedTable(
            self.spark, self.path(name), LINK_TABLE, self._buckets, self._initial(name)
        )

    @cached_property
    def versions(self) -> SnapshotTable:
        return self.snapshot_table(VERSION_TABLE)

    @cached_property
    def state(self) -> SyncState:
        return SyncState(
            self.spark, self.path(STATE_TABLE.name), self._initial(STATE_TABLE.name)
        )

    def link_sync(self, options: SyncOptions = SyncOptions()) -> RecordSync:
        return RecordSync(LINKS, self.links, self.journal(LINK_LEDGER), options)

    def file_sync(
        self,
        store: ObjectStore,
        downloader: Downloader,
        options: SyncOptions = SyncOptions(),
    ) -> FileSync:
        return FileSync(
            self.versions, store, downloader, self.journal(FILE_LEDGER), options
        )
