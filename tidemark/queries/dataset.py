"""Query input dataset backed by a directory of Parquet tables."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from tidemark.operators.coercion import conform_schema
from tidemark.operators.cursor import Cursor, get_cursor
from tidemark.operators.skew import repartition_if_small
from tidemark.plans.csv_load import TextRows
from tidemark.plans.replica import Replica
from tidemark.plans.sync import SyncOptions
from tidemark.scratch import new_scratch_path
from tidemark.sources.downloads import ArchiveDownloader
from tidemark.sources.folder import TableFolder
from tidemark.sources.object_store import ObjectStore
from tidemark.sources.state import STATE_TABLE
from tidemark.specs import FeedSpec, TableSpec, parse_table_specs

STORE_URL = "https://store.example/files/"
CONTACT_TABLE = "contact_replica"

# Trial runs use a fixed run time and skip failures so that their results are reproducible.
RUN_TIME = datetime(2025, 11, 1)
TRIAL_SYNC_OPTIONS = SyncOptions(on_error="skip", run_time=RUN_TIME)


class Dataset(TableFolder):
    """A directory of input tables, with scratch space for trial runs of jobs."""

    def cursor(self, feed: FeedSpec) -> Cursor:
        return get_cursor(self.table(STATE_TABLE.name), feed.state_name)

    def start(self, feed: FeedSpec) -> datetime:
        """Return the exclusive start time of the feed's next run."""
        return self.cursor(feed).start(TRIAL_SYNC_OPTIONS.initial_time)

    def contact_export(self) -> TextRows:
        spec = self.specs[CONTACT_TABLE]
        export = repartition_if_small(self.table("contact_export"), "row_no")
        spec_columns = {name.lower() for name in spec.names}
        extra_columns = [
            name for name in export.columns if name.lower() not in spec_columns
        ]
        return TextRows(
            conform_schema(export, spec, keep=extra_columns),
            spec,
            ("row_no", "file_name"),
        )

    @cached_property
    def specs(self) -> dict[str, TableSpec]:
        return parse_table_specs(self.table("column_specs"))

    @cached_property
    def replica(self) -> Replica:
        """A replica in scratch space, seeded from this directory's tables."""
        return Replica(self.spark, new_scratch_path(self.spark, "replica"), self.table)

    @cached_property
    def store(self) -> ObjectStore:
        return ObjectStore(self.replica.path("store"), STORE_URL)

    @cached_property
    def downloader(self) -> ArchiveDownloader:
        return ArchiveDownloader(self.table("file_payloads"))
