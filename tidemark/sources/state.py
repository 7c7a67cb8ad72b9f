"""The sync state table, which stores one cursor per feed."""

from __future__ import annotations

import hashlib
from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.functions.stamps import as_utc, utc_now
from tidemark.operators.cursor import Cursor, get_cursor
from tidemark.operators.merge import (
    UNCHANGED,
    set_audit_timestamp,
    insert_if_absent,
    upsert_columns,
    upsert_overwrite,
)
from tidemark.session import create_local_df
from tidemark.sources.paths import child_names
from tidemark.sources.tables import Journal, SnapshotTable
from tidemark.specs import ColumnSpec, TableSpec

STATE_TABLE = TableSpec(
    "sync_state",
    (
        ColumnSpec("state_name", is_key=True),
        ColumnSpec("last_record_id"),
        ColumnSpec("last_system_modstamp", "DateTime"),
        ColumnSpec("last_updated_date_time", "DateTime"),
    ),
)


class CursorStore(Protocol):
    """Interface a sync uses to read and commit its cursor."""

    def cursor(self, name: str) -> Cursor: ...

    def commit(self, name: str, cursor: Cursor, now: datetime) -> None: ...


class SyncState:
    """Parquet-backed cursor store. The latest row in each feed's journal overrides the initial rows.

    An update is written only to its own feed's journal, so jobs on different feeds can commit concurrently.
    """

    def __init__(
        self, spark: SparkSession, path: str, initial: DataFrame | None = None
    ) -> None:
        self._spark = spark
        self._start = SnapshotTable(spark, path, STATE_TABLE, initial)
        self._feeds = f"{path.rstrip('/')}/feeds"

    def create(self) -> None:
        self._start.create()

    def read(self) -> DataFrame:
        latest_df = self._newest_rows(child_names(self._spark, self._feeds))
        initial_df = self._start.read()
        return (
            initial_df
            if latest_df is None
            else upsert_overwrite(initial_df, latest_df, STATE_TABLE.key).drop("action")
        )

    def rows(self) -> list[tuple]:
        """Return one tuple per feed, in `STATE_TABLE` column order."""
        return list(map(tuple, self.read().collect()))

    def cursor(self, name: str) -> Cursor:
        latest_df = self._newest_rows([_hash_state_name(name)])
        return get_cursor(self._start.read() if latest_df is None else latest_df, name)

    def commit(self, name: str, cursor: Cursor, now: datetime | None = None) -> None:
        """Store a feed's cursor, unconditionally replacing the previous value."""
        self._append((name, cursor.record_id, cursor.stamp, as_utc(now or utc_now())))

    def seed(self, names: Sequence[str], now: datetime | None = None) -> None:
        """Insert an empty cursor for each named feed that has no row yet."""
        cursors_df = self._rows(dict.fromkeys(names, Cursor()))
        self._write(insert_if_absent(self.read(), cursors_df, STATE_TABLE.key), now)

    def reset(
        self, timestamps: Mapping[str, datetime], now: datetime | None = None
    ) -> None:
        """Advance or rewind cursors to the given timestamps, preserving their last record ids."""
        cursors_df = self._rows(
            {name: Cursor(as_utc(timestamp)) for name, timestamp in timestamps.items()}
        )
        self._write(
            upsert_columns(
                self.read(), cursors_df, STATE_TABLE.key, ["last_system_modstamp"]
            ),
            now,
        )

    def _rows(self, cursors: Mapping[str, Cursor]) -> DataFrame:
        rows = [
            (name, cursor.record_id, cursor.stamp, None)
            for name, cursor in cursors.items()
        ]
        return create_local_df(self._spark, rows, STATE_TABLE.schema)

    def _write(self, merged_df: DataFrame, now: datetime | None) -> None:
        changed_df = set_audit_timestamp(
            merged_df, "last_updated_date_time", now
        ).filter(F.col("action") != UNCHANGED)
        for row in changed_df.select(*STATE_TABLE.names).collect():
            self._append(row)

    def _append(self, row: Sequence) -> None:
        self._journal(_hash_state_name(row[0])).append(
            create_local_df(self._spark, [row], STATE_TABLE.schema)
        )

    def _newest_rows(self, folder_names: Sequence[str]) -> DataFrame | None:
        latest_commits = (
            next(self._journal(name).commits(), None) for name in folder_names
        )
        folders = [commit.folder for commit in latest_commits if commit]
        return (
            self._spark.read.schema(STATE_TABLE.schema).parquet(*folders)
            if folders
            else None
        )

    def _journal(self, folder_name: str) -> Journal:
        return Journal(self._spark, f"{self._feeds}/{folder_name}")


def _hash_state_name(state_name: str) -> str:
    """Hash a state name into a safe folder name, since names may contain any character or differ only by case."""
    return hashlib.sha256(state_name.encode()).hexdigest()[:32]
