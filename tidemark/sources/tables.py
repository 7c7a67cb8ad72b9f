"""Parquet tables that remain readable if a writer fails mid-write.

Every write goes to a new numbered folder and is committed once Spark writes its `_SUCCESS` marker
there. Nothing is overwritten or deleted. A table supports only one writer at a time.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidemark.functions.sql import quote_identifier, quote_literal
from tidemark.operators.merge import (
    INSERTED,
    UNCHANGED,
    UPDATED,
    action_counts,
    get_matching_updates,
    merge_newer_wins,
    replace_rows,
    update_from_join,
    get_rows_to_upsert,
)
from tidemark.operators.ordering import require_positive
from tidemark.scratch import materialize_counting
from tidemark.session import override_session_conf, create_local_df
from tidemark.sources.paths import child_names, exists, qualified
from tidemark.specs import TableSpec

_COMMIT_FOLDER_PATTERN = re.compile(r"(?P<number>\d{8})(?:-(?P<label>[\w.-]+))?")
_SUCCESS_MARKER_CONF = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


class Commit(NamedTuple):
    folder: str
    label: str | None
    number: int


@dataclass(frozen=True)
class WriteResult:
    """The number of table rows a write inserted and updated.

    Attributes:
        rows: For Parquet tables, the contents after the write, with `action` and any other columns the merge added.
        failures: For database tables, the rows that were rolled back, as the join key and `write_error`.
    """

    rows_inserted: int = 0
    rows_updated: int = 0
    rows: DataFrame | None = None
    failures: DataFrame | None = None


class Journal:
    """An append-only log of writes, used for example as a ledger or a quarantine table."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._complete: set[Commit] = set()

    def commits(self) -> Iterator[Commit]:
        """Return the completed commits, newest first."""
        return filter(self._is_complete, self._attempts())

    def find(self, label: str | None) -> DataFrame | None:
        """Return the rows of the completed commit with this label, or None if there is none."""
        for commit in self._attempts() if label else ():
            if commit.label == label and self._is_complete(commit):
                return self.spark.read.parquet(commit.folder)
        return None

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Write `df` and return the stored rows. Each label is written only once, so labeled writes are idempotent."""
        existing_df = self.find(label)
        if existing_df is not None:
            return existing_df
        folder = self.next_folder(label)
        df.write.options(**_SUCCESS_MARKER_CONF).parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)

    def entries(self, schema: StructType | str | None = None) -> DataFrame:
        """Read all completed commits. `schema` is required if the journal has none."""
        return self.read(self.commits(), schema)

    def read(
        self, commits: Iterable[Commit], schema: StructType | str | None = None
    ) -> DataFrame:
        """Read the given commits."""
        folders = [commit.folder for commit in commits]
        if schema is None:
            return self.spark.read.parquet(*folders)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_local_df(self.spark, [], schema)
        )

    def next_number(self) -> int:
        """Return a commit number higher than that of every previous attempt, including incomplete ones."""
        return max((commit.number for commit in self._attempts()), default=0) + 1

    def next_folder(self, label: str | None) -> str:
        number = self.next_number()
        name = f"{number:08d}-{label}" if label else f"{number:08d}"
        if not _COMMIT_FOLDER_PATTERN.fullmatch(name):
            raise ValueError(
                f"A label takes only letters, digits and '._-', not {label!r}."
            )
        return f"{self.path}/{name}"

    def _attempts(self) -> list[Commit]:
        matches = map(
            _COMMIT_FOLDER_PATTERN.fullmatch,
            reversed(child_names(self.spark, self.path)),
        )
        return [
            Commit(f"{self.path}/{m[0]}", m["label"], int(m["number"]))
            for m in matches
            if m
        ]

    def _is_complete(self, commit: Commit) -> bool:
        if commit not in self._complete and exists(
            self.spark, f"{commit.folder}/_SUCCESS"
        ):
            self._complete.add(commit)
        return commit in self._complete


class AppendTable:
    """An append-only keyed table. Existing rows passed as `initial` are included without being copied."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ) -> None:
        self.spec = spec
        self.journal = Journal(spark, path)
        self.initial = initial

    def read(self) -> DataFrame:
        appended_df = self.journal.entries(self.spec.schema)
        return (
            appended_df
            if self.initial is None
            else self.initial.to(self.spec.schema).union(appended_df)
        )

    def keys(self) -> DataFrame:
        return self.read().select(self.spec.key)

    def append(self, df: DataFrame, label: str | None = None) -> DataFrame:
        """Append rows, resolving columns by name. Extra columns are also stored, for lineage."""
        return self.journal.append(df, label)


class SnapshotTable:
    """A keyed table that writes a full snapshot on every change. Reads return `initial` until the first snapshot."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        initial: DataFrame | None = None,
    ) -> None:
        self.spark = spark
        self.spec = spec
        self.journal = Journal(spark, path)
        self._initial = initial

    def create(self) -> None:
        """Write an initial snapshot if none exists, so other tools can discover the table and its schema."""
        if next(self.journal.commits(), None) is None:
            self._write(self.read_with_actions())

    def read(self) -> DataFrame:
        return self.read_with_actions().drop("action")

    def read_with_actions(self) -> DataFrame:
        """Return the table with each row's `action` from the latest write."""
        schema = self.spec.schema.add("action", StringType())
        latest_commit = next(self.journal.commits(), None)
        if latest_commit is not None:
            return self._open(latest_commit, schema)
        if self._initial is None:
            return create_local_df(self.spark, [], schema)
        return self._initial.to(self.spec.schema).withColumn("action", F.lit(UNCHANGED))

    def replace(self, merged_df: DataFrame) -> WriteResult:
        """Replace the table's contents with a merge operator's result."""
        observation = Observation()
        snapshot_df = self._write(merged_df.observe(observation, *action_counts()))
        return WriteResult(
            observation.get[INSERTED], observation.get[UPDATED], snapshot_df
        )

    def merge_newer(self, source_df: DataFrame, version_col: str) -> WriteResult:
        """Upsert `source_df`: insert new keys and update its columns on rows whose `version_col` is strictly older.

        The rows to upsert are materialized first, so their actual size determines the join strategy. If there
        are none, the write is skipped.
        """
        target_df = self.read()
        upserts_df, count = materialize_counting(
            get_rows_to_upsert(target_df, source_df, self.spec.key, version_col),
            F.lit(True),
        )
        return (
            self.replace(self._merged(target_df, upserts_df, version_col))
            if count
            else self.unchanged()
        )

    def unchanged(self) -> WriteResult:
        """Return the result of a no-op write."""
        return WriteResult(rows=self.read().withColumn("action", F.lit(UNCHANGED)))

    def update_matching(self, source_df: DataFrame, join_key: str) -> WriteResult:
        """Update every row that matches `source_df` on `join_key` with the remaining columns of `source_df`.

        Only those columns are compared first, and the table is written only if a value differs. Matched rows
        count as updated either way. Matched updates are logged in the `_updates` subfolder.
        """
        observation = Observation()
        metrics = F.zeroifnull(F.sum("_matched")).alias("matched"), F.count_if(
            "_stale"
        ).alias("stale")
        update_log = Journal(self.spark, f"{self.journal.path}/_updates")
        updates_df = update_log.append(
            get_matching_updates(self.read(), source_df, join_key).observe(
                observation, *metrics
            )
        )
        result_df = (
            self._update(updates_df, join_key)
            if observation.get["stale"]
            else self._updated(updates_df, join_key)
        )
        return WriteResult(rows_updated=observation.get["matched"], rows=result_df)

    def superseded(self) -> list[str]:
        """Return the folders of older snapshots, which a retention policy may delete once they have no readers."""
        return [commit.folder for commit in self.journal.commits()][1:]

    def _updated(self, updates_df: DataFrame, join_key: str) -> DataFrame:
        return update_from_join(
            self.read(),
            updates_df,
            self.spec.key,
            join_key,
            updates_df.drop(join_key, "_matched", "_stale").columns,
        )

    def _update(self, updates_df: DataFrame, join_key: str) -> DataFrame:
        return self._write(self._updated(updates_df, join_key))

    def _merged(
        self, target_df: DataFrame, upserts_df: DataFrame, version_col: str
    ) -> DataFrame:
        return replace_rows(target_df, upserts_df, self.spec.key)

    def _open(self, snapshot: Commit, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(snapshot.folder)

    def _write(self, df: DataFrame) -> DataFrame:
        return self.journal.append(df)


class BucketedTable(SnapshotTable):
    """A snapshot table bucketed by key, so a merge shuffles the changes but not the table.

    Each snapshot's label records its bucket count, so the count can change between runs.
    """

    _LABEL = "buckets"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        num_buckets: int,
        initial: DataFrame | None = None,
    ) -> None:
        require_positive("number of buckets", num_buckets)
        super().__init__(spark, qualified(spark, path), spec, initial)
        self.buckets = num_buckets

    def merge_newer(self, source_df: DataFrame, version_col: str) -> WriteResult:
        # With one task per bucket, the join does not shuffle the table and each task writes one file.
        bucketing_conf = {
            "spark.sql.shuffle.partitions": str(self.buckets),
            "spark.sql.sources.bucketing.autoBucketedScan.enabled": "false",
        }
        with override_session_conf(self.spark, bucketing_conf):
            return super().merge_newer(source_df, version_col)

    def _merged(
        self, target_df: DataFrame, upserts_df: DataFrame, version_col: str
    ) -> DataFrame:
        # Disable broadcast joins, which would write new keys from separate tasks and add files to every bucket.
        with override_session_conf(
            self.spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        ):
            repartitioned_df = upserts_df.drop("action").repartition(
                self.buckets, self.spec.key
            )
            return merge_newer_wins(
                target_df, repartitioned_df, self.spec.key, version_col
            )

    def _open(self, snapshot: Commit, schema: StructType) -> DataFrame:
        if snapshot.label is None:
            return super()._open(snapshot, schema)
        # Spark reads bucketing metadata only from the catalog, which may have been reset since the write.
        table_name = self._catalog_name(snapshot.folder)
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({quote_identifier(self.spec.key)}) INTO {snapshot.label.removeprefix(self._LABEL)} BUCKETS "
            f"LOCATION {quote_literal(snapshot.folder)}"
        )
        return self.spark.table(table_name).to(schema)

    def _write(self, df: DataFrame) -> DataFrame:
        key = self.spec.key
        folder = self.journal.next_folder(f"{self._LABEL}{self.buckets}")
        table_name = self._catalog_name(folder)
        df.write.bucketBy(self.buckets, key).sortBy(key).saveAsTable(
            table_name, "parquet", path=folder, **_SUCCESS_MARKER_CONF
        )
        return self.spark.table(table_name)

    def _catalog_name(self, folder: str) -> str:
        return quote_identifier(
            f"{self.spec.name}_{hashlib.sha256(folder.encode()).hexdigest()[:16]}"
        )
