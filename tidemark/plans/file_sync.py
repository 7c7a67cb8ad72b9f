"""Copy changed files to the object store and record their URLs in the version table."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.crm import DOCUMENT_ID_COLUMN, FILES, URL_COLUMN
from tidemark.functions.names import object_key, record_id_from_key, object_url
from tidemark.functions.text import all_non_empty
from tidemark.operators.cursor import Cursor
from tidemark.operators.incremental import project_fields
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.ledger import (
    DOWNLOAD_FAILED,
    MISSING_DATA,
    STORE_FAILED,
    add_status,
    is_successful,
)
from tidemark.operators.merge import upsert_columns
from tidemark.operators.skew import lookup_join
from tidemark.operators.validation import validate_required
from tidemark.plans.copy_ledger import COPY_ORDER, LatestCopies
from tidemark.plans.sync import Sync, SyncOptions, SyncTarget
from tidemark.plans.transfers import TRANSFER_COLUMNS, copy_latest_files
from tidemark.scratch import materialize, materialize_counting
from tidemark.sources.downloads import Downloader
from tidemark.sources.object_store import ObjectStore
from tidemark.sources.tables import Journal, SnapshotTable, WriteResult

_LEDGER_FIELDS = [
    FILES.arrival,
    FILES.key,
    DOCUMENT_ID_COLUMN,
    "title",
    "file_extension",
    FILES.stamp,
    URL_COLUMN,
]


class UpdateTarget(SyncTarget, Protocol):
    """A Parquet or database table whose rows can be updated from a join."""

    def update_matching(self, rows: DataFrame, on: str) -> WriteResult: ...


def version_object_key() -> Column:
    """Build the object key for a version row."""
    return object_key("id", "title", "file_extension")


class FileSync(Sync):
    """Copies each changed version's file, then updates the version table with the URLs of the copies.

    Every version row of a document gets the URL of the document's latest copy; with `on='id'`
    each row gets its own URL. No rows are inserted.

    Earlier copies are indexed in `copies`. One is trusted only if it was written to this store and the store
    still has an object of the same size. An older file that arrives late or is recovered overwrites neither the
    content nor the URL of a trusted copy. A trusted copy is not repeated unless the cursor has since been reset.
    """

    def __init__(
        self,
        target: UpdateTarget,
        store: ObjectStore,
        downloader: Downloader,
        ledger: Journal,
        options: SyncOptions = SyncOptions(),
        on: str = DOCUMENT_ID_COLUMN,
    ) -> None:
        super().__init__(FILES, target, ledger, options)
        self.store = store
        self.downloader = downloader
        self.on = on
        self.copies = LatestCopies(ledger, on)
        self._store_id = store.identity(ledger.spark)

    def narrow(self, changes: DataFrame) -> DataFrame:
        return project_fields(changes, _LEDGER_FIELDS)

    def prepare(self, changes: DataFrame, cursor: Cursor | None) -> DataFrame:
        validated_df = validate_required(
            self.narrow(changes), FILES.required, [FILES.stamp]
        )
        validated_df = materialize(
            validated_df.withColumn(
                "object_key", F.when(F.isnull("skip_reason"), version_object_key())
            )
        )
        valid_df = validated_df.filter("skip_reason IS NULL")
        transfers = copy_latest_files(
            valid_df, self._stored_copies(valid_df, cursor), self.downloader, self.store
        )
        attempted_df = lookup_join(valid_df, transfers, TRANSFER_COLUMNS, FILES.arrival)
        rows = attempted_df.unionByName(
            validated_df.filter("skip_reason IS NOT NULL"), allowMissingColumns=True
        )
        error_cols = {
            MISSING_DATA: "skip_reason",
            DOWNLOAD_FAILED: "download_error",
            STORE_FAILED: "store_error",
        }
        outcomes = add_status(
            rows, {status: F.col(name) for status, name in error_cols.items()}
        )
        url = F.when(is_successful(), object_url(self.store.base_url, "object_key"))
        return outcomes.drop(*error_cols.values()).withColumns(
            {"object_url": url, "store": F.lit(self._store_id)}
        )

    def write(self, valid_df: DataFrame) -> WriteResult:
        copy_cols = [
            FILES.arrival,
            FILES.key,
            DOCUMENT_ID_COLUMN,
            FILES.stamp,
            "object_key",
        ]
        copies = valid_df.selectExpr(*copy_cols, "true AS is_new")
        if any(self.ledger.commits()):
            previous_copies = self.store.measure_objects(
                self.copies.combine(self._earlier_copies(valid_df, self.on))
            )
            copies = copies.union(
                materialize(
                    previous_copies.filter("stored_bytes IS NOT NULL")
                ).selectExpr(*copy_cols, "false")
            )
        has_new_copy = F.max("is_new").alias("touched")
        latest = get_latest_per_key(
            copies,
            [self.on],
            FILES.stamp,
            [FILES.key, FILES.arrival],
            also=[has_new_copy],
        )
        url = object_url(self.store.base_url, "object_key").alias("object_url")
        return self.target.update_matching(
            materialize(latest.filter("touched").select(self.on, url)), self.on
        )

    def tidy(self, cursor: Cursor | None) -> None:
        # Leave the last commit uncompacted for cursor-based runs: the next one may reread this run's rows,
        # and then needs all of its copies, not just the latest.
        retained_commits = 0 if cursor is None else 1
        if len(self.copies.unfolded()) - retained_commits >= self.options.fold_every:
            self.copies.fold(retained_commits)

    def _earlier_copies(self, changes: DataFrame, column: str) -> DataFrame:
        return self.copies.concerning(changes, column, self._store_id)

    def _stored_copies(
        self, changes: DataFrame, cursor: Cursor | None
    ) -> DataFrame | None:
        """Return earlier transfers for the object keys in `changes` whose stored size matches the latest transfer."""
        if not any(self.ledger.commits()):
            return None
        not_reset = (
            F.lit(str(cursor)).isin(F.col("cursor_before"), F.col("cursor_after"))
            if cursor
            else F.lit(True)
        )
        columns = (
            *TRANSFER_COLUMNS,
            FILES.stamp,
            *COPY_ORDER,
            "http_status",
            "size_bytes",
            "md5",
            not_reset.alias("is_reusable"),
        )
        copies = self._earlier_copies(changes, "object_key").select(*columns)
        transfers, transfer_count = materialize_counting(
            get_latest_per_key(copies, TRANSFER_COLUMNS, FILES.stamp, COPY_ORDER),
            F.lit(True),
        )
        if not transfer_count:
            return None
        latest = self.store.measure_objects(
            get_latest_per_key(transfers, ["object_key"], FILES.stamp, COPY_ORDER)
        )
        intact_objects = latest.filter("stored_bytes = size_bytes").select(
            "object_key", F.col(URL_COLUMN).alias("stored_from")
        )
        is_stored = F.col(URL_COLUMN) == F.col("stored_from")
        return materialize(
            transfers.join(intact_objects, "object_key").withColumn(
                "is_stored", is_stored
            )
        )


def backfill_files(
    target: SnapshotTable,
    inventory: DataFrame,
    store: ObjectStore,
    downloader: Downloader,
) -> DataFrame:
    """Copy the files of versions that have no `object_key` in `inventory`, and set each version's own URL.

    Returns those versions with `outcome`, `object_url` and the `size_bytes` of each copy.
    """
    versions = target.read().select(
        "id", URL_COLUMN, "object_url", version_object_key().alias("object_key")
    )
    stored_ids = inventory.select(
        record_id_from_key("object_key").alias("id")
    ).distinct()
    missing_df = versions.join(stored_ids, "id", "left_anti")
    attempts = downloader.copy_into(
        store,
        missing_df.filter(all_non_empty(URL_COLUMN)).withColumn("writes", F.lit(True)),
        URL_COLUMN,
    )
    outcome = (
        F.when(~all_non_empty(URL_COLUMN), "missing_data")
        .when(F.isnotnull("download_error"), "download_failed")
        .when(F.isnotnull("store_error"), "refused")
        .otherwise("copied")
    )
    is_copied = F.col("outcome") == "copied"
    url = F.when(is_copied, object_url(store.base_url, "object_key")).otherwise(
        F.col("object_url")
    )
    results = materialize(
        attempts.unionByName(
            missing_df.filter(~all_non_empty(URL_COLUMN)), allowMissingColumns=True
        )
        .withColumn("outcome", outcome)
        .select(
            "id",
            "outcome",
            url.alias("object_url"),
            F.when(is_copied, F.col("size_bytes")).alias("size_bytes"),
        )
    )
    target.replace(
        upsert_columns(target.read(), results.filter(is_copied), "id", ["object_url"])
    )
    return results
