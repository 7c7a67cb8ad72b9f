"""Upsert changed rows into a keyed table, keeping the newer version of each row."""

from __future__ import annotations

from datetime import datetime, timedelta
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.crm import INITIAL_TIME
from tidemark.functions.stamps import MILLISECOND, to_epoch_ms
from tidemark.operators.cursor import Cursor
from tidemark.operators.ledger import validate_changes, is_successful
from tidemark.operators.merge import replace_rows, get_rows_to_upsert
from tidemark.operators.skew import repartition_if_single_partition
from tidemark.operators.validation import get_latest_changes
from tidemark.plans.sync import Sync, SyncOptions, SyncResult, SyncTarget
from tidemark.scratch import materialize, materialize_counting, scratch_scope
from tidemark.sources.json_lines import parse_changes, read_json_lines
from tidemark.sources.state import CursorStore
from tidemark.sources.tables import Journal, SnapshotTable, WriteResult
from tidemark.specs import FeedSpec, TableSpec


class MergeTarget(SyncTarget, Protocol):
    """A Parquet or database table that supports upserts in which the newer version wins."""

    spec: TableSpec

    def merge_newer(self, rows: DataFrame, version_col: str) -> WriteResult: ...


class RecordSync(Sync):
    """Keeps `target` in sync with a change feed.

    Changes with missing fields, invalid timestamps or values too long for the target are kept in the ledger
    in full, with their error. Rows are never deleted: a soft-delete flag is replicated like any other column.
    """

    def __init__(
        self,
        feed: FeedSpec,
        target: MergeTarget,
        ledger: Journal,
        options: SyncOptions = SyncOptions(),
    ) -> None:
        super().__init__(feed, target, ledger, options)

    def prepare(self, changes: DataFrame, cursor: Cursor | None) -> DataFrame:
        length_limits = {
            name: limit
            for name, limit in self.target.spec.limits.items()
            if name in self.feed.fields
        }
        return validate_changes(
            repartition_if_single_partition(changes, self.feed.arrival),
            self.feed,
            length_limits,
        )

    def abridge(self, outcomes: DataFrame) -> DataFrame:
        failed_content = F.when(~is_successful(), F.struct(*self.feed.content))
        return outcomes.withColumn("failed_content", failed_content).drop(
            *self.feed.content
        )

    def write(self, valid_df: DataFrame) -> WriteResult:
        return self.target.merge_newer(
            get_latest_changes(valid_df, self.feed), self.feed.stamp
        )


def sync_json_lines(
    path: str, sync: RecordSync, state: CursorStore, quarantine: Journal
) -> SyncResult:
    """Run a sync on JSON Lines extracts. Invalid lines go to `quarantine` with their text and a reason.

    A line's position across the files, sorted by name, is used as its delivery number.
    """
    spark, feed = quarantine.spark, sync.feed
    with scratch_scope(spark):
        validated_df = validate_changes(
            parse_changes(read_json_lines(spark, path, feed.arrival), feed), feed
        )
        lines = materialize(
            validated_df.withColumn(
                "reason", F.coalesce("parse_error", "error")
            ).selectExpr(
                feed.arrival,
                *feed.fields,
                "reason",
                "IF(reason IS NULL, NULL, line_text) AS line_text",
            )
        )
        quarantine.append(
            lines.filter("reason IS NOT NULL").select(
                f"{feed.arrival}.file_path", "line_text", "reason"
            )
        )
        return sync.run(
            lines.filter("reason IS NULL").drop("reason", "line_text"), state
        )


def recover_late_changes(
    source: DataFrame,
    feed: FeedSpec,
    target: SnapshotTable,
    state: CursorStore,
    lookback: timedelta,
    initial_time: datetime = INITIAL_TIME,
) -> DataFrame:
    """Reprocess the `lookback` window ending at the cursor to upsert late-arriving changes.

    The cursor is not advanced. Returns the upserted rows with `previous_stamp` and `action`.
    """
    cursor_ms = to_epoch_ms(state.cursor(feed.state_name).start(initial_time))
    in_lookback = F.col(feed.stamp).between(
        cursor_ms - lookback // MILLISECOND + 1, cursor_ms
    )
    latest_changes = get_latest_changes(source.filter(in_lookback), feed)
    existing_df = target.read().withColumn("previous_stamp", F.col(feed.stamp))
    upserts, upsert_count = materialize_counting(
        get_rows_to_upsert(existing_df, latest_changes, feed.key, feed.stamp),
        F.lit(True),
    )
    if upsert_count:
        target.replace(
            replace_rows(existing_df, upserts, feed.key).drop("previous_stamp")
        )
    return upserts
