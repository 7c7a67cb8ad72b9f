"""Base incremental sync: read changes after the cursor, write the table, write the ledger, commit the cursor.

The cursor is committed last and once per run. An interrupted run can be rerun safely because the
sync is idempotent, and changes with the same timestamp are never split across two runs.
"""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.crm import INITIAL_TIME
from tidemark.functions.stamps import as_utc, timestamp_literal, utc_now
from tidemark.operators.cursor import (
    Cursor,
    OnError,
    SyncSummary,
    advance_cursor,
    validate_error_policy,
    summary_aggregates,
    summarize_outcomes,
)
from tidemark.operators.incremental import filter_after_cursor
from tidemark.operators.ledger import (
    build_ledger,
    mark_write_failures,
    build_single_batch_ledger,
    is_successful,
)
from tidemark.operators.ordering import require_positive
from tidemark.operators.skew import lookup_join
from tidemark.plans.retry_queue import QueueRun, RetryQueue
from tidemark.scratch import materialize_with_metrics, scratch_scope
from tidemark.sources.state import CursorStore
from tidemark.sources.tables import Journal, WriteResult
from tidemark.specs import FeedSpec

logger = logging.getLogger(__name__)

LEDGER_BATCH_SIZE = 50


@dataclass(frozen=True)
class SyncOptions:
    """Configuration for a sync run.

    Attributes:
        initial_time: Start time to use when the feed has no cursor yet.
        on_error: How to handle retryable failures: 'hold' the cursor before them, 'skip' past them, or
            advance the cursor and 'queue' them for later runs.
        max_attempts: Number of failed attempts after which a queued change is dead-lettered.
        fold_every: Number of ledgers a file sync accumulates before compacting them into its table of latest copies.
        batch_size: Number of rows per ledger batch. Assigning batches requires sorting the ledger.
            If None, the whole run is a single batch.
        run_time: Timestamp to record for the run. Defaults to the current time.
    """

    initial_time: datetime = INITIAL_TIME
    on_error: OnError = "hold"
    batch_size: int | None = None
    run_time: datetime | None = None
    max_attempts: int = 3
    fold_every: int = 8

    def __post_init__(self) -> None:
        if not isinstance(self.initial_time, datetime):
            raise ValueError(
                f"initial_time must be a date with a time, not {self.initial_time!r}."
            )
        validate_error_policy(self.on_error)
        require_positive("number of attempts", self.max_attempts)
        require_positive("number of ledgers in a fold", self.fold_every)
        if self.batch_size is not None:
            require_positive("batch size", self.batch_size)


@dataclass(frozen=True)
class SyncResult:
    """A run's metrics, persisted ledger and resulting cursor (None for a streaming micro-batch).

    For a Parquet target, `table` holds its rows after the run, with the `action` applied to each row.
    """

    summary: SyncSummary
    rows_inserted: int
    rows_updated: int
    ledger: DataFrame
    table: DataFrame | None
    cursor: Cursor | None = None


class SyncTarget(Protocol):
    def unchanged(self) -> WriteResult: ...


class Sync(ABC):
    """Base class for syncing one feed. Subclasses define how changes are prepared and written."""

    def __init__(
        self, feed: FeedSpec, target: SyncTarget, ledger: Journal, options: SyncOptions
    ) -> None:
        self.feed = feed
        self.target = target
        self.ledger = ledger
        self.options = options
        self.queue = RetryQueue(
            Journal(ledger.spark, f"{ledger.path}/_queue"), feed, options.max_attempts
        )

    def narrow(self, changes: DataFrame) -> DataFrame:
        """Select the columns the sync reads. A stream cannot prune columns once a micro-batch has started."""
        return changes

    def abridge(self, outcomes: DataFrame) -> DataFrame:
        """Select the columns to store in the ledger."""
        return outcomes

    @abstractmethod
    def prepare(self, changes: DataFrame, cursor: Cursor | None) -> DataFrame:
        """Return the pre-write outcome of each change. `cursor` is the stored cursor, or None when streaming."""

    @abstractmethod
    def write(self, valid_df: DataFrame) -> WriteResult:
        """Write the successful outcomes to the target table."""

    def tidy(self, cursor: Cursor | None) -> None:
        """Run any maintenance needed after a ledger write."""

    def run(self, source: DataFrame, state: CursorStore) -> SyncResult:
        """Replicate rows changed since the stored cursor, then advance the cursor. `source` is read only once."""
        previous_cursor = state.cursor(self.feed.state_name)
        changes = filter_after_cursor(
            source, self.feed.stamp, previous_cursor.start(self.options.initial_time)
        )
        with scratch_scope(source.sparkSession):
            result = self._apply(changes, previous_cursor, None)
        cursor = result.cursor
        if cursor != previous_cursor:
            state.commit(self.feed.state_name, cursor, cursor.set_at)
        if (
            self.options.on_error == "hold"
            and result.summary.first_retryable_stamp is not None
        ):
            logger.warning(
                "%s: failed rows hold the cursor at %s; see the ledger.",
                self.feed.state_name,
                cursor.stamp,
            )
        return result

    def apply(self, changes: DataFrame, label: str | None = None) -> SyncResult:
        """Replicate the given changes without a cursor. Ledger and queue writes are idempotent per `label`."""
        with scratch_scope(changes.sparkSession):
            return self._apply(changes, None, label)

    def retry(self, state: CursorStore, revive: Column | None = None) -> SyncResult:
        """Retry the pending changes in the queue, plus any dead letters matching the `revive` condition.

        The queue stores everything a retry needs, so the feed is not read and the cursor does not move. Attempt
        counts are not reset: a requeued change that fails is dead-lettered again unless `max_attempts` was raised.
        """
        cursor = state.cursor(self.feed.state_name)
        with scratch_scope(self.ledger.spark):
            queue_run = self.queue.resume(revive)
            return self._attempt(
                queue_run.due(), queue_run, cursor, None, moves_cursor=False
            )

    def _apply(
        self, changes: DataFrame, previous_cursor: Cursor | None, label: str | None
    ) -> SyncResult:
        queue_run = (
            self.queue.begin(self.narrow(changes), label)
            if self.options.on_error == "queue"
            else None
        )
        pending = queue_run.due() if queue_run else changes
        return self._attempt(
            pending,
            queue_run,
            previous_cursor,
            label,
            moves_cursor=previous_cursor is not None,
        )

    def _attempt(
        self,
        pending: DataFrame,
        queue_run: QueueRun | None,
        previous_cursor: Cursor | None,
        label: str | None,
        moves_cursor: bool,
    ) -> SyncResult:
        options = self.options
        now = as_utc(self.options.run_time or utc_now())
        prepared = self.prepare(pending, previous_cursor)
        outcomes, summary, write_result = self._write_table(
            prepared.withColumn("run_time", timestamp_literal(now)), previous_cursor
        )

        cursor = (
            advance_cursor(
                outcomes, summary, self.feed, previous_cursor, options.on_error
            )
            if moves_cursor
            else previous_cursor
        )
        if cursor != previous_cursor:
            cursor = replace(cursor, set_at=now)
        if options.batch_size is None:
            entries = build_single_batch_ledger(
                self.abridge(outcomes), summary.newest.stamp
            )
        else:
            entries = build_ledger(
                self.abridge(outcomes), self.feed, options.batch_size
            )
        ledger = self.ledger.append(
            _add_cursor_bounds(entries, previous_cursor, cursor), label
        )
        if queue_run:
            queue_run.record(outcomes, cursor and cursor.start(options.initial_time))
        self.tidy(cursor)
        logger.info(
            "%s: %d records seen, %d written; %d rows inserted, %d updated.",
            self.feed.state_name,
            summary.records_seen,
            summary.records_written,
            write_result.rows_inserted,
            write_result.rows_updated,
        )
        return SyncResult(
            summary,
            write_result.rows_inserted,
            write_result.rows_updated,
            ledger,
            write_result.rows,
            cursor,
        )

    def _write_table(
        self, prepared: DataFrame, cursor: Cursor | None
    ) -> tuple[DataFrame, SyncSummary, WriteResult]:
        """Return the final outcomes, summary and write result. Write exceptions are recorded in the ledger and re-raised."""
        outcomes, metrics = materialize_with_metrics(
            prepared, *summary_aggregates(self.feed)
        )
        summary = SyncSummary.of(**metrics)
        try:
            write_result = (
                self.write(outcomes.filter(is_successful()))
                if summary.records_written
                else self.target.unchanged()
            )
        except Exception as error:
            failed = mark_write_failures(
                outcomes, F.lit(f"The table write failed with {type(error).__name__}.")
            )
            self.ledger.append(
                _add_cursor_bounds(
                    build_single_batch_ledger(self.abridge(failed), None),
                    cursor,
                    cursor,
                )
            )
            raise
        if write_result.failures is not None:
            join_keys = write_result.failures.drop("write_error").columns
            joined = lookup_join(
                outcomes, write_result.failures, join_keys, self.feed.arrival
            )
            outcomes = mark_write_failures(joined, F.col("write_error")).drop(
                "write_error"
            )
            summary = summarize_outcomes(outcomes, self.feed)
        return outcomes, summary, write_result


def _add_cursor_bounds(
    entries: DataFrame, before: Cursor | None, after: Cursor | None
) -> DataFrame:
    """Add the cursor a run read and the one it will commit. If the next run finds neither, the cursor was reset."""
    bounds = {
        "cursor_before": before and str(before),
        "cursor_after": after and str(after),
    }
    return entries.withColumns(
        {name: F.lit(value).cast("string") for name, value in bounds.items()}
    )
