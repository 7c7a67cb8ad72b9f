"""A persistent retry queue for changes with transient failures, so that the cursor can advance past them."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tidemark.functions.stamps import to_epoch_ms
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.ledger import RETRYABLE_STATUSES, is_successful
from tidemark.operators.sparse import sparse_anti_join, sparse_join
from tidemark.scratch import materialize
from tidemark.sources.tables import Journal
from tidemark.specs import FeedSpec

WAITING = "waiting"
COPIED = "copied"
DEAD = "dead"

_RETRY_STATE_SCHEMA = "first_run INT, last_run INT, attempts INT, outcome STRING, last_error STRING, is_open BOOLEAN"


@dataclass(frozen=True)
class RetryQueue:
    """Tracks failed changes as 'waiting' for a retry, eventually 'copied', or 'dead' after `max_attempts` failures.

    A change is identified by its timestamp, key and delivery number. Each run appends its open and new entries,
    so the next run reads a single commit however long the history is. A dead letter stays open, and is skipped,
    until the cursor has passed it. After that, a cursor reset or stream redelivery treats it as a new change.
    """

    journal: Journal
    feed: FeedSpec
    max_attempts: int

    def read(self) -> DataFrame:
        """Return every change ever queued, with its `first_run`, `last_run`, `attempts`, `outcome` and `last_error`."""
        if not any(self.journal.commits()):
            raise FileNotFoundError(
                f"No run has kept a queue in {self.journal.path!r}."
            )
        return get_latest_per_key(
            self.journal.entries(), self.feed.order, "last_run", ["attempts"]
        ).drop("is_open")

    def begin(self, changes: DataFrame, label: str | None = None) -> QueueRun:
        """Start a run for the incoming `changes`. Replaying a `label` starts from the same queue entries."""
        runs = (
            (commit, *commit.label.partition(".")[::2])
            for commit in self.journal.commits()
        )
        last_commits, last_run_no = next(
            (
                ([commit], int(run_no))
                for commit, run_no, run_label in runs
                if run_label != label
            ),
            ([], 0),
        )
        schema = StructType(
            [*changes.schema.toNullable(), *StructType.fromDDL(_RETRY_STATE_SCHEMA)]
        )
        return QueueRun(
            self,
            last_run_no + 1,
            label,
            changes,
            self.journal.read(last_commits, schema).filter("is_open"),
        )

    def resume(self, requeue_filter: Column | None = None) -> QueueRun:
        """Start a run with no incoming changes. Dead letters matching `requeue_filter` get one more attempt.

        The queue's history is scanned only when requeuing. Nothing is persisted until the run records its outcomes.
        """
        entries = self.read()
        run = self.begin(
            entries.drop(*StructType.fromDDL(_RETRY_STATE_SCHEMA).names).limit(0)
        )
        if requeue_filter is None:
            return run
        dead_letters = entries.filter((F.col("outcome") == DEAD) & requeue_filter)
        requeued = materialize(
            dead_letters.withColumns(
                {"outcome": F.lit(WAITING), "is_open": F.lit(True)}
            )
        )
        other_entries = sparse_anti_join(run.open, requeued, self.feed.order)
        return replace(run, open=materialize(other_entries.unionByName(requeued)))


@dataclass(frozen=True)
class QueueRun:
    """One run's view of the queue: its incoming changes (`read`) and the entries that were `open` when it started."""

    queue: RetryQueue
    number: int
    label: str | None
    read: DataFrame
    open: DataFrame

    def due(self) -> DataFrame:
        """Return the changes to attempt: each waiting entry once, plus incoming changes that are not queued."""
        waiting = self.open.filter(F.col("outcome") == WAITING).select(
            self.read.columns
        )
        return waiting.unionByName(
            sparse_anti_join(self.read, self.open, self.queue.feed.order)
        )

    def record(self, outcomes: DataFrame, next_start: datetime | None) -> None:
        """Persist the outcomes of retried changes and enqueue new failures. Call this before committing the cursor."""
        feed = self.queue.feed
        is_retryable = F.col("status").isin(*RETRYABLE_STATUSES)
        retry_state = self.open.select(
            *feed.order, "first_run", "attempts", "last_error"
        )
        attempted_df = sparse_join(
            outcomes, retry_state, feed.order, feed.arrival
        ).filter(is_retryable | F.isnotnull("attempts"))
        attempts = F.zeroifnull("attempts") + 1
        can_retry = is_retryable & (attempts < self.queue.max_attempts)
        state_updates = {
            "first_run": F.coalesce("first_run", F.lit(self.number)),
            "last_run": F.lit(self.number),
            "attempts": attempts,
            "outcome": F.when(is_successful(), COPIED)
            .when(can_retry, WAITING)
            .otherwise(DEAD),
            "last_error": F.coalesce("error", "last_error"),
        }
        is_dead = F.col("outcome") == DEAD
        entries = (
            attempted_df.dropDuplicates(feed.order)
            .withColumns(state_updates)
            .to(self.open.schema)
        )
        is_after_cursor = (
            F.col(feed.stamp) > to_epoch_ms(next_start) if next_start else F.lit(False)
        )
        is_open = (F.col("outcome") == WAITING) | is_dead & is_after_cursor
        label = f"{self.number}.{self.label}" if self.label else str(self.number)
        self.queue.journal.append(
            entries.union(self.open.filter(is_dead)).withColumn("is_open", is_open),
            label,
        )
