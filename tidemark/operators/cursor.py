"""Replication cursors: reading a feed's high-water mark and advancing it after a run."""

from __future__ import annotations

from dataclasses import dataclass, field
from datetime import datetime
from typing import Literal, get_args

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators import ledger
from tidemark.operators.latest import high_water_mark
from tidemark.specs import FeedSpec

OnError = Literal["hold", "skip", "queue"]

# State table columns that map to the fields of `Cursor`.
CURSOR_COLUMNS = ("last_system_modstamp", "last_record_id", "last_updated_date_time")


@dataclass(frozen=True)
class Cursor:
    """The latest replicated timestamp (UTC) and its record ID. Empty before the first run.

    `set_at` is when a run or a reset last saved the cursor. It is excluded from comparisons.
    """

    stamp: datetime | None = None
    record_id: str | None = None
    set_at: datetime | None = field(default=None, compare=False)

    def __str__(self) -> str:
        """Return a string that changes every time the cursor is saved, even if `stamp` is unchanged."""
        return f"{self.stamp} at {self.record_id!r}, set {self.set_at}"

    def start(self, initial: datetime) -> datetime:
        """Return the exclusive lower bound for the next incremental read."""
        return self.stamp or initial


@dataclass(frozen=True)
class SyncSummary:
    """Aggregated outcomes of a sync run. Duplicate deliveries are counted separately."""

    records_seen: int
    records_written: int
    missing_data: int
    processing_errors: int
    download_failed: int
    store_failed: int
    write_failed: int
    first_retryable_stamp: int | None
    newest: Cursor

    @classmethod
    def of(
        cls,
        last_system_modstamp: datetime | None,
        last_record_id: str | None,
        **counts: int,
    ) -> SyncSummary:
        """Build a summary from the results of `summary_aggregates`."""
        return cls(**counts, newest=Cursor(last_system_modstamp, last_record_id))


def get_cursor(state: DataFrame, name: str) -> Cursor:
    """Return the cursor whose name matches exactly. Unreadable state raises instead of being treated as empty."""
    rows = state.filter(F.col("state_name") == name).select(*CURSOR_COLUMNS).take(2)
    if len(rows) > 1:
        raise ValueError(f"The state holds more than one cursor named {name!r}.")
    return Cursor(*rows[0]) if rows else Cursor()


def summarize_outcomes(outcomes: DataFrame, feed: FeedSpec) -> SyncSummary:
    """Count outcomes by status and find the latest successful one in a single pass."""
    return SyncSummary.of(**outcomes.agg(*summary_aggregates(feed)).first().asDict())


def summary_aggregates(feed: FeedSpec) -> list[Column]:
    """Return the aggregate expressions used to build a `SyncSummary`."""
    status = F.col("status")
    aggregates = {
        "records_seen": F.count("*"),
        "records_written": F.count_if(ledger.is_successful()),
        "missing_data": F.count_if(status == ledger.MISSING_DATA),
        "processing_errors": F.count_if(status == ledger.PROCESSING_ERROR),
        "download_failed": F.count_if(status == ledger.DOWNLOAD_FAILED),
        "store_failed": F.count_if(status == ledger.STORE_FAILED),
        "write_failed": F.count_if(status == ledger.WRITE_FAILED),
        "first_retryable_stamp": F.min(
            F.when(status.isin(*ledger.RETRYABLE_STATUSES), F.col(feed.stamp))
        ),
    }
    return [agg.alias(name) for name, agg in aggregates.items()] + high_water_mark(
        feed, ledger.is_successful()
    )


def advance_cursor(
    outcomes: DataFrame,
    summary: SyncSummary,
    feed: FeedSpec,
    previous: Cursor,
    on_error: OnError = "hold",
) -> Cursor:
    """Return the cursor after a run. It is based only on successful rows and never moves backward.

    'skip' advances to the latest success, abandoning earlier failures. 'queue' advances the same way, but failures
    are stored separately. 'hold' stops strictly before the earliest retryable failure, so the next run rereads it.
    """
    validate_error_policy(on_error)
    candidate = summary.newest
    if on_error == "hold" and summary.first_retryable_stamp is not None:
        before_failure = outcomes.filter(
            F.col(feed.stamp) < summary.first_retryable_stamp
        )
        candidate = Cursor(
            *before_failure.agg(*high_water_mark(feed, ledger.is_successful())).first()
        )
    if candidate.stamp is None or (
        previous.stamp is not None and candidate.stamp <= previous.stamp
    ):
        return previous
    return candidate


def validate_error_policy(on_error: str) -> None:
    if on_error not in get_args(OnError):
        raise ValueError(
            f"on_error must be one of {get_args(OnError)}, not {on_error!r}."
        )
