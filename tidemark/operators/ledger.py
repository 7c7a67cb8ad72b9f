"""The outcome ledger: an audit log with one row for each change a sync read and its final status.

Changes flow through a sync as *outcomes*: the change plus `status` and `error` columns, which stay
null unless a step fails. After the table is written, `build_ledger` marks null-status rows as successful.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stamps import (
    epoch_ms_to_timestamp,
    iso_utc_millis,
    to_iso_text,
    is_valid_epoch_ms,
)
from tidemark.operators.constraints import length_errors
from tidemark.operators.ordering import assign_batches
from tidemark.operators.validation import validate_required
from tidemark.specs import FeedSpec

# Values of the ledger's `status` column.
MISSING_DATA = "Not Attempted (Missing Data)"
DOWNLOAD_FAILED = "Not Attempted (Download Failed)"
STORE_FAILED = "Not Attempted (Processing Failed)"
PROCESSING_ERROR = "Failed (Processing Error)"
SUCCESS = "Success (Batched)"
SUCCESS_FINAL = "Success (Batched - Final)"
WRITE_FAILED = "Failed (Batched)"
WRITE_FAILED_FINAL = "Failed (Batched - Final)"
NO_TIMESTAMP = "Skipped (No valid timestamp in batch)"
NO_TIMESTAMP_FINAL = "Skipped (No valid timestamp in final batch)"

# Failures that may succeed on retry. All others are caused by the row's own data.
RETRYABLE_STATUSES = (DOWNLOAD_FAILED, STORE_FAILED, WRITE_FAILED, WRITE_FAILED_FINAL)


def is_successful() -> Column:
    """Return whether an outcome has no recorded failure."""
    return F.isnull("status")


def add_status(df: DataFrame, errors: Mapping[str, Column]) -> DataFrame:
    """Add `status` and `error` from the first entry in `errors` with a non-null message."""
    statuses = [F.when(F.isnotnull(error), status) for status, error in errors.items()]
    return df.withColumns(
        {"status": F.coalesce(*statuses), "error": F.coalesce(*errors.values())}
    )


def validate_changes(
    changes: DataFrame, feed: FeedSpec, limits: Mapping[str, int] | None = None
) -> DataFrame:
    """Convert changes to outcomes, flagging missing fields, invalid timestamps and strings that exceed `limits`."""
    timestamp = F.col(feed.stamp)
    error = F.when(
        ~is_valid_epoch_ms(timestamp),
        F.format_string("Stamp %d is outside the years 1 to 9999.", timestamp),
    )
    if limits:
        messages = F.array_join(length_errors(limits)["message"], " ")
        error = F.coalesce(error, F.nullif(messages, F.lit("")))
    validated = validate_required(changes, feed.required, [feed.stamp])
    errors = {MISSING_DATA: F.col("skip_reason"), PROCESSING_ERROR: error}
    return add_status(validated, errors).drop("skip_reason")


def mark_write_failures(outcomes: DataFrame, error: Column) -> DataFrame:
    """Mark outcomes as `WRITE_FAILED` where `error` is not null, preserving any earlier failure."""
    status = F.coalesce("status", F.when(error.isNotNull(), WRITE_FAILED))
    return outcomes.withColumns({"status": status, "error": F.coalesce("error", error)})


def batch_status(failed: Column, has_timestamp: Column, is_final: Column) -> Column:
    """Return the status for the rows of a write batch."""

    def choose_status(full_status: str, final_status: str) -> Column:
        return F.when(is_final, final_status).otherwise(full_status)

    return (
        F.when(failed, choose_status(WRITE_FAILED, WRITE_FAILED_FINAL))
        .when(has_timestamp, choose_status(SUCCESS, SUCCESS_FINAL))
        .otherwise(choose_status(NO_TIMESTAMP, NO_TIMESTAMP_FINAL))
    )


def add_batch_status(batched: DataFrame, feed: FeedSpec) -> DataFrame:
    """Add each written batch's `status` and `batch_stamp`, its maximum valid timestamp, to its rows."""
    timestamp = F.col(feed.stamp)
    max_timestamp = F.max(F.when(is_valid_epoch_ms(timestamp), timestamp)).over(
        Window.partitionBy("batch_no")
    )
    batch_cols = {
        "batch_stamp": iso_utc_millis(epoch_ms_to_timestamp(F.col("_newest"))),
        "status": batch_status(F.lit(False), F.isnotnull("_newest"), F.col("is_final")),
    }
    return (
        batched.withColumn("_newest", max_timestamp)
        .withColumns(batch_cols)
        .drop("_newest", "is_final")
    )


def build_ledger(outcomes: DataFrame, feed: FeedSpec, batch_size: int) -> DataFrame:
    """Build the ledger, assigning written rows to batches of `batch_size` in timestamp order."""
    batched = assign_batches(
        outcomes.filter(is_successful()), feed.order, batch_size
    ).rows
    return add_batch_status(batched, feed).unionByName(
        outcomes.filter(~is_successful()), allowMissingColumns=True
    )


def build_single_batch_ledger(
    outcomes: DataFrame, max_timestamp: datetime | None
) -> DataFrame:
    """Build the ledger with all written rows in one batch ending at `max_timestamp`. Requires no sort."""
    batch_cols = {
        "batch_no": F.when(is_successful(), 1).cast("bigint"),
        "batch_stamp": F.when(
            is_successful(), to_iso_text(max_timestamp) if max_timestamp else None
        ).cast("string"),
        "status": F.coalesce(
            "status", F.lit(SUCCESS if max_timestamp else NO_TIMESTAMP)
        ),
    }
    return outcomes.withColumns(batch_cols)


def build_ledger_head(
    outcomes: DataFrame, feed: FeedSpec, batch_size: int, rows: int
) -> DataFrame:
    """Build a subset of the ledger that includes its first `rows` rows, using top-k instead of a full sort."""
    batch_aligned_limit = -(-rows // batch_size) * batch_size
    written = (
        outcomes.filter(is_successful()).orderBy(*feed.order).limit(batch_aligned_limit)
    )
    failed = outcomes.filter(~is_successful()).orderBy(*feed.order).limit(rows)
    return build_ledger(written.unionByName(failed), feed, batch_size)
