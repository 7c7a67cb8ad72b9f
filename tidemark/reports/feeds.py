"""Reports on change feed contents and on the failure modes of timestamp-based polling."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.stamps import (
    epoch_ms_to_timestamp,
    iso_utc_millis,
    month_start,
    next_poll_time,
    timestamp_literal,
    to_iso_text,
    is_valid_epoch_ms,
)
from tidemark.functions.text import blank_as_null, is_true
from tidemark.operators.constraints import exceeds_limits
from tidemark.operators.cursor import Cursor
from tidemark.operators.incremental import filter_after_cursor
from tidemark.operators.latest import high_water_mark, get_latest_per_key
from tidemark.operators.ledger import batch_status
from tidemark.operators.ordering import assign_batches
from tidemark.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    with_running_aggregates,
)
from tidemark.operators.skew import lookup_join
from tidemark.operators.timelines import build_state_periods
from tidemark.operators.validation import is_valid, validate_required
from tidemark.scratch import materialize
from tidemark.session import get_parallelism
from tidemark.specs import FeedSpec


def summarize_backlog(
    changes: DataFrame, feed: FeedSpec, cursor: Cursor, initial_time: datetime
) -> DataFrame:
    """Return one row with the next run's starting cursor and the number of pending changes and keys."""
    start_time = cursor.start(initial_time)
    timestamp_col = F.col(feed.stamp)
    return filter_after_cursor(changes, feed.stamp, start_time).agg(
        F.lit(feed.state_name).alias("state_name"),
        F.lit(to_iso_text(start_time)).alias("start_text"),
        F.lit(cursor.stamp is None).alias("used_initial"),
        F.count("*").alias("pending_rows"),
        F.count_distinct(blank_as_null(feed.key)).alias("pending_ids"),
        epoch_ms_to_timestamp(
            F.max(F.when(is_valid_epoch_ms(timestamp_col), timestamp_col))
        ).alias("newest_pending"),
    )


def find_incomplete_records(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return records that lack required fields, with a delivery count and a reason listing each missing field."""
    return (
        validate_required(changes, feed.required, [feed.stamp])
        .filter("skip_reason IS NOT NULL")
        .groupBy(feed.arrival, feed.key, "skip_reason")
        .count()
        .selectExpr(
            feed.arrival, feed.key, "count AS deliveries", "skip_reason AS reason"
        )
    )


def compact_changes(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the latest valid change per key, adding `change_count`, the key's number of distinct timestamps."""
    valid_df = changes.filter(is_valid(feed))
    # Count separately, because a distinct count in the same aggregation would shuffle full rows twice.
    change_counts = valid_df.groupBy(feed.key).agg(
        F.count_distinct(feed.stamp).alias("change_count")
    )
    latest_df = get_latest_per_key(valid_df, [feed.key], feed.stamp, [feed.arrival])
    return latest_df.join(change_counts.hint("merge"), feed.key).select(
        *changes.columns, "change_count"
    )


def compute_high_water_marks(
    changes: DataFrame, feed: FeedSpec, group_col: str
) -> DataFrame:
    """Return the latest valid timestamp and its key for each `group_col` value. Nulls are grouped with ''."""
    is_valid_row = is_valid(feed)
    return (
        changes.groupBy(F.coalesce(group_col, F.lit("")).alias(group_col))
        .agg(
            F.count_if(is_valid_row).alias("valid_rows"),
            *high_water_mark(feed, is_valid_row),
        )
        .withColumn("cursor_text", iso_utc_millis(F.col("last_system_modstamp")))
    )


def simulate_batch_outcomes(
    changes: DataFrame,
    feed: FeedSpec,
    start_time: datetime,
    max_lengths: Mapping[str, int],
    batch_size: int,
) -> DataFrame:
    """Simulate writing the changes after `start_time` in order, with one transaction per batch.

    A single value over its length limit rolls back the whole batch. `cursor_after` shows how later
    successful batches advance the cursor past a failed one, whose rows are then never read again.
    """
    pending_df = filter_after_cursor(changes, feed.stamp, start_time).filter(
        is_valid(feed)
    )
    batched_df, batch_count = assign_batches(
        pending_df.select(*feed.order, exceeds_limits(max_lengths).alias("too_long")),
        feed.order,
        batch_size,
    )
    is_failed = F.col("failed")
    batches = (
        batched_df.groupBy("batch_no", "is_final")
        .agg(
            F.expr("int(count(*)) AS row_count"),
            F.max("too_long").alias("failed"),
            *high_water_mark(feed, F.lit(True)),
        )
        .select(
            "batch_no",
            "row_count",
            batch_status(is_failed, F.lit(True), F.col("is_final")).alias("status"),
            F.when(~is_failed, F.col("last_system_modstamp")).alias("batch_stamp"),
            F.when(~is_failed, F.col("last_record_id")).alias("last_record_id"),
            F.expr(
                f"batch_no DIV {batch_count // get_parallelism(changes.sparkSession) + 1} AS {SLICE_COLUMN}"
            ),
        )
    )
    cursor_after = F.greatest(
        "batch_stamp", "cursor_before", timestamp_literal(start_time)
    )
    return (
        with_running_aggregates(
            batches,
            [],
            ["batch_no"],
            cursor_before=RunningAggregate("max", F.col("batch_stamp")),
        )
        .withColumn("cursor_after", cursor_after)
        .drop(SLICE_COLUMN, "cursor_before")
    )


def build_history(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Build an SCD Type 2 history for each key. On timestamp ties, keep the first delivery."""
    valid_df = changes.filter(is_valid(feed)).select(feed.arrival, *feed.fields)
    first_state = F.min_by(F.struct(*feed.content), feed.arrival).alias("state")
    states = (
        valid_df.groupBy(feed.key, feed.stamp)
        .agg(first_state)
        .select(feed.key, feed.stamp, "state.*")
    )
    periods = build_state_periods(
        states, feed.key, feed.stamp, feed.content, shaped_like=valid_df
    )
    return periods.withColumns(
        {
            name: epoch_ms_to_timestamp(F.col(name))
            for name in ("valid_from", "valid_to")
        }
    )


def missed_changes(
    changes: DataFrame, feed: FeedSpec, initial_time: datetime, poll_minute: int
) -> DataFrame:
    """Return late-arriving changes that hourly polling misses because the cursor already reached their timestamp.

    `superseded` is true when polling did read a change for the same key with an equal or later timestamp.
    """
    pending_df = materialize(
        filter_after_cursor(changes, feed.stamp, initial_time)
        .filter(is_valid(feed))
        .select(
            feed.arrival,
            feed.key,
            feed.stamp,
            next_poll_time(F.col(feed.received), poll_minute).alias("poll_time"),
        )
    )
    polls = pending_df.groupBy("poll_time").agg(F.max(feed.stamp).alias("newest"))
    polls_by_month = polls.withColumn(SLICE_COLUMN, month_start(F.col("poll_time")))
    cursors = with_running_aggregates(
        polls_by_month,
        [],
        ["poll_time"],
        cursor=RunningAggregate("max", F.col("newest")),
    )
    cursors = materialize(cursors.select("poll_time", "cursor"))
    polled_df = materialize(
        lookup_join(pending_df, cursors, ["poll_time"], feed.arrival)
    )

    is_missed = F.expr(f"({feed.stamp} <= cursor) IS TRUE")
    latest_read_df = (
        polled_df.filter(~is_missed)
        .groupBy(feed.key)
        .agg(F.max(feed.stamp).alias("newest_read"))
    )
    return lookup_join(
        polled_df.filter(is_missed).distinct(), latest_read_df, [feed.key], feed.arrival
    ).select(
        feed.arrival,
        feed.key,
        epoch_ms_to_timestamp(F.col(feed.stamp)).alias(feed.stamp),
        "poll_time",
        epoch_ms_to_timestamp(F.col("cursor")).alias("cursor_time"),
        F.expr(f"(newest_read >= {feed.stamp}) IS TRUE AS superseded"),
    )


def find_conflicting_changes(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Find changes with the same key and timestamp but different content, where only arrival order breaks the tie."""
    valid_df = changes.filter(is_valid(feed))
    conflicts = (
        valid_df.groupBy(feed.key, feed.stamp)
        .agg(
            F.count_distinct(F.struct(*feed.content)).alias("variants"),
            F.min(feed.arrival).alias("first_arrival_no"),
            F.max(feed.arrival).alias("last_arrival_no"),
        )
        .filter("variants > 1")
    )
    latest_df = valid_df.groupBy(feed.key).agg(
        F.max(feed.stamp).alias(feed.stamp), F.lit(True).alias("is_newest")
    )
    return conflicts.join(latest_df, [feed.key, feed.stamp], "left").withColumns(
        {
            feed.stamp: epoch_ms_to_timestamp(F.col(feed.stamp)),
            "is_newest": is_true("is_newest"),
        }
    )


def compute_daily_health(
    changes: DataFrame, feed: FeedSpec, late_after: str = "1 HOUR"
) -> DataFrame:
    """Count deliveries, redeliveries, invalid rows, late rows, deletions and distinct keys per received date."""
    is_valid_row = is_valid(feed)
    delay = F.col(feed.received) - epoch_ms_to_timestamp(F.col(feed.stamp))
    deliveries = changes.groupBy(
        feed.arrival,
        F.col(feed.received).cast("date").alias("received_date"),
        F.when(is_valid_row, F.col(feed.key)).alias("valid_key"),
        (is_valid_row & (delay > F.expr(f"INTERVAL {late_after}"))).alias("is_late"),
        (is_valid_row & is_true("is_deleted")).alias("is_deletion"),
    ).agg(F.count("*").alias("copies"))
    return deliveries.groupBy("received_date").agg(
        F.expr("sum(copies) AS deliveries"),
        F.expr("sum(copies - 1) AS redeliveries"),
        F.expr("count_if(valid_key IS NULL) AS invalid_rows"),
        F.expr("count_if(is_late) AS late_rows"),
        F.expr("count_if(is_deletion) AS deletions"),
        F.expr("count(DISTINCT valid_key) AS distinct_ids"),
    )


def compute_month_end_counts(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Count the source's `live` and `deleted` records at each month end, and the `new` records in each month.

    Totals are cumulative sums of each key's month-over-month deltas, which avoids joining keys to
    months in which they did not change. A key's window partition has at most one row per month,
    however often the key changes.
    """
    monthly_changes = changes.filter(is_valid(feed)).select(
        *feed.order,
        month_start(epoch_ms_to_timestamp(F.col(feed.stamp))).alias("month_start"),
        is_true("is_deleted").cast("int").alias("gone"),
    )
    previously_deleted = F.lag("gone").over(
        Window.partitionBy(feed.key).orderBy("month_start")
    )
    monthly_deltas = (
        get_latest_per_key(
            monthly_changes, [feed.key, "month_start"], feed.stamp, [feed.arrival]
        )
        .withColumn("was_gone", previously_deleted)
        .groupBy("month_start")
        .agg(
            F.expr("count_if(was_gone IS NULL) AS new"),
            F.expr("sum(gone - coalesce(was_gone, 0)) AS gone"),
        )
    )
    running_totals = with_running_aggregates(
        materialize(monthly_deltas).withColumn(SLICE_COLUMN, F.year("month_start")),
        [],
        ["month_start"],
        known_before=RunningAggregate("sum", F.col("new")),
        gone_before=RunningAggregate("sum", F.col("gone")),
    )
    return running_totals.selectExpr(
        "month_start",
        "known_before + new - gone_before - gone AS live",
        "gone_before + gone AS deleted",
        "new",
    )
