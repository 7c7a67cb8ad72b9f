"""Validation of required fields and timestamps in change records."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.stamps import epoch_ms_to_timestamp, is_valid_epoch_ms
from tidemark.functions.text import all_non_empty
from tidemark.operators.incremental import project_fields
from tidemark.operators.latest import get_latest_per_key
from tidemark.specs import FeedSpec, to_source_field_name


def validate_required(
    df: DataFrame, text_fields: Sequence[str], other_fields: Sequence[str]
) -> DataFrame:
    """Add `skip_reason`, like 'Skipped: No Id. No SystemModstamp.', or null for a complete row.

    A text field is missing if null or ''. Any other field is missing only if null, so 0 passes.
    """
    missing = {name: ~all_non_empty(name) for name in text_fields} | {
        name: F.isnull(name) for name in other_fields
    }
    messages = [
        F.when(is_missing, f"No {to_source_field_name(name)}.")
        for name, is_missing in missing.items()
    ]
    reason = F.when(
        reduce(or_, missing.values()), F.concat_ws(" ", F.lit("Skipped:"), *messages)
    )
    return df.withColumn("skip_reason", reason)


def is_valid(feed: FeedSpec) -> Column:
    """Return whether a change has all required fields and a timestamp in the years 1 to 9999. Never null."""
    return all_non_empty(*feed.required) & is_valid_epoch_ms(F.col(feed.stamp))


def to_table_rows(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Convert changes to the table schema: the source fields, with `feed.stamp` as a UTC timestamp."""
    return project_fields(changes, feed.fields).withColumn(
        feed.stamp, epoch_ms_to_timestamp(F.col(feed.stamp))
    )


def get_latest_changes(changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the latest valid change for each key, in the table schema. Ties go to the earliest arrival."""
    valid = project_fields(changes.filter(is_valid(feed)), [feed.arrival, *feed.fields])
    return to_table_rows(
        get_latest_per_key(valid, [feed.key], feed.stamp, [feed.arrival]), feed
    )
