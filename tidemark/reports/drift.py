"""Drift detection between a replicated table and its source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier, quote_literal
from tidemark.operators.validation import get_latest_changes
from tidemark.specs import FeedSpec


def find_field_changes(
    table: DataFrame, changes: DataFrame, feed: FeedSpec
) -> DataFrame:
    """Return the old and new value of every field that a newer-wins merge of `changes` would update."""
    stack_args = ", ".join(
        f"{quote_literal(name)}, string(stored.{quote_identifier(name)}), string(source.{quote_identifier(name)})"
        for name in feed.content
    )
    return (
        _join_stored_and_source(table, changes, feed, "inner")
        .filter("stored_stamp < source_stamp")
        .selectExpr(
            quote_identifier(feed.key),
            f"stack({len(feed.content)}, {stack_args}) AS (column_name, old_value, new_value)",
            "source_stamp AS changed_at",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def find_mismatches(table: DataFrame, changes: DataFrame, feed: FeedSpec) -> DataFrame:
    """Return the keys that differ between the table and the latest source state, classified by `finding`.

    Investigate 'unstamped' rows first: their timestamp is null, so a newer-wins merge can never update them.
    """
    finding_expr = """CASE
        WHEN stored IS NULL THEN 'missing'
        WHEN source IS NULL THEN 'extra'
        WHEN stored_stamp IS NULL THEN 'unstamped'
        WHEN stored_stamp < source_stamp THEN 'stale'
        WHEN stored_stamp > source_stamp THEN 'ahead'
        WHEN stored IS DISTINCT FROM source THEN 'differs'
    END AS finding"""
    return (
        _join_stored_and_source(table, changes, feed, "full_outer")
        .selectExpr(
            quote_identifier(feed.key),
            finding_expr,
            "source_stamp AS feed_stamp",
            "stored_stamp AS replica_stamp",
        )
        .filter("finding IS NOT NULL")
    )


def _join_stored_and_source(
    table: DataFrame, changes: DataFrame, feed: FeedSpec, how: str
) -> DataFrame:
    def pack_content(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            feed.key,
            F.struct(*feed.content).alias(side),
            F.col(feed.stamp).alias(f"{side}_stamp"),
        )

    return pack_content(table, "stored").join(
        pack_content(get_latest_changes(changes, feed), "source"), feed.key, how
    )
