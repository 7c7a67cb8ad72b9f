"""Merge strategies (upsert, insert and update) for keyed tables.

Each strategy returns the table's new contents with an `action` column and never deletes rows. Unless
stated otherwise, the source must have one row per key (see `get_latest_per_key`). Both sides
are then unique on the join key, so the join cannot be skewed.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier
from tidemark.functions.stamps import timestamp_literal, utc_now
from tidemark.operators.skew import fits_broadcast
from tidemark.operators.sparse import prefilter_if_large, sparse_anti_join, sparse_join

INSERTED = "inserted"
UPDATED = "updated"
UNCHANGED = "unchanged"


def merge_newer_wins(
    target: DataFrame, source: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Insert new keys, and update a target row only if its version is strictly older than the source's.

    Source nulls overwrite target values. A target row with an equal, newer or null version is kept,
    so the merge is idempotent. Columns missing from the source keep their values.
    """
    version = quote_identifier(version_col)
    return _upsert(
        target,
        source,
        key,
        source.columns,
        update_if=f"stored.{version} < incoming.{version}",
    )


def get_rows_to_upsert(
    target: DataFrame, source: DataFrame, key: str, version_col: str
) -> DataFrame:
    """Return only the rows `merge_newer_wins` would insert or update. Avoids shuffling unmatched target rows."""
    version = quote_identifier(version_col)
    target_only_cols = target.drop(*source.columns).columns
    existing = target.select(
        key,
        F.struct(version, *map(quote_identifier, target_only_cols)).alias("_stored"),
    )
    columns = [
        (
            f"_stored.{quote_identifier(name)}"
            if name in target_only_cols
            else quote_identifier(name)
        )
        for name in target.columns
    ]
    return (
        source.join(prefilter_if_large(existing, source, [key]), key, "left")
        .filter(f"_stored IS NULL OR _stored.{version} < {version}")
        .selectExpr(
            *columns, f"IF(_stored IS NULL, '{INSERTED}', '{UPDATED}') AS action"
        )
    )


def replace_rows(target: DataFrame, upserts: DataFrame, key: str) -> DataFrame:
    """Apply `upserts`, complete rows with an `action` column, to the target. Avoids shuffling unmatched target rows."""
    unchanged = sparse_anti_join(target, upserts, [key]).select(
        *map(quote_identifier, target.columns)
    )
    return unchanged.withColumn("action", F.lit(UNCHANGED)).unionByName(upserts)


def upsert_overwrite(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert new keys and overwrite matched rows unconditionally."""
    return _upsert(target, source, key, source.columns)


def upsert_columns(
    target: DataFrame, source: DataFrame, key: str, set_cols: Sequence[str]
) -> DataFrame:
    """Update only `set_cols` on matched rows. New keys are inserted with their other columns null."""
    return _upsert(target, source, key, set_cols)


def get_rows_to_insert(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Return the source rows whose key is not in the target, aligned to the target schema by column name."""
    return source.join(target.select(key), key, "left_anti").to(target.schema)


def insert_if_absent(target: DataFrame, source: DataFrame, key: str) -> DataFrame:
    """Insert new keys and leave existing rows unchanged. Only the target's key column is shuffled."""
    inserted = get_rows_to_insert(target, source, key).withColumn(
        "action", F.lit(INSERTED)
    )
    return target.withColumn("action", F.lit(UNCHANGED)).unionByName(inserted)


def update_from_join(
    target: DataFrame, source: DataFrame, key: str, on: str, set_cols: Sequence[str]
) -> DataFrame:
    """Update `set_cols` on every target row that matches the source on the join key `on`. Nothing is inserted.

    The source must have one row per join key, which may match any number of target rows.
    Unmatched target rows bypass the shuffle.
    """
    updates = source.select(
        F.col(on).cast(target.schema[on].dataType), F.struct(*set_cols).alias("_update")
    )
    columns = [
        (
            f"IF(_update IS NULL, {quoted}, _update.{quoted}) AS {quoted}"
            if column in set_cols
            else quoted
        )
        for column, quoted in zip(target.columns, map(quote_identifier, target.columns))
    ]
    action = f"IF(_update IS NULL, '{UNCHANGED}', '{UPDATED}') AS action"
    return sparse_join(target, updates, [on], spread_by=key).selectExpr(
        *columns, action
    )


def get_matching_updates(target: DataFrame, source: DataFrame, on: str) -> DataFrame:
    """Return the source rows that `update_from_join` would apply, without reading the target's other columns.

    Adds `_matched`, the number of matching target rows, and `_stale`, whether any of them differs from the source row.
    """
    values = F.struct(*map(quote_identifier, source.drop(on).columns))
    grouped = prefilter_if_large(
        target.select(on, values.alias("_held")), source, [on]
    ).groupBy(on)
    target_stats = grouped.agg(
        F.count("*").alias("_matched"),
        F.min("_held").alias("_least"),
        F.max("_held").alias("_most"),
    )
    is_stale = (F.col("_least") != values) | (F.col("_most") != values)
    return (
        source.join(target_stats, on)
        .withColumn("_stale", is_stale)
        .drop("_least", "_most")
    )


def action_counts() -> list[Column]:
    """Return aggregates that count a merge's inserted and updated rows, aliased `INSERTED` and `UPDATED`."""
    return [
        F.count_if(F.col("action") == action).alias(action)
        for action in (INSERTED, UPDATED)
    ]


def set_audit_timestamp(
    merged: DataFrame, column: str, now: datetime | None = None
) -> DataFrame:
    """Set `column` to the run time on inserted and updated rows, adding the column if needed."""
    audit_time = F.when(
        F.col("action") != UNCHANGED, timestamp_literal(now or utc_now())
    )
    return merged.withColumn(
        column,
        audit_time.otherwise(F.col(column)) if column in merged.columns else audit_time,
    )


def _upsert(
    target: DataFrame,
    source: DataFrame,
    key: str,
    set_cols: Sequence[str],
    update_if: str = "true",
) -> DataFrame:
    action = (
        f"CASE WHEN _stored IS NULL THEN '{INSERTED}' "
        f"WHEN _incoming AND {update_if} THEN '{UPDATED}' ELSE '{UNCHANGED}' END AS _action"
    )

    def build_column_expr(column: str) -> str:
        quoted = quote_identifier(column)
        if column == key or column in set_cols:
            return f"IF(_action = '{UNCHANGED}', stored.{quoted}, incoming.{quoted}) AS {quoted}"
        return f"stored.{quoted}"

    def join_and_merge(stored: DataFrame, incoming: DataFrame, how: str) -> DataFrame:
        stored = stored.selectExpr("*", "true AS _stored").alias("stored")
        incoming = incoming.selectExpr("*", "true AS _incoming").alias("incoming")
        joined = stored.join(
            incoming,
            F.expr(
                f"stored.{quote_identifier(key)} = incoming.{quote_identifier(key)}"
            ),
            how,
        )
        return joined.selectExpr("*", action).selectExpr(
            *map(build_column_expr, target.columns), "_action AS action"
        )

    if fits_broadcast(target) or not fits_broadcast(source):
        return join_and_merge(target, source, "full_outer")
    # A full outer join cannot broadcast, so it would shuffle a large target to apply a few changes.
    # Separate update and insert joins can broadcast, since the matched keys are a subset of the source's.
    matched_keys = target.select(key).join(source, key, "left_semi")
    new_rows = source.join(F.broadcast(matched_keys), key, "left_anti")
    return join_and_merge(target, source, "left").union(
        join_and_merge(target.limit(0), new_rows, "right")
    )
