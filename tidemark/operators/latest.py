"""Selecting the latest row per group.

Uses aggregates instead of window functions, so each task reduces a hot key to one row before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from tidemark.functions.stamps import (
    EPOCH,
    epoch_ms_to_timestamp,
    timestamp_literal,
    is_valid_epoch_ms,
)
from tidemark.specs import FeedSpec


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    version_col: str,
    tiebreak_cols: Sequence[str] = (),
    also: Sequence[Column] = (),
) -> DataFrame:
    """Deduplicate by `keys`, keeping the row with the highest `version_col` (nulls last).

    `version_col` must be an integer or a timestamp. Ties go to the smallest `tiebreak_cols` values, which
    default to all non-key columns. `also` lists extra aggregates to compute in the same pass.
    """
    value_cols = [name for name in df.columns if name not in keys]
    version = F.col(version_col)
    if isinstance(df.schema[version_col].dataType, IntegralType):
        inverted_version = F.bitwise_not(version)
    else:
        inverted_version = timestamp_literal(EPOCH) - version
    latest_row = F.min_by(
        F.struct(*value_cols),
        F.struct(version.isNull(), inverted_version, *(tiebreak_cols or value_cols)),
    )
    grouped = df.groupBy(*keys).agg(latest_row.alias("_winner"), *also)
    return grouped.select(*keys, "_winner.*", *grouped.columns[len(keys) + 1 :])


def high_water_mark(feed: FeedSpec, condition: Column) -> list[Column]:
    """Return aggregates for the maximum valid timestamp among rows matching `condition`, and its smallest key.

    They are aliased `last_system_modstamp` and `last_record_id`, and are null if no row qualifies.
    """
    timestamp = F.col(feed.stamp)
    candidate = F.struct(
        F.bitwise_not(timestamp).alias("age"), F.col(feed.key).alias("holder")
    )
    latest = F.min(F.when(condition & is_valid_epoch_ms(timestamp), candidate))
    return [
        epoch_ms_to_timestamp(F.bitwise_not(latest["age"])).alias(
            "last_system_modstamp"
        ),
        latest["holder"].alias("last_record_id"),
    ]
