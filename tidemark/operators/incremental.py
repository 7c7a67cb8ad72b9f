"""Incremental reads: selecting the rows that changed after a cursor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampNTZType, TimestampType

from tidemark.functions.sql import quote_identifier
from tidemark.functions.stamps import as_utc, timestamp_literal, to_epoch_ms
from tidemark.operators.ordering import number_rows
from tidemark.specs import FeedSpec


def project_fields(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select `fields` in the given order. Raises if any field is missing."""
    return df.selectExpr(*map(quote_identifier, fields))


def filter_after_cursor(df: DataFrame, cursor_col: str, cursor: datetime) -> DataFrame:
    """Return rows where `cursor_col`, a timestamp or epoch milliseconds, is strictly after `cursor`.

    The cursor is converted to the column's type, rather than casting the column, so that the
    predicate can be pushed down to Parquet or the source database.
    """
    cursor_type = df.schema[cursor_col].dataType
    if isinstance(cursor_type, TimestampNTZType):
        lower_bound = timestamp_literal(cursor)
    elif isinstance(cursor_type, TimestampType):
        lower_bound = F.lit(as_utc(cursor).replace(tzinfo=UTC))
    else:
        lower_bound = F.lit(to_epoch_ms(cursor))
    return df.filter(F.col(cursor_col) > lower_bound)


def scan_incremental(
    source: DataFrame, fields: Sequence[str], cursor_col: str, cursor: datetime
) -> DataFrame:
    """Select `fields` from the rows changed since `cursor`. Works with any Spark source."""
    return project_fields(filter_after_cursor(source, cursor_col, cursor), fields)


def order_by_cursor(
    changes: DataFrame, feed: FeedSpec, output_col: str = "record_no"
) -> DataFrame:
    """Add a 1-based row number, ordered by timestamp, key and arrival order."""
    return number_rows(changes, feed.order, output_col).rows
