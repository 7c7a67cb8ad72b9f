"""Global row numbering and batching without moving all rows to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.scratch import materialize


class NumberedRows(NamedTuple):
    """Numbered rows and the highest number assigned."""

    rows: DataFrame
    last: int


def number_rows(
    df: DataFrame, order_by: Sequence[str], output_col: str
) -> NumberedRows:
    """Add consecutive 1-based row numbers in ascending order, with nulls first.

    The rows are range-partitioned, sorted and materialized, because every action resamples the range bounds.
    A row's number is its position within its partition plus the row counts of all preceding partitions.
    The input partition ID breaks ties, so even a large number of identical rows can span several partitions.
    """
    partitioned = materialize(
        df.withColumn("_range", F.spark_partition_id())
        .repartitionByRange(*order_by, "_range")
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_place"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    total = 0
    for partition_id, first_row_id, row_count in partition_stats:
        offsets[partition_id] = total + 1 - first_row_id
        total += row_count
    row_number = F.expr(
        f"_place + array({', '.join(f'{offset}L' for offset in offsets)})[_range]"
    )
    return NumberedRows(
        partitioned.withColumn(output_col, row_number).drop("_range", "_place"), total
    )


def assign_batches(df: DataFrame, order_by: Sequence[str], size: int) -> NumberedRows:
    """Split ordered rows into batches of `size`. Adds a 1-based `batch_no`, and `is_final` for a partial last batch."""
    require_positive("batch size", size)
    rows, total = number_rows(df, order_by, "_position")
    batched = rows.selectExpr(
        "* EXCEPT (_position)",
        f"(_position - 1) DIV {size} + 1 AS batch_no",
        f"_position > {total // size * size} AS is_final",
    )
    return NumberedRows(batched, (total + size - 1) // size)


def preview_first_n(
    df: DataFrame, order_by: Sequence[str], columns: Sequence[str], n: int = 5
) -> DataFrame:
    """Return the first `n` rows in ascending order, with their 1-based position in `place`."""
    entry = F.struct(
        F.struct(*order_by).alias("order"), F.struct(*columns).alias("shown")
    )
    entries = (
        df.orderBy(*order_by)
        .limit(n)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
    )
    return entries.selectExpr("posexplode(entries.shown)").selectExpr(
        "pos + 1 AS place", "col.*"
    )


def require_positive(name: str, value: int) -> None:
    if not isinstance(value, int) or value <= 0:
        raise ValueError(f"The {name} must be a positive whole number, not {value!r}.")
