"""Skew-tolerant running aggregates for keys with too many rows for a single window partition.

A hot key's rows are split into consecutive slices, each with its own window partition. The totals
of the key's other slices are then joined in from a table with one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier
from tidemark.operators.skew import find_hot_keys, is_hot_key, key_hash_sql
from tidemark.session import get_parallelism

Side = Literal["before", "after"]

SLICE_COLUMN = "_slice"
_SAMPLES_PER_SLICE = 30


@dataclass(frozen=True)
class RunningAggregate:
    """A sum, maximum or minimum of `value` over the rows strictly before or after each row."""

    function: Literal["sum", "max", "min"]
    value: Column
    side: Side = "before"

    def slice_total(self, order_by: Sequence[str]) -> Column:
        return F.call_function(self.function, self.value)

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded following frame for every row, so reverse the sort order instead.
        direction = F.asc if self.side == "before" else F.desc
        window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
        return F.call_function(self.function, value).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        if self.function == "sum":
            return F.zeroifnull(within_slice) + F.zeroifnull(across_slices)
        return (F.greatest if self.function == "max" else F.least)(
            within_slice, across_slices
        )


@dataclass(frozen=True)
class AdjacentValue:
    """The `value` of the previous (lag) or next (lead) row. `value` must not be null."""

    value: Column
    side: Side = "before"

    def slice_total(self, order_by: Sequence[str]) -> Column:
        return (F.max_by if self.side == "before" else F.min_by)(
            self.value, F.struct(*order_by)
        )

    def over(
        self, value: Column, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        shifted = F.lag(value) if self.side == "before" else F.lead(value)
        return shifted.over(Window.partitionBy(*partition_by).orderBy(*order_by))

    def combine(self, within_slice: Column, across_slices: Column) -> Column:
        return F.coalesce(within_slice, across_slices)


def hot_key_slices(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> Column:
    """Return a slice index for `SLICE_COLUMN` that increases with `order_by` for hot keys and is null otherwise.

    `order_by` must name non-null integer columns. Slice boundaries come from a sample of a few
    rows per task; they affect only load balancing, never the result.
    """
    hot_keys = find_hot_keys(df, keys)
    if not hot_keys:
        return F.lit(None).cast("int")
    sort_key = (
        f"array({key_hash_sql(keys)}, {', '.join(map(quote_identifier, order_by))})"
    )
    fraction = min(
        1.0,
        get_parallelism(df.sparkSession) * _SAMPLES_PER_SLICE / sum(hot_keys.values()),
    )
    sample = (
        df.filter(is_hot_key(keys, hot_keys))
        .sample(fraction, seed=0)
        .selectExpr(sort_key)
        .collect()
    )
    boundaries = sorted(row[0] for row in sample)[::_SAMPLES_PER_SLICE]
    return F.when(is_hot_key(keys, hot_keys), _find_slice_index(sort_key, boundaries))


def _find_slice_index(sort_key: str, boundaries: list[list[int]]) -> Column:
    """Count the sorted `boundaries` at or before `sort_key` using binary search."""
    if not boundaries:
        return F.lit(0)
    boundaries_sql = ", ".join(
        "array(" + ", ".join(f"{value}L" for value in boundary) + ")"
        for boundary in boundaries
    )
    strides = ", ".join(
        str(1 << bit) for bit in reversed(range(len(boundaries).bit_length()))
    )
    search_step = f"IF(get(array({boundaries_sql}), passed + stride - 1) <= {sort_key}, passed + stride, passed)"
    return F.expr(f"aggregate(array({strides}), 0, (passed, stride) -> {search_step})")


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    **aggregates: RunningAggregate | AdjacentValue,
) -> DataFrame:
    """Add running aggregates per key, ordered by `order_by`.

    `df` must contain `SLICE_COLUMN`, from `hot_key_slices` or the caller's own logic. One row per slice
    is broadcast, so the number of slices must be bounded, by the task count or by calendar periods.
    """
    partition_cols = [*keys, SLICE_COLUMN]
    slice_totals = (
        df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*partition_cols)
        .agg(
            *[
                spec.slice_total(order_by).alias(name)
                for name, spec in aggregates.items()
            ]
        )
    )
    cross_slice_cols = [
        spec.over(F.col(name), keys, [SLICE_COLUMN]).alias(name)
        for name, spec in aggregates.items()
    ]
    cross_slice_totals = slice_totals.select(
        *partition_cols, F.struct(*cross_slice_cols).alias("_carried")
    )
    result_cols = {
        name: spec.combine(
            spec.over(spec.value, partition_cols, order_by), F.col("_carried")[name]
        )
        for name, spec in aggregates.items()
    }
    return (
        df.join(F.broadcast(cross_slice_totals), partition_cols, "left")
        .withColumns(result_cols)
        .drop("_carried")
    )
