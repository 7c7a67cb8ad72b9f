"""Helpers for running per-row I/O, such as file reads, inside `mapInArrow` tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

_BYTES_PER_BATCH = 2 << 20


def add_columns(
    df: DataFrame, added_schema: pa.Schema, map_fn: Callable[[Batches], Batches]
) -> DataFrame:
    """Apply `map_fn` with `mapInArrow`. It must return its input rows with the `added_schema` columns appended."""
    return df.mapInArrow(
        map_fn, StructType([*df.schema, *from_arrow_schema(added_schema)])
    )


def append_batch_columns(
    batch: pa.RecordBatch, added_schema: pa.Schema, values: Sequence[tuple]
) -> pa.RecordBatch:
    """Append the `added_schema` columns to `batch`. `values` holds one tuple per row."""
    for field, column_values in zip(added_schema, zip(*values)):
        batch = batch.append_column(field, pa.array(column_values, field.type))
    return batch


def map_batch_rows(
    batches: Batches,
    input_cols: Sequence[str],
    added_schema: pa.Schema,
    row_fn: Callable[..., tuple],
    weigh: Callable[..., int] | None = None,
) -> Batches:
    """Call `row_fn` on each row's `input_cols` and append its results as the `added_schema` columns.

    `weigh` returns the size of a result in bytes. Buffered results are flushed when they reach the size
    threshold, so a batch of small rows that reference large files is never fully loaded into memory.
    """
    for batch in batches:
        results, buffered_bytes = [], 0
        for rows_processed, row in enumerate(
            zip(*(batch[name].to_pylist() for name in input_cols)), 1
        ):
            results.append(row_fn(*row))
            buffered_bytes += weigh(*results[-1]) if weigh else 0
            if buffered_bytes >= _BYTES_PER_BATCH or rows_processed == batch.num_rows:
                yield append_batch_columns(
                    batch.slice(rows_processed - len(results), len(results)),
                    added_schema,
                    results,
                )
                results, buffered_bytes = [], 0
