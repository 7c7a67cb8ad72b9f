"""Shared helpers for document operators: document keys, joining results, and sampling training data."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.words import BLOCK_BYTES, text_blocks
from tidemark.operators.ordering import require_positive
from tidemark.operators.skew import lookup_join
from tidemark.operators.sparse import sparse_join
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Composite document key, usable for joins and sorting even when ids are null or duplicated.
KEY = "_key"
KEY_FIELD = f"{KEY} STRUCT<doc_id: BIGINT, text_hash: BIGINT>"


def document_key() -> Column:
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    ).alias(KEY)


def valid_utf8_text() -> Column:
    """Return the `text` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return F.make_valid_utf8(F.col("text").cast("string")).alias("text")


def keyed_texts(docs: DataFrame) -> DataFrame:
    return docs.select(document_key(), valid_utf8_text())


def join_document_results(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Add `KEY` to `docs` and left join `results`, which may cover only some of the documents."""
    keyed_docs = docs.drop(*results.columns).withColumn(KEY, document_key())
    return sparse_join(keyed_docs, materialize(results), [KEY], KEY)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names."""
    field_names = df.select(struct_col).schema[0].dataType.names
    return (
        df.withColumn("_result", struct_col)
        .drop(*field_names)
        .select("*", "_result.*")
        .drop("_result")
    )


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once even if `func` references it for every array element."""
    return F.transform(F.array(value), func)[0]


def batched_text_column(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply `func` to the `text` column as an Arrow UDF, one size-bounded block at a time."""

    @F.arrow_udf(return_type)
    def apply_in_blocks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for block in text_blocks(texts, block_bytes):
                yield func(texts[block])
            # Workers are reused across tasks, and Arrow would otherwise hold on to its peak allocation.
            pa.default_memory_pool().release_unused()

    return apply_in_blocks(valid_utf8_text())


def rebatch_by_bytes(batches: Batches, block_bytes: int = BLOCK_BYTES) -> Batches:
    """Split batches to bound the byte size of each batch's `text` column."""
    for batch in batches:
        for block in text_blocks(batch["text"], block_bytes):
            yield batch[block]
        pa.default_memory_pool().release_unused()


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply `func` to each block of rows, bounded by `text` size. It may return any number of rows."""
    return df.mapInArrow(
        lambda batches: map(func, rebatch_by_bytes(batches, block_bytes)), schema
    )


def labelled_sample(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_rows: int,
    balanced: bool = False,
) -> DataFrame:
    """Return a deterministic sample of at most `max_rows` documents, with `doc_id`, `text` and `label`.

    `labels` has `doc_id` and `label_col`; rows with a null in either are ignored. An id with several texts or
    labels is deduplicated by taking the minimum. A `balanced` sample draws about equally from each label.
    """
    require_positive("sample size", max_rows)
    valid_labels = labels.select("doc_id", F.col(label_col).alias("label")).dropna()
    sample_key = F.shiftrightunsigned(F.xxhash64("doc_id"), 11).cast("double")
    if balanced:
        valid_labels = lookup_join(
            valid_labels,
            materialize(valid_labels.groupBy("label").count()),
            ["label"],
            "doc_id",
        )
        sample_key *= F.col("count")
    sampled = (
        valid_labels.select("doc_id", "label", sample_key.alias("draw"))
        .orderBy("draw", "doc_id", "label")
        .limit(max_rows)
    )
    return (
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled), "doc_id")
        .groupBy("doc_id")
        .agg(F.min(F.struct(valid_utf8_text(), "label")).alias("example"))
        .select("doc_id", "example.*")
    )
