"""Deduplicate lines that occur in many documents, using two Bloom filters to reduce the shuffle.

Each task adds its lines to a seen-once and a seen-twice filter. The filters are merged slice by slice,
and a line seen once by two tasks counts as seen twice. Only lines in the merged seen-twice filter are
candidates. Their SHA-256 digests are shuffled to get exact counts and choose the document that keeps them.
False positives only add candidates, so the filter size affects the cost but never the result.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from typing import Literal, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import is_duplicated
from tidemark.llm.corpus import (
    KEY,
    KEY_FIELD,
    join_document_results,
    keyed_texts,
    bind_once,
    map_blocks,
    rebatch_by_bytes,
    valid_utf8_text,
)
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.session import limit_arrow_batches
from tidemark.sources.batches import Batches

# Blocked Bloom filter: an array of 64-bit words, where each line sets three bits in a single word.
_LINES_PER_WORD = 5
_BIT_SHIFTS = (0, 6, 12)
_WORD_SHIFT = 18
_NUM_SLICES = 1024


class _Lines(NamedTuple):
    """The lines in a block of texts whose dedup keys meet the minimum length."""

    rows: np.ndarray
    numbers: np.ndarray
    digests: pa.Array
    hashes: np.ndarray


class SeenFilters:
    """Bloom filters of the hashes seen at least once and at least twice."""

    def __init__(self, num_words: int) -> None:
        self.both = np.zeros((2, num_words), np.uint64)

    def add(self, hashes: np.ndarray) -> None:
        seen_once, seen_twice = self.both
        is_repeated = is_duplicated(hashes) | bloom_might_contain(seen_once, hashes)
        np.bitwise_or.at(seen_once, *_bloom_indexes_and_masks(hashes, len(seen_once)))
        np.bitwise_or.at(
            seen_twice, *_bloom_indexes_and_masks(hashes[is_repeated], len(seen_twice))
        )

    def merge(self, other_once: np.ndarray, other_twice: np.ndarray) -> None:
        seen_once, seen_twice = self.both
        seen_twice |= other_twice | (seen_once & other_once)
        seen_once |= other_once


def bloom_might_contain(bloom: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    indexes, masks = _bloom_indexes_and_masks(hashes, len(bloom))
    return bloom[indexes] & masks == masks


def dedup_lines(
    docs: DataFrame,
    min_length: int = 40,
    min_documents: int = 5,
    keep: Literal["first", "last"] = "first",
    max_filter_bytes: int = 64 << 20,
) -> DataFrame:
    """Remove common lines from `text`; add `n_lines` (the original count) and `dropped_lines` (0-based line numbers).

    Lines are split on line feeds. A null or empty text counts as one empty line and is left unchanged.
    The dedup key is the line trimmed of ASCII whitespace, with A-Z lowercased. If a key has at least
    `min_length` code points and occurs in at least `min_documents` documents, its lines are kept only in the
    first or last of them by `doc_id`. The filter is broadcast and grows with the corpus up to `max_filter_bytes`.
    """
    if min_documents < 2:
        raise ValueError(
            f"A line is common in two documents at least, not in {min_documents!r}."
        )
    retained_doc_key = {"first": F.min, "last": F.max}[keep](KEY)
    limit_arrow_batches(docs.sparkSession)
    texts = keyed_texts(docs)
    candidates = materialize(find_candidate_lines(texts, min_length, max_filter_bytes))
    common_lines = materialize(
        candidates.groupBy("digest")
        .agg(F.count_distinct(KEY).alias("documents"), retained_doc_key.alias("keeper"))
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )
    dropped_lines = (
        lookup_join(candidates, common_lines, ["digest"], KEY, "inner")
        .filter(F.col(KEY) != F.col("keeper"))
        .groupBy(KEY)
        .agg(F.sort_array(F.collect_set("line_no")).alias("dropped_lines"))
    )
    is_unchanged = F.col("dropped_lines").isNull()
    output_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            bind_once(F.split(valid_utf8_text(), "\n"), _join_kept_lines)
        ),
        "n_lines": _line_count(),
        "dropped_lines": F.coalesce("dropped_lines", F.array()),
    }
    return (
        join_document_results(docs, dropped_lines).withColumns(output_columns).drop(KEY)
    )


def find_candidate_lines(
    texts: DataFrame, min_length: int, max_filter_bytes: int
) -> DataFrame:
    """Return `KEY`, `line_no` and `digest` for every line with a repeated key, plus some false positives."""
    num_lines = texts.agg(F.sum(_line_count())).first()[0] or 0
    words_per_slice = max(
        1, min(num_lines // _LINES_PER_WORD, max_filter_bytes // 8) // _NUM_SLICES
    )
    seen_twice = texts.sparkSession.sparkContext.broadcast(
        _build_seen_twice_filter(texts, min_length, words_per_slice)
    )

    def select_candidates(batch: pa.RecordBatch) -> pa.RecordBatch:
        lines = _extract_long_lines(batch["text"], min_length)
        line_batch = pa.record_batch(
            {
                KEY: batch[KEY].take(lines.rows),
                "line_no": lines.numbers,
                "digest": lines.digests,
            }
        )
        return line_batch.filter(bloom_might_contain(seen_twice.value, lines.hashes))

    return map_blocks(
        texts, select_candidates, f"{KEY_FIELD}, line_no INT, digest BINARY"
    )


def _build_seen_twice_filter(
    texts: DataFrame, min_length: int, words_per_slice: int
) -> np.ndarray:
    """Build the corpus-wide seen-twice filter. Per-task filters are sparse, so they are compressed for the shuffle."""

    def build_partial_filters(batches: Batches) -> Batches:
        filters = SeenFilters(_NUM_SLICES * words_per_slice)
        for batch in rebatch_by_bytes(batches):
            filters.add(_extract_long_lines(batch["text"], min_length).hashes)
        parts = enumerate(np.split(filters.both, _NUM_SLICES, axis=1))
        yield _slices_to_batch(
            {
                slice_no: pa.compress(part.tobytes(), "zstd", asbytes=True)
                for slice_no, part in parts
                if part.any()
            }
        )

    def merge_filters(batches: Batches) -> Batches:
        merged = defaultdict(lambda: SeenFilters(words_per_slice))
        for batch in batches:
            for slice_no, compressed in zip(
                batch["slice_no"].to_pylist(), batch["bits"].to_pylist()
            ):
                words = np.frombuffer(
                    pa.decompress(compressed, merged[slice_no].both.nbytes, "zstd"),
                    np.uint64,
                )
                merged[slice_no].merge(*words.reshape(2, words_per_slice))
        yield _slices_to_batch(
            {
                slice_no: filters.both[1].tobytes()
                for slice_no, filters in merged.items()
            }
        )

    schema = "slice_no INT, bits BINARY"
    slices = (
        texts.select("text")
        .mapInArrow(build_partial_filters, schema)
        .repartition("slice_no")
        .mapInArrow(merge_filters, schema)
    )
    seen_twice = np.zeros((_NUM_SLICES, words_per_slice), np.uint64)
    for slice_no, bits in slices.collect():
        seen_twice[slice_no] = np.frombuffer(bits, np.uint64)
    return seen_twice.ravel()


def _slices_to_batch(slices: dict[int, bytes]) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "slice_no": pa.array(slices, pa.int32()),
            "bits": pa.array(slices.values(), pa.binary()),
        }
    )


def _bloom_indexes_and_masks(
    hashes: np.ndarray, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = np.bitwise_or.reduce([1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS])
    return (hashes >> _WORD_SHIFT) % num_words, masks


def _extract_long_lines(texts: pa.Array, min_length: int) -> _Lines:
    lines = pc.split_pattern(pc.ascii_lower(texts), "\n")
    keys = pc.ascii_trim_whitespace(lines.flatten())
    long_indexes = np.flatnonzero(pc.utf8_length(keys).to_numpy() >= min_length)
    rows = pc.list_parent_indices(lines).to_numpy()[long_indexes]
    line_numbers = (long_indexes - lines.offsets.to_numpy()[rows]).astype(np.int32)
    digests = [
        hashlib.sha256(key).digest()
        for key in keys.take(long_indexes).cast(pa.binary()).to_pylist()
    ]
    return _Lines(
        rows,
        line_numbers,
        pa.array(digests, pa.binary()),
        np.frombuffer(b"".join(digests), np.uint64)[::4],
    )


def _line_count() -> Column:
    return (
        F.zeroifnull(F.regexp_count(F.col("text").cast("string"), F.lit("\n"))).cast(
            "long"
        )
        + 1
    )


def _join_kept_lines(lines: Column) -> Column:
    kept_line_numbers = F.array_except(
        F.sequence(F.lit(0), F.size(lines) - 1), "dropped_lines"
    )
    return F.array_join(
        F.transform(kept_line_numbers, lambda line_no: lines[line_no]), "\n"
    )
