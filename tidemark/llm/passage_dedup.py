"""Passage-level deduplication of documents by hashing their paragraphs, lines or clauses.

Texts are split into units. Each unit is normalised and hashed to 128 bits together with enough adjacent
units to reach the minimum passage length. The digests are grouped across the whole corpus. The first
occurrence of each is kept, and later ones are removed by byte offset.

A passage pasted into the middle of a line shares no complete line with its source. Clauses handle this case
with content-defined chunking: a clause ends at a line or sentence boundary or, far from any such boundary,
after a word pair selected by its hash. Boundaries depend only on the surrounding words, so a passage's
clauses match at any position, except at the passage's edges.
"""

from __future__ import annotations

from functools import partial
from typing import Literal, get_args

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    remaining_item_counts,
    mix64,
    list_offsets,
    set_digests,
)
from tidemark.llm.corpus import (
    KEY,
    KEY_FIELD,
    join_document_results,
    document_key,
    bind_once,
    map_blocks,
    valid_utf8_text,
)
from tidemark.llm.words import WordSpans
from tidemark.operators.ordering import require_positive
from tidemark.operators.skew import lookup_join
from tidemark.operators.sparse import prefilter_by_keys
from tidemark.scratch import materialize

Unit = Literal["paragraph", "line", "clause"]

_SENTENCE_ENDS = list(b".!?")
_FAR_WORDS = 7

# A word pair is selected if its hash is the minimum within this radius. This selects about one pair in five,
# and always selects some in repetitive text.
_PICKING_REACH = 2

_DIGEST_COLUMNS = ["digest_high", "digest_low"]
_SPAN_COLUMNS = ["first_word", "end_word", "start", "end"]
_PASSAGE_SCHEMA = ", ".join(
    [
        KEY_FIELD,
        "rank BIGINT",
        *(f"{n} INT" for n in _SPAN_COLUMNS),
        *(f"{n} BIGINT" for n in _DIGEST_COLUMNS),
    ]
)


def dedup_passages(
    docs: DataFrame,
    unit: Unit = "clause",
    min_words: int = 30,
    rank: Column | None = None,
) -> DataFrame:
    """Remove duplicate passages from `text` and add the `removed_spans` and `removed_words` columns.

    A passage is the shortest run of units with at least `min_words` words that starts or ends at a given unit.
    It is removed if the same run occurs earlier. Units are compared by their words, with A-Z lowercased.
    Overlapping or adjacent removed passages are merged into one span.
    Occurrences are ordered by the integer `rank`, if given, then by `doc_id` and position in the text, nulls
    first, so duplicates within a single document are removed too.
    Each span holds its `start` and exclusive `end` as UTF-8 byte offsets into the original text, and its word
    count in `words`. All other text is preserved byte for byte, and null and empty texts are unchanged.
    """
    if unit not in get_args(Unit):
        raise ValueError(f"The unit must be one of {get_args(Unit)}, not {unit!r}.")
    require_positive("number of words in a passage", min_words)
    ranked_docs = docs.select(
        document_key(), F.lit(rank).cast("long").alias("rank"), valid_utf8_text()
    )
    extract_passages = partial(_extract_passages, unit=unit, min_words=min_words)
    # Most passages are unique, so prefilter on the high 64 digest bits: that is all they ever write to disk.
    digest_prefixes = map_blocks(
        ranked_docs,
        lambda rows: extract_passages(rows).select(["digest_high"]),
        "digest_high BIGINT",
    )
    duplicate_prefixes = materialize(
        digest_prefixes.groupBy("digest_high").count().filter("count > 1").drop("count")
    )
    candidates = materialize(
        prefilter_by_keys(
            map_blocks(ranked_docs, extract_passages, _PASSAGE_SCHEMA),
            duplicate_prefixes,
            ["digest_high"],
        )
    )
    occurrence = F.struct("rank", KEY, "first_word")
    first_occurrences = materialize(
        candidates.groupBy(*_DIGEST_COLUMNS).agg(F.min(occurrence).alias("earliest"))
    )
    joined = lookup_join(candidates, first_occurrences, _DIGEST_COLUMNS, KEY, "inner")
    duplicates = joined.filter(
        f"{KEY} != earliest.{KEY} OR first_word != earliest.first_word"
    )

    spans = F.coalesce("removed_spans", F.array())
    is_unchanged = F.col("removed_spans").isNull()
    output_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(
            bind_once(valid_utf8_text().cast("binary"), _text_outside_spans)
        ),
        "removed_spans": spans,
        "removed_words": F.aggregate(
            spans, F.lit(0).cast("long"), lambda total, span: total + span.words
        ),
    }
    return (
        join_document_results(docs, _merge_overlapping_spans(duplicates))
        .withColumns(output_columns)
        .drop(KEY)
    )


def _extract_passages(
    rows: pa.RecordBatch, unit: Unit, min_words: int
) -> pa.RecordBatch:
    words = WordSpans(pc.ascii_lower(rows["text"]))
    hashes = words.hashes()
    unit_sizes = np.diff(np.flatnonzero(_is_unit_end(words, hashes, unit)), prepend=-1)
    unit_digests = set_digests(
        mix64(
            hashes
            + remaining_item_counts(unit_sizes).astype(np.uint64) * GOLDEN_RATIO_64
        ),
        unit_sizes,
    ).view(np.uint64)
    unit_offsets = list_offsets(unit_sizes)
    first_unit, end_unit = _shortest_runs(
        unit_offsets, words.rows[unit_offsets[:-1]], min_words
    )

    digests = unit_digests[first_unit]
    active = np.arange(len(first_unit))
    for step in range(1, (end_unit - first_unit).max(initial=0)):
        active = active[first_unit[active] + step < end_unit[active]]
        digests[active] = (
            mix64(digests[active]) + unit_digests[first_unit[active] + step]
        )

    first_word = unit_offsets[first_unit]
    end_word = unit_offsets[end_unit]
    row_indices = words.rows[first_word]
    word_offsets = list_offsets(words.counts)[row_indices]
    byte_offsets = words.offsets[row_indices]
    start = words.starts[first_word] - byte_offsets
    end = words.ends[end_word - 1] - byte_offsets
    span_columns = zip(
        _SPAN_COLUMNS, (first_word - word_offsets, end_word - word_offsets, start, end)
    )
    return pa.record_batch(
        {name: rows[name].take(row_indices) for name in (KEY, "rank")}
        | {name: values.astype(np.int32) for name, values in span_columns}
        | dict(zip(_DIGEST_COLUMNS, digests.view(np.int64).T))
    )


def _shortest_runs(
    unit_offsets: np.ndarray, row_indices: np.ndarray, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each passage's first unit and exclusive end unit, given each unit's word offset and row index."""
    units = np.arange(len(row_indices))
    forward_ends = np.searchsorted(unit_offsets, unit_offsets[:-1] + min_words)
    backward_starts = (
        np.searchsorted(unit_offsets, unit_offsets[1:] - min_words, "right") - 1
    )
    is_new = (backward_starts >= 0) & (forward_ends[backward_starts] != units + 1)
    first_unit = np.append(units, backward_starts[is_new])
    end_unit = np.append(forward_ends, units[is_new] + 1)
    in_same_row = row_indices[first_unit] == np.append(row_indices, -1)[end_unit - 1]
    order = np.argsort(first_unit[in_same_row], kind="stable")
    return first_unit[in_same_row][order], end_unit[in_same_row][order]


def _is_unit_end(words: WordSpans, hashes: np.ndarray, unit: Unit) -> np.ndarray:
    """Return a boolean mask marking the last word of each unit."""
    words_before_newline = np.searchsorted(
        words.starts, np.flatnonzero(words.data == ord("\n"))
    )
    newlines_after_word = np.bincount(words_before_newline, minlength=len(hashes) + 1)[
        1:
    ]
    is_end = (newlines_after_word >= (2 if unit == "paragraph" else 1)) | (
        remaining_item_counts(words.counts) == 1
    )
    if unit == "clause":
        is_end |= np.isin(words.data[words.ends - 1], _SENTENCE_ENDS)
        cumulative_ends = np.cumsum(
            np.pad(is_end, (_FAR_WORDS + 1, _FAR_WORDS), constant_values=True)
        )
        is_far_from_end = (
            cumulative_ends[2 * _FAR_WORDS + 1 :] == cumulative_ends[: len(is_end)]
        )
        pair_hashes = mix64(np.roll(hashes, 1) * GOLDEN_RATIO_64 + hashes)
        neighbour_hashes = sliding_window_view(
            np.pad(pair_hashes, _PICKING_REACH), len(pair_hashes)
        )
        is_end |= is_far_from_end & (pair_hashes == neighbour_hashes.min(axis=0))
    return is_end


def _merge_overlapping_spans(duplicates: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent passages into `removed_spans`."""
    doc_window = Window.partitionBy(KEY).orderBy("first_word", "end_word")
    max_previous_end = F.max("end_word").over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    word_count = (F.max("end_word") - F.min("first_word")).cast("long")
    return (
        duplicates.select(KEY, *_SPAN_COLUMNS)
        .distinct()
        .withColumn("after_gap", F.col("first_word") > max_previous_end)
        .withColumn("span_no", F.count_if("after_gap").over(doc_window))
        .groupBy(KEY, "span_no")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            word_count.alias("words"),
        )
        .groupBy(KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("start", "end", "words"))).alias(
                "removed_spans"
            )
        )
    )


def _text_outside_spans(utf8: Column) -> Column:
    starts = F.array_prepend("removed_spans.end", 0)
    ends = F.array_append("removed_spans.start", F.length(utf8))
    segments = F.zip_with(
        starts,
        ends,
        lambda start, end: F.substring(utf8, start + 1, end - start).cast("string"),
    )
    return F.array_join(segments, "")
