"""Document quality scoring from text statistics: two heuristic rules, then boosted trees trained on labels."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import (
    is_first_occurrence,
    is_duplicated,
    remaining_item_counts,
    mix64,
    list_parent_indices,
    window_hashes,
)
from tidemark.llm.boosting import BoostedTrees, BoostingOptions, fit_trees
from tidemark.llm.corpus import labelled_sample, batched_text_column, with_struct_fields
from tidemark.llm.words import WordSpans

Statistics = dict[str, np.ndarray]

_REPEAT_WINDOW = 5

# Byte values counted by each statistic. A multibyte code point is counted once, by its leading byte.
_MULTIBYTE_STARTS = bytes(range(0xC0, 0x100))
_COUNTED_BYTES = {
    "word_chars": bytes(
        byte for byte in range(128) if chr(byte) not in string.whitespace
    )
    + _MULTIBYTE_STARTS,
    "n_symbols": b"#*$%&|<>",
    "n_letters": string.ascii_letters.encode() + _MULTIBYTE_STARTS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_exclamations": b"!",
}
STATISTICS = (
    "n_words",
    *_COUNTED_BYTES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_echoes",
    "n_distinct_words",
)
_STATISTIC_FIELDS = ", ".join(f"{name} BIGINT" for name in STATISTICS)

# Model features as (numerator, denominator, monotonic constraint): 1 is increasing, -1 decreasing, 0 unconstrained.
FEATURES = (
    ("n_words", None, 0),
    ("word_chars", "n_words", 0),
    ("n_words", "n_lines", 0),
    ("n_stops", "n_words", 0),
    ("n_digits", "word_chars", 0),
    ("n_letters", "word_chars", 1),
    ("n_distinct_words", "n_words", 1),
    ("n_symbols", "n_words", -1),
    ("n_capitals", "n_letters", -1),
    ("n_exclamations", "n_words", -1),
    ("n_dup_lines", "n_lines", -1),
    ("n_repeat_words", "n_words", -1),
    ("n_echoes", "n_words", -1),
)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    options: BoostingOptions = BoostingOptions(),
) -> BoostedTrees:
    """Train the quality model on at most `max_rows` documents whose `quality` in `labels` is 1 (good) or 0.

    Only their statistics are collected to the driver. If there are no labels, the model rejects nothing.
    """
    sample = labelled_sample(docs, labels, "quality", max_rows)
    stats_column = batched_text_column(
        lambda texts: _to_struct_array(text_statistics(texts)), _STATISTIC_FIELDS
    )
    table = (
        with_struct_fields(sample, stats_column)
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    features = _build_feature_matrix(
        {name: table[name].to_numpy() for name in STATISTICS}
    )
    monotonic_constraints = np.array([constraint for _, _, constraint in FEATURES])
    return fit_trees(
        features,
        (table["label"].to_numpy() > 0).astype(float),
        monotonic_constraints,
        options,
    )


def score_quality(
    docs: DataFrame,
    model: BoostedTrees,
    min_words: int = 10,
    max_repeat_percent: int = 20,
    min_score: float = 0.5,
) -> DataFrame:
    """Add the `STATISTICS`, `base_failed`, `quality_score` and `kept` columns in a single pass without a shuffle.

    A document fails the base rules if it has fewer than `min_words` words (including null and empty texts), or
    if more than `max_repeat_percent` of its words are in repeated windows. Other documents are kept if they
    score at least `min_score`.
    """

    def score_batch(texts: pa.Array) -> pa.Array:
        counts = text_statistics(texts)
        word_counts = counts["n_words"]
        base_failed = (word_counts < min_words) | (
            100 * counts["n_repeat_words"] > max_repeat_percent * word_counts
        )
        score = model.probability(_build_feature_matrix(counts))
        quality_columns = {
            "base_failed": base_failed,
            "quality_score": score,
            "kept": ~base_failed & (score >= min_score),
        }
        return _to_struct_array(counts | quality_columns)

    output_schema = (
        f"{_STATISTIC_FIELDS}, base_failed BOOLEAN, quality_score DOUBLE, kept BOOLEAN"
    )
    return with_struct_fields(docs, batched_text_column(score_batch, output_schema))


def text_statistics(texts: pa.Array) -> Statistics:
    """Compute the `STATISTICS` for each text. Every non-ASCII character counts as a letter.

    `n_lines` counts non-blank lines, and `n_dup_lines` counts those that duplicate an earlier line.
    `n_repeat_words` counts the words in five-word windows that occur more than once, and `n_echoes`
    counts the words that equal the preceding word.
    """
    words, num_texts = WordSpans(texts), len(texts)
    histograms = np.bincount(
        256 * list_parent_indices(np.diff(words.offsets)) + words.data,
        minlength=256 * num_texts,
    )
    counts = {
        name: histograms.reshape(num_texts, 256)[:, list(chars)].sum(axis=1)
        for name, chars in _COUNTED_BYTES.items()
    }

    hashes = words.hashes() + mix64(np.arange(num_texts))[words.rows]
    remaining_words = remaining_item_counts(words.counts)
    repeat_starts = np.flatnonzero(
        is_duplicated(window_hashes(hashes, remaining_words, _REPEAT_WINDOW))
        & (remaining_words >= _REPEAT_WINDOW)
    )
    in_repeated_window = np.zeros(len(hashes), bool)
    in_repeated_window[repeat_starts[:, None] + np.arange(_REPEAT_WINDOW)] = True

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_rows = pc.list_parent_indices(line_lists).to_numpy()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    is_first_seen = is_first_occurrence(
        line_rows * len(lines) + lines.dictionary_encode().indices.to_numpy()
    )

    rows_by_statistic = {
        "n_lines": line_rows[is_non_blank],
        "n_dup_lines": line_rows[is_non_blank & ~is_first_seen],
        "n_repeat_words": words.rows[in_repeated_window],
        "n_echoes": words.rows[1:][hashes[1:] == hashes[:-1]],
        "n_distinct_words": words.rows[is_first_occurrence(hashes)],
    }
    counts |= {
        name: np.bincount(rows, minlength=num_texts)
        for name, rows in rows_by_statistic.items()
    }
    return {"n_words": words.counts} | counts


def _build_feature_matrix(counts: Statistics) -> np.ndarray:
    return np.column_stack(
        [
            counts[numerator] / np.maximum(counts.get(denominator, 1), 1)
            for numerator, denominator, _ in FEATURES
        ]
    )


def _to_struct_array(columns: Statistics) -> pa.Array:
    return pa.record_batch(columns).to_struct_array()
