import random
import re
from itertools import batched

import pytest
from pyspark.sql import functions as F

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    ascii_lower,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, rows
from tidemark.llm.passage_dedup import dedup_passages
from tidemark.llm.queries import read_table, repeated_passages


@pytest.mark.parametrize("unit, border", [("line", "\n"), ("paragraph", r"\n\s*\n")])
def test_line_and_paragraph_dedup_matches_reference(spark, as_if_large, unit, border):
    rng = random.Random(0)
    base_lines = [f"é{random_text(seed, 3)}" for seed in range(60)]
    variants = [
        *base_lines,
        *(line.replace(" ", " \t").replace("a", "A") for line in base_lines),
        *[""] * 60,
        *[" "] * 20,
    ]
    texts = ["\n".join(rng.choices(variants, k=8)) for _ in range(40)]
    result = rows(
        dedup_passages(corpus(spark, texts), unit, min_words=1),
        "doc_id",
        "text",
        "removed_spans",
    )
    seen = set()
    for original, (_, text, spans) in zip(texts, result, strict=True):
        expected_words = []
        for words in map(split_words, re.split(border, original)):
            key = ascii_lower(" ".join(words))
            expected_words += [] if key in seen else words
            seen.add(key)
        assert split_words(text) == expected_words
        remaining = bytearray(original.encode())
        for span in reversed(spans):
            assert len(remaining[span.start : span.end].split()) == span.words
            del remaining[span.start : span.end]
        assert remaining.decode() == text


def test_inline_duplicate_passages_are_removed_from_later_documents_only(spark):
    passages = [
        ". ".join(random_text((i, part), 11) for part in range(5)) + "."
        for i in range(30)
    ]
    passages += [random_text(("unpunctuated", i), 80) for i in range(10)]
    texts_with_passages = [
        f"{random_text(id_, 40)} {passages[id_ % 40]} {random_text(~id_, 40)}"
        for id_ in range(120)
    ]
    clean_texts = [
        f"Thanks for reading this.\n{random_text(('clean', i), 200)}. Yes. No."
        for i in range(30)
    ]
    result = rows(
        dedup_passages(corpus(spark, texts_with_passages + clean_texts)),
        "doc_id",
        "text",
        "removed_words",
    )
    for original, (id_, text, removed) in zip(
        texts_with_passages + clean_texts, result, strict=True
    ):
        if 40 <= id_ < 120:
            assert removed >= 40 and len(split_words(text)) + removed == len(
                split_words(original)
            )
            assert text.startswith(random_text(id_, 40)) and text.endswith(
                random_text(~id_, 40)
            )
        else:
            assert (text, removed) == (original, 0)


def make_short_lines(seed: object, word_count: int) -> str:
    return "\n".join(
        map(" ".join, batched(split_words(random_text(seed, word_count)), 3))
    )


@pytest.mark.parametrize(
    "unit, border", [("clause", " "), ("line", "\n"), ("paragraph", "\n\n")]
)
def test_exact_duplicate_of_short_units_is_fully_removed(spark, unit, border):
    # Synthetic all-caps spam.
    spam = border.join(f"{random_text(i, 1 + i % 4).upper()}!!" for i in range(24))
    result = dedup_passages(corpus(spark, [spam, spam]), unit)
    assert rows(result, "doc_id", "text", "removed_words") == [
        (0, spam, 0),
        (1, "", 60),
    ]


@pytest.mark.parametrize("words, removed", [(60, 60), (50, 50), (30, 30), (29, 0)])
def test_passage_of_short_lines_is_removed_at_or_above_min_words(spark, words, removed):
    passage = make_short_lines("menu", words)
    first, second = (
        f"{random_text(i, 40)}\n{passage}\n{random_text(~i, 40)}" for i in range(2)
    )
    result = rows(
        dedup_passages(corpus(spark, [first, second])),
        "doc_id",
        "text",
        "removed_words",
    )
    assert result == [
        (0, first, 0),
        (1, second.replace(passage, "") if removed else second, removed),
    ]


def test_keeps_new_sentence_combinations_and_removes_repeated_word_runs(spark):
    sentences = [f"{random_text(i, 8)}." for i in range(5)]
    pairs = [" ".join(sentences[i : i + 2]) for i in range(4)]
    repetitive_texts = [
        f"{random_text(~i, 9)} {'again ' * (400 + i)}{random_text((i, 'end'), 9)}"
        for i in range(2)
    ]
    result = rows(
        dedup_passages(corpus(spark, [*pairs, " ".join(sentences), *repetitive_texts])),
        "doc_id",
        "removed_words",
    )
    assert [removed for _, removed in result[:5]] == [0] * 5 and result[-1][1] >= 390


def test_query_removes_most_words_in_repeated_windows_without_false_positives(spark):
    texts = rows(read_table(spark, data_dir("sf0.01"), "documents"), "doc_id", "text")
    result = rows(
        repeated_passages(spark, data_dir("sf0.01")), "doc_id", "removed_spans"
    )
    seen, repeated_count, removed_count = set(), 0, 0
    for (_, text), (_, spans) in zip(texts, result, strict=True):
        words = split_words(ascii_lower(text))
        repeated_positions = set()
        for start in range(len(words) - 29):
            window = " ".join(words[start : start + 30])
            repeated_positions.update(
                range(start, start + 30) if window in seen else ()
            )
            seen.add(window)
        span_starts = (len(text.encode()[: span.start].split()) for span in spans)
        removed_positions = {
            span_start + offset
            for span_start, span in zip(span_starts, spans)
            for offset in range(span.words)
        }
        assert removed_positions <= repeated_positions
        repeated_count = repeated_count + len(repeated_positions)
        removed_count = removed_count + len(removed_positions)
    assert removed_count > 0.85 * repeated_count


def test_rank_overrides_id_order_and_duplicates_within_document_are_removed(spark):
    line = random_text(0, 35)
    result = dedup_passages(
        corpus(spark, [line, f"{line}\n{line}"]), "line", rank=-F.col("doc_id")
    )
    assert rows(result, "doc_id", "text") == [(0, ""), (1, f"{line}\n")]


def test_handles_edge_case_rows(spark):
    line = random_text(0, 35)
    short_texts = EDGE_CASE_TEXTS[:-1]
    input_rows = [
        (None, line),
        (None, line),
        *enumerate(short_texts),
        (20, line),
        (20, line),
        (21, VERY_LONG_TEXT),
    ]
    result = dedup_passages(
        with_conflicting_columns(documents(spark, input_rows), "removed_spans", "rank")
    )
    assert rows(result, "doc_id", "text") == [
        (id_, "" if id_ == 20 else text) for id_, text in input_rows
    ]
    assert rows(dedup_passages(corpus(spark, []))) == []
    assert rows(
        dedup_passages(corpus(spark, [None])), "removed_spans", "removed_words"
    ) == [([], 0)]
