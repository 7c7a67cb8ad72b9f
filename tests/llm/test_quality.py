from collections import Counter

import numpy as np
import pyarrow as pa
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import data_dir, get_physical_plan, rows
from tidemark.llm.boosting import fit_trees
from tidemark.llm.quality import fit_quality, score_quality, text_statistics
from tidemark.llm.queries import read_table
from tidemark.session import create_local_df


def reference_statistics(text: str | None) -> dict[str, int]:
    words = split_words(text)
    windows = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(windows)
    repeated_positions = {
        start + offset
        for start, window in enumerate(windows)
        if counts[window] > 1
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


@settings(max_examples=200)
@given(
    st.lists(
        st.lists(
            st.sampled_from(["a ", "a ", "A ", "é# ", "\n", "\r"]), max_size=40
        ).map("".join),
        min_size=1,
    )
)
@example([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
def test_text_statistics_match_reference(texts):
    counts = text_statistics(pa.array(texts, pa.string()))
    for row, text in enumerate(texts):
        expected = reference_statistics(text)
        assert {name: counts[name][row] for name in expected} == expected


def test_monotonic_constraints_hold_on_non_monotonic_data():
    rng = np.random.default_rng(0)
    features = rng.random((3000, 3))
    signal = (
        features[:, 0]
        - features[:, 1]
        + 0.4 * np.sin(12 * features[:, 0])
        + 0.4 * np.sin(12 * features[:, 1])
    )
    labels = (signal + features[:, 2] > 0.5).astype(float)
    grid = np.stack(np.meshgrid(*[np.linspace(0, 1, 25)] * 3, indexing="ij"), axis=-1)

    def fit_and_predict_grid(constraints):
        return (
            fit_trees(features, labels, np.array(constraints))
            .probability(grid.reshape(-1, 3))
            .reshape(25, 25, 25)
        )

    unconstrained = fit_and_predict_grid([0, 0, 0])
    constrained = fit_and_predict_grid([1, -1, 0])
    assert np.diff(unconstrained, axis=0).min() < -0.1
    assert (
        np.diff(constrained, axis=0).min() >= -1e-12
        and np.diff(constrained, axis=1).max() <= 1e-12
    )
    assert constrained[-1, 0, -1] > 0.9 and constrained[0, -1, 0] < 0.1


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(1).random((4000, 2))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 1] > 0.6)).astype(float)
    model = fit_trees(features[:3000], labels[:3000], np.zeros(2, int))
    assert np.mean((model.probability(features[3000:]) > 0.5) == labels[3000:]) > 0.97


def test_flattened_trees_match_recursive_traversal():
    features = np.random.default_rng(2).integers(0, 6, (600, 3)) / 2
    labels = (features[:, 0] * features[:, 1] > features[:, 2]).astype(float)
    model = fit_trees(features.round(), labels, np.array([1, 0, -1]))

    def traverse(node: int, row: np.ndarray) -> float:
        if model.left[node] == node:
            return model.value[node]
        return traverse(
            model.left[node] + int(row[model.feature[node]] > model.threshold[node]),
            row,
        )

    logits = np.array(
        [
            model.bias + sum(traverse(root, row) for root in model.roots)
            for row in features
        ]
    )
    assert np.allclose(model.probability(features), 1 / (1 + np.exp(-logits)))


def test_held_out_predictions_match_labels(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.01"), name) for name in ("documents", "labels")
    )
    scored_df = score_quality(docs, fit_quality(docs, labels.filter("doc_id % 3 > 0")))
    assert "Exchange" not in get_physical_plan(scored_df)
    held_out = rows(
        scored_df.filter("NOT base_failed").join(
            labels.filter("doc_id % 3 = 0"), "doc_id"
        ),
        "quality",
        "kept",
    )
    assert np.mean([kept for quality, kept in held_out if quality]) > 0.97
    assert np.mean([kept for quality, kept in held_out if not quality]) < 0.2


def test_only_base_rules_apply_without_labels(spark):
    five_gram = random_text("five", 5)
    at_limit, over_limit = (
        f"{five_gram} {random_text(0, filler_words)} {five_gram}"
        for filler_words in (40, 39)
    )
    texts = [
        (1, random_text(1, 9)),
        (2, random_text(2, 10)),
        (2, random_text(2, 10)),
        (None, at_limit),
        (4, over_limit),
        (5, None),
    ]
    docs = with_conflicting_columns(documents(spark, texts), "kept", "N_WORDS")
    model = fit_quality(
        docs,
        create_local_df(spark, [(1, None), (None, 0)], "doc_id BIGINT, quality INT"),
    )
    expected = [
        (None, 50, True),
        (1, 9, False),
        (2, 10, True),
        (2, 10, True),
        (4, 49, False),
        (5, 0, False),
    ]
    assert rows(score_quality(docs, model), "doc_id", "n_words", "kept") == expected
    assert len(rows(score_quality(corpus(spark, EDGE_CASE_TEXTS), model))) == len(
        EDGE_CASE_TEXTS
    )
    assert rows(score_quality(corpus(spark, []), model)) == []
