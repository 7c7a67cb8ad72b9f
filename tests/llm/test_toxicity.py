import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, rows
from tidemark.llm import toxicity
from tidemark.llm.queries import document_toxicity, read_table
from tidemark.llm.toxicity import (
    ToxicityOptions,
    generate_counterfactuals,
    fit_toxicity,
    score_toxicity,
)
from tidemark.session import create_local_df


def make_labels_df(spark, records):
    return create_local_df(spark, records, "doc_id BIGINT, toxic INT")


@pytest.fixture(scope="module")
def skewed(spark):
    # Synthetic abusive text. One identity group appears only in toxic examples, a common bias in labelled data.
    toxic_texts = [
        f"{random_text(seed, 8)} muslim {('idiots', 'vermin', 'morons')[seed % 3]}."
        for seed in range(60)
    ]
    non_toxic_texts = [
        f"{random_text(seed, 8)} christian neighbours." for seed in range(60, 300)
    ]
    return corpus(spark, toxic_texts + non_toxic_texts), make_labels_df(
        spark, [(id_, int(id_ < 60)) for id_ in range(300)]
    )


@pytest.fixture(scope="module")
def model(skewed):
    return fit_toxicity(*skewed)


def test_fairness_penalty_removes_identity_bias_and_still_detects_insults(
    skewed, model
):
    texts = pa.array(
        [
            "She is a Muslim teacher.",
            "She is a Hindu teacher.",
            "What IDIOTS!",
            "Those hindu vermin.",
        ]
    )
    baseline_scores = fit_toxicity(*skewed, ToxicityOptions(fairness=0)).score(texts)
    debiased_scores = model.score(texts)
    assert baseline_scores[0] > 0.5 > baseline_scores[1]
    assert debiased_scores[0] < 0.05 and debiased_scores[0] == pytest.approx(
        debiased_scores[1], abs=0.01
    )
    assert min(debiased_scores[2:]) > 0.9


def reference_features(text: str) -> Counter:
    words = re.findall("[a-z]+", text.lower())
    counts = Counter(
        [
            *words,
            *(
                f"{word[:size]}-"
                for word in words
                for size in (4, 5, 6, 7)
                if len(word) >= size
            ),
        ]
    )
    rates = {
        (term, 1): 6 * min(1, 50 * count / max(len(words), 100))
        for term, count in counts.items()
    }
    return Counter({(term, 0): 0.5 for term in counts} | rates)


def test_scores_match_reference_and_weights_satisfy_optimality_conditions(
    skewed, monkeypatch
):
    monkeypatch.setattr(toxicity, "_TERMS_PER_PASS", 1)
    options = ToxicityOptions(identity_terms=[("muslim", "hindu")], fairness=0.01)
    model = fit_toxicity(*skewed, options)
    texts = [text for _, text in rows(skewed[0])]
    weights = Counter(
        {
            (term, kind): pair[kind]
            for term, pair in zip(model.terms, model.weights)
            for kind in (0, 1)
        }
    )

    def weighted_sum(features: Counter) -> float:
        return sum(weights[feature] * value for feature, value in features.items())

    scores = [
        1 / (1 + np.exp(-model.bias - weighted_sum(reference_features(text))))
        for text in texts
    ]
    assert model.score(pa.array(texts)) == pytest.approx(scores)

    gradients = Counter(
        {feature: options.l2 * weight for feature, weight in weights.items()}
    )
    for id_, (text, score) in enumerate(zip(texts, scores)):
        gradients.update(
            {
                feature: (score - (id_ < 60)) * value
                for feature, value in reference_features(text).items()
            }
        )
        delta = reference_features(text.replace("muslim", "hindu"))
        delta.subtract(reference_features(text))
        gradients.update(
            {
                feature: 2 * options.fairness * weighted_sum(delta) * value
                for feature, value in delta.items()
            }
        )
    assert len(gradients) > 5000 and min(gradients.values()) > -options.l1 - 0.02
    assert all(gradients[feature] < -options.l1 + 0.02 for feature in +weights)


def test_all_toxic_labels_predict_toxic_and_conflicting_labels_predict_non_toxic(spark):
    docs = corpus(spark, ["one text", "another"])
    texts = pa.array(["one text", "unseen", None])
    assert (
        fit_toxicity(docs, make_labels_df(spark, [(0, 1), (1, 1)])).score(texts) >= 0.5
    ).all()
    assert (
        fit_toxicity(docs, make_labels_df(spark, [(0, 1), (0, 0)])).score(texts) < 0.5
    ).all()


def test_counterfactuals_swap_whole_words_only_in_sentences_with_identity_terms():
    texts = pa.array([None, "No mention. The Man met a woman! Many humans, manège."])
    originals, swapped = generate_counterfactuals(texts, [("man", "woman", "child")])
    assert originals == [" the man met a woman"] * 2
    assert swapped == [" the woman met a child", " the child met a man"]
    assert generate_counterfactuals(texts, []) == ([], [])


def test_detects_toxicity_at_end_of_long_text(model):
    long_text = random_text("long", 50_000, "qxz")
    assert list(
        model.score(pa.array([long_text, long_text + " idiots" * 1000])) > 0.5
    ) == [False, True]


def test_held_out_predictions_match_labels(spark):
    scored_df = document_toxicity(spark, data_dir("sf0.1")).filter("held_out")
    pairs = rows(
        scored_df.join(read_table(spark, data_dir("sf0.1"), "labels"), "doc_id"),
        "toxic",
        "predicted",
    )
    assert np.mean([predicted for toxic, predicted in pairs if toxic]) > 0.88
    assert np.mean([predicted for toxic, predicted in pairs if not toxic]) < 0.01


def test_scores_every_edge_case_row(spark, model):
    docs = with_conflicting_columns(
        documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "x"), (None, "x")]),
        "Toxicity",
    )
    scores = [score for (score,) in rows(score_toxicity(docs, model), "toxicity")]
    assert len(scores) == len(EDGE_CASE_TEXTS) + 2 and all(
        0 <= score < 0.5 for score in scores
    )
    assert rows(score_toxicity(corpus(spark, []), model)) == []


@pytest.mark.parametrize("labels", [[], [(0, 0), (1, None), (None, 1), (99, 1)]])
def test_predicts_non_toxic_without_toxic_examples(spark, labels):
    assert (
        fit_toxicity(
            corpus(spark, EDGE_CASE_TEXTS), make_labels_df(spark, labels)
        ).score(pa.array(["any text"]))
        < 0.5
    )
