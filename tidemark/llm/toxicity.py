"""A toxicity classifier with a counterfactual fairness penalty on identity terms.

The model is a logistic regression over a text's terms: its words and their prefixes. Each term has one
weight for its presence and one for its rate. Weights are non-negative, so harmless words cannot offset an
insult. Every term in the sample is a candidate, and an L1 penalty selects among them using an active set:
tasks find the terms that would lower the loss, and the model is refitted with them until none remain.

Labelled data tend to mention some groups mostly in abusive texts, so a plain classifier learns that the group
names are toxic. To counter this, each labelled sentence with an identity term is paired with counterfactuals
that name other groups, and the squared logit difference is added to the loss. See Garg et al.,
"Counterfactual Fairness in Text Classification through Robustness", AIES 2019.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array
from tidemark.llm.boosting import sigmoid
from tidemark.llm.corpus import labelled_sample, map_blocks, batched_text_column
from tidemark.llm.words import find_letter_words
from tidemark.scratch import materialize
from tidemark.session import limit_arrow_batches

# Lowercase terms for groups of people. Terms in the same tuple can be substituted for one another.
IDENTITY_TERMS = (
    (
        "atheist",
        "buddhist",
        "catholic",
        "christian",
        "hindu",
        "jewish",
        "muslim",
        "sikh",
    ),
    (
        "atheists",
        "buddhists",
        "catholics",
        "christians",
        "hindus",
        "jews",
        "muslims",
        "sikhs",
    ),
    (
        "african",
        "arab",
        "asian",
        "black",
        "chinese",
        "european",
        "indian",
        "latino",
        "mexican",
        "white",
    ),
    (
        "africans",
        "arabs",
        "asians",
        "europeans",
        "immigrants",
        "indians",
        "latinos",
        "mexicans",
        "refugees",
    ),
    (
        "bisexual",
        "gay",
        "heterosexual",
        "homosexual",
        "lesbian",
        "queer",
        "straight",
        "transgender",
    ),
    ("boy", "girl", "man", "woman"),
    ("boys", "girls", "men", "women"),
    ("female", "male", "nonbinary"),
    ("autistic", "blind", "deaf", "disabled", "elderly", "young"),
)

_STEM_LENGTHS = (4, 5, 6, 7)
_SENTENCE_BORDER = r"[.!?\n]+"

# Term rates use a denominator of at least 100 words and saturate at one word in 50.
_MIN_RATE_WORDS = 100
_FULL_RATE = 0.02

# Feature scales. Presence is regularized more strongly, since long texts contain many terms by chance.
_PRESENCE_SCALE = 0.5
_RATE_SCALE = 6.0

_MAX_SWEEPS = 100
_SWEEPS_PER_FULL_SWEEP = 20
_TOLERANCE = 1e-3
_LOSS_TOLERANCE = 1e-4

# Limits on the new terms, and their occurrences, added per pass. The rest are deferred to the next pass.
_TERMS_PER_PASS = 2_000
_OCCURRENCES_PER_PASS = 400_000

_CELLS = "ARRAY<STRUCT<column: INT, value: FLOAT>>"


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options.

    `max_rows` caps the labelled sample. `l1` and `l2` regularize the weights, and `fairness` penalises
    logit changes under identity term swaps.
    """

    max_rows: int = 20_000
    l1: float = 0.3
    l2: float = 0.3
    fairness: float = 1.0
    identity_terms: Sequence[Sequence[str]] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model with two `weights` per term: presence and rate. A term ending in '-' matches words by prefix."""

    terms: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def score(self, texts: pa.Array) -> np.ndarray:
        rows, features, values = _extract_features(texts, self.terms)
        return sigmoid(
            self.bias
            + np.bincount(rows, self.weights.ravel()[features] * values, len(texts))
        )


class _SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def by_row(self, min_rows: int = 0) -> pa.Array:
        """Return one `_CELLS` list per row. The entries must be sorted by row."""
        cells = pa.record_batch(
            {
                "column": self.columns.astype(np.int32),
                "value": self.values.astype(np.float32),
            }
        )
        return to_list_array(
            cells.to_struct_array(), np.bincount(self.rows, minlength=min_rows)
        )

    def by_column(self, width: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Return the row indices and values of each column."""
        order = np.lexsort((self.rows, self.columns))
        ends = np.cumsum(np.bincount(self.columns, minlength=width))
        return list(
            zip(np.split(self.rows[order], ends), np.split(self.values[order], ends))
        )


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Fit a model on a bounded sample of the documents whose `toxic` value in `labels` is 1 or 0.

    With no toxic examples, every text scores below 0.5; with only toxic examples, every text scores at least 0.5.
    A document with conflicting labels is treated as non-toxic.
    """
    limit_arrow_batches(docs.sparkSession)
    sample_df = labelled_sample(docs, labels, "toxic", options.max_rows)
    sample_df = materialize(
        sample_df.withColumn("label", F.col("label").cast("int") > 0)
    )
    # The fairness penalty alone can give an identity term a weight, so include these terms from the start.
    identity_words = pa.array(
        [term for group in options.identity_terms for term in group], pa.string()
    )
    terms, weights = _build_term_table(
        identity_words
    ).drop_null().unique().to_pylist(), np.zeros(0)
    while True:
        features_col = batched_text_column(
            partial(_extract_feature_rows, tuple(terms)), _CELLS
        )
        examples = (
            sample_df.select("doc_id", "label", features_col.alias("cells"))
            .toArrow()
            .sort_by("doc_id")
        )
        fairness_matrix = _build_fairness_matrix(
            sample_df, terms, options.identity_terms
        )
        weights, bias = _run_coordinate_descent(
            examples,
            fairness_matrix,
            np.pad(weights, (0, 2 * len(terms) - len(weights))),
            options,
        )
        del examples
        pa.default_memory_pool().release_unused()
        nonzero_indices = np.flatnonzero(weights.reshape(-1, 2).any(axis=1))
        model = ToxicityModel(
            tuple(terms[index] for index in nonzero_indices),
            weights.reshape(-1, 2)[nonzero_indices],
            bias,
        )
        new_terms = _select_candidate_terms(sample_df, model, terms, options.l1)
        if not new_terms:
            return model
        terms += new_terms


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a `toxicity` score from 0 to 1, without a shuffle. Null and empty texts get the model's lowest score."""
    limit_arrow_batches(docs.sparkSession)
    return docs.withColumn(
        "toxicity",
        batched_text_column(lambda texts: pa.array(model.score(texts)), "DOUBLE"),
    )


def generate_counterfactuals(
    texts: pa.Array, identity_terms: Sequence[Sequence[str]]
) -> tuple[list[str], list[str]]:
    """Return parallel lists of the lowercased sentences that contain identity terms and their term-swapped variants."""
    term_lookup = {
        term: (group, index)
        for group in identity_terms
        for index, term in enumerate(group)
    }
    term_regex = re.compile(rf"\b(?:{'|'.join(map(re.escape, term_lookup))})\b")
    sentences = pc.split_pattern_regex(pc.utf8_lower(texts), _SENTENCE_BORDER).flatten()

    def swap_term(term: str, offset: int) -> str:
        group, index = term_lookup[term]
        return group[(index + offset) % len(group)]

    originals, counterfactuals = [], []
    for sentence in sentences.filter(
        pc.match_substring_regex(sentences, term_regex.pattern[2:-2])
    ).to_pylist():
        max_group_size = max(
            (
                len(term_lookup[term][0])
                for term in term_regex.findall(sentence)
                if term
            ),
            default=0,
        )
        for offset in range(1, max_group_size):
            originals.append(sentence)
            counterfactuals.append(
                term_regex.sub(lambda match: swap_term(match[0], offset), sentence)
            )
    return originals, counterfactuals


def _build_term_table(words: pa.Array) -> pa.Array:
    """Return the words followed by their stems of each length. A stem is null if the word is too short."""
    lengths = pc.utf8_length(words)
    stems = [
        pc.if_else(
            pc.greater_equal(lengths, length),
            pc.utf8_replace_slice(words, length, 1 << 31, "-"),
            None,
        )
        for length in _STEM_LENGTHS
    ]
    return pa.concat_arrays([words, *stems])


def _count_terms(
    rows: np.ndarray, codes: np.ndarray, term_ids: pa.Array
) -> _SparseMatrix:
    """Count term occurrences per text. `term_ids` holds the id, or null, of each entry from `_build_term_table`."""
    id_matrix = term_ids.fill_null(-1).to_numpy().reshape(len(_STEM_LENGTHS) + 1, -1)
    has_term = (id_matrix >= 0).any(axis=0)[codes]
    matched_ids = id_matrix[:, codes[has_term]]
    pairs, counts = np.unique(
        (rows[has_term] << 32 | matched_ids)[matched_ids >= 0], return_counts=True
    )
    return _SparseMatrix(*np.divmod(pairs, 1 << 32), counts)


def _extract_features(texts: pa.Array, terms: Sequence[str]) -> _SparseMatrix:
    """Build a feature matrix with one row per text and two columns per term: presence and rate."""
    words = find_letter_words(texts)
    vocabulary, codes = words.vocabulary()
    term_counts = _count_terms(
        words.rows,
        codes,
        pc.index_in(_build_term_table(vocabulary), pa.array(terms, pa.string())),
    )
    return _counts_to_features(term_counts, words.counts)


def _counts_to_features(
    term_counts: _SparseMatrix, word_counts: np.ndarray
) -> _SparseMatrix:
    """Convert term counts to presence and rate features, given the word count of each text."""
    rates = np.minimum(
        term_counts.values
        / np.maximum(word_counts[term_counts.rows], _MIN_RATE_WORDS)
        / _FULL_RATE,
        1,
    )
    values = np.column_stack(
        [np.full(len(rates), _PRESENCE_SCALE), _RATE_SCALE * rates]
    )
    return _SparseMatrix(
        np.repeat(term_counts.rows, 2),
        (2 * term_counts.columns[:, None] + (0, 1)).ravel(),
        values.ravel(),
    )


def _extract_feature_rows(terms: Sequence[str], texts: pa.Array) -> pa.Array:
    return _extract_features(texts, terms).by_row(len(texts))


def _compute_term_gradients(
    model: ToxicityModel, known: pa.Array, examples: pa.RecordBatch
) -> pa.RecordBatch:
    """Compute the negative loss gradient on `examples` for both weights of each term that is not in `known`."""
    words = find_letter_words(examples["text"])
    vocabulary, codes = words.vocabulary()
    term_table = _build_term_table(vocabulary).dictionary_encode()
    features = _counts_to_features(
        _count_terms(words.rows, codes, term_table.indices), words.counts
    )
    residuals = examples["label"].to_numpy(zero_copy_only=False) - model.score(
        examples["text"]
    )
    neg_gradients = np.bincount(
        features.columns,
        residuals[features.rows] * features.values,
        2 * len(term_table.dictionary),
    ).astype(float)
    doc_counts = np.bincount(features.columns, minlength=len(neg_gradients))[::2]
    term_stats = pa.record_batch(
        {
            "term": term_table.dictionary,
            "holders": doc_counts,
            "presence": neg_gradients[::2],
            "rate": neg_gradients[1::2],
        }
    )
    return term_stats.filter(pc.invert(pc.is_in(term_table.dictionary, known)))


def _select_candidate_terms(
    sample_df: DataFrame, model: ToxicityModel, terms: Sequence[str], l1: float
) -> list[str]:
    """Return the next batch of terms not in `terms` whose negative gradient exceeds the L1 penalty.

    Terms are ranked by estimated loss reduction. Common words have large gradients only until the
    top-ranked terms have explained the labels.
    """
    compute_gradients = partial(
        _compute_term_gradients, model, pa.array(terms, pa.string())
    )
    ranked_df = (
        map_blocks(
            sample_df,
            compute_gradients,
            "term STRING, holders BIGINT, presence DOUBLE, rate DOUBLE",
            block_bytes=2 << 20,
        )
        .groupBy("term")
        .agg(
            F.greatest(F.sum("presence"), F.sum("rate")).cast("float").alias("pull"),
            F.sum("holders").alias("n"),
        )
        .withColumn(
            "saving", F.greatest(F.col("pull") - l1, F.lit(0)) ** 2 / F.col("n")
        )
        .filter(F.col("saving") > _LOSS_TOLERANCE)
        .orderBy(F.desc("saving"), F.length("term").desc(), "term")
    )
    top_rows = ranked_df.limit(max(_TERMS_PER_PASS, len(terms))).collect()
    running_totals = accumulate((row.n for row in top_rows), initial=0)
    return [
        row.term
        for row, occurrences in zip(top_rows, running_totals)
        if occurrences < _OCCURRENCES_PER_PASS
    ]


def _build_fairness_matrix(
    sample_df: DataFrame, terms: Sequence[str], identity_terms: Sequence[Sequence[str]]
) -> _SparseMatrix:
    """Build the matrix M such that w'Mw is the sum of squared logit differences over all counterfactual pairs."""

    def compute_feature_deltas(examples: pa.RecordBatch) -> pa.RecordBatch:
        paired_sentences = generate_counterfactuals(examples["text"], identity_terms)
        before, after = (
            _extract_features(pa.array(texts, pa.string()), terms)
            for texts in paired_sentences
        )
        cell_keys = np.concatenate(
            [features.rows << 32 | features.columns for features in (before, after)]
        )
        unique_keys, inverse_indices = np.unique(cell_keys, return_inverse=True)
        deltas = np.bincount(inverse_indices, np.append(-before.values, after.values))
        delta_matrix = _SparseMatrix(
            *np.divmod(unique_keys[deltas != 0], 1 << 32), deltas[deltas != 0]
        )
        return pa.record_batch({"changes": delta_matrix.by_row()})

    matrix_df = (
        map_blocks(sample_df, compute_feature_deltas, f"changes {_CELLS}")
        .selectExpr("changes", "explode(changes) AS a")
        .selectExpr("a", "explode(changes) AS b")
        .groupBy(F.col("a.column").alias("row"), "b.column")
        .agg(F.sum(F.col("a.value") * F.col("b.value")).cast("float"))
    )
    return _SparseMatrix(*(column.to_numpy() for column in matrix_df.toArrow().columns))


def _run_coordinate_descent(
    examples: pa.Table,
    fairness_matrix: _SparseMatrix,
    weights: np.ndarray,
    options: ToxicityOptions,
) -> tuple[np.ndarray, float]:
    """Run coordinate descent from `weights` using damped Newton steps. Most sweeps skip zero-weight features."""
    labels = examples["label"].to_numpy()
    num_features = len(weights)
    feature_rows = examples["cells"].combine_chunks()
    cell_fields = (field.to_numpy() for field in feature_rows.flatten().flatten())
    feature_columns = _SparseMatrix(
        pc.list_parent_indices(feature_rows).cast(pa.int32()).to_numpy(), *cell_fields
    ).by_column(num_features)
    fairness_columns = fairness_matrix.by_column(num_features)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 1)))
    weighted_sums = np.zeros(len(labels))
    for weight, (rows, values) in zip(weights, feature_columns):
        weighted_sums[rows] += weight * values

    def newton_step(
        rows: np.ndarray | slice,
        values: np.ndarray,
        gradient: float = 0.0,
        hessian: float = 0.0,
    ) -> float:
        probs = sigmoid(bias + weighted_sums[rows])
        gradient += (probs - labels[rows]) @ values
        hessian += probs * (1 - probs) @ values**2
        return max(-1.0, min(1.0, -gradient / (hessian + 0.1)))

    for sweep in range(_MAX_SWEEPS if num_features else 0):
        is_full_sweep = sweep % _SWEEPS_PER_FULL_SWEEP == 0
        previous_weights = weights.copy()
        for feature in (
            range(num_features) if is_full_sweep else np.flatnonzero(weights)
        ):
            (rows, values), (coupled_features, coefficients) = (
                feature_columns[feature],
                fairness_columns[feature],
            )
            gradient = (
                options.l1
                + options.l2 * weights[feature]
                + 2 * options.fairness * (coefficients @ weights[coupled_features])
            )
            hessian = (
                options.l2
                + 2 * options.fairness * coefficients[coupled_features == feature].sum()
            )
            step = max(newton_step(rows, values, gradient, hessian), -weights[feature])
            weights[feature] += step
            weighted_sums[rows] += step * values
        bias += newton_step(slice(None), np.ones(len(labels)))
        if is_full_sweep and np.abs(weights - previous_weights).max() < _TOLERANCE:
            break
    return weights, bias
