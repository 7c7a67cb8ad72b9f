"""Language identification using a linear softmax classifier over averaged hashed subword embeddings.

Subwords are character n-grams of length 1 to 4, including word boundary markers. The model is trained
by stochastic gradient descent on a bounded sample. Part of the sample is held out to calibrate the
scores, which are scaled down for short texts, and to select the rejection threshold.
See Joulin et al., "Bag of Tricks for Efficient Text Classification", EACL 2017.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tidemark.llm.arrays import (
    GOLDEN_RATIO_64,
    to_list_array,
    remaining_item_counts,
    list_offsets,
    ranges,
)
from tidemark.llm.corpus import labelled_sample, batched_text_column, with_struct_fields
from tidemark.llm.words import find_letter_words, to_utf8_buffers, text_blocks

UNDETERMINED = "und"

_MAX_SUBWORD_LENGTH = 4
_NO_SUBWORD = 0
_SMALL_BLOCK_BYTES = 1 << 16

# Every fifth example per language is held out for calibration, both in full and subsampled to these subword counts.
_CALIBRATE_EVERY = 5
_SUBSAMPLE_SIZES = (4, 16, 64)
_SHARPNESS_GRID = 2.0 ** np.arange(-3, 3.5, 0.5)
_HALF_SIZE_GRID = 2.0 ** np.arange(0, 10)


@dataclass(frozen=True)
class LanguageOptions:
    """Training options. `max_rows` caps the sample size; `precision` is the target on accepted calibration texts."""

    max_rows: int = 3_000
    bucket_bits: int = 17
    dimensions: int = 16
    min_steps: int = 12_000
    epochs: int = 5
    learning_rate: float = 0.5
    precision: float = 0.99
    seed: int = 0


class _Example(NamedTuple):
    buckets: np.ndarray
    counts: np.ndarray
    language: int


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier. Logits are scaled by `sharpness`, and halved for a text of `half_size` subwords."""

    languages: tuple[str, ...]
    embeddings: np.ndarray
    output: np.ndarray
    sharpness: float = 1.0
    half_size: float = 32.0
    min_score: float = 0.5

    def embed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's mean subword embedding and subword count. Each distinct word is embedded only once."""
        words = find_letter_words(texts)
        vocabulary, codes = words.vocabulary()
        word_sums = np.empty((len(vocabulary), self.embeddings.shape[1]), np.float32)
        word_sizes = np.empty(len(vocabulary))
        for block in text_blocks(vocabulary, _SMALL_BLOCK_BYTES):
            buckets, offsets = _hash_subwords(vocabulary[block], len(self.embeddings))
            word_sums[block] = np.add.reduceat(
                sum(self.embeddings.take(row, axis=0) for row in buckets), offsets[:-1]
            )
            word_sizes[block] = np.add.reduceat(
                (buckets != _NO_SUBWORD).sum(axis=0), offsets[:-1]
            )
        sizes, *sums = (
            np.bincount(words.rows, values[codes], len(texts))
            for values in (word_sizes, *word_sums.T)
        )
        return np.column_stack(sums) / np.maximum(sizes, 1)[:, None], sizes

    def probabilities(
        self, mean_embeddings: np.ndarray, sizes: np.ndarray
    ) -> np.ndarray:
        return _softmax(
            mean_embeddings
            @ self.output
            * (self.sharpness * sizes / (sizes + self.half_size))[:, None]
        )


def fit_languages(
    docs: DataFrame, options: LanguageOptions = LanguageOptions()
) -> LanguageModel:
    """Train a classifier for the `lang` column of `docs` on a bounded, roughly class-balanced sample.

    Rows with a null id, a null `lang` or no letters are ignored. If none remain, the model always predicts 'und'.
    """
    num_buckets = 1 << options.bucket_bits
    sample = labelled_sample(docs, docs, "lang", options.max_rows, balanced=True)
    features = batched_text_column(
        lambda texts: _build_subword_bags(texts, num_buckets),
        "buckets ARRAY<INT>, counts ARRAY<FLOAT>",
        _SMALL_BLOCK_BYTES,
    )
    table = with_struct_fields(sample, features).drop("text").toArrow()
    ids = table["doc_id"].to_pylist()
    labels = table["label"].to_pylist()
    valid_rows = sorted(
        np.flatnonzero(pc.list_value_length(table["buckets"]).to_numpy()),
        key=ids.__getitem__,
    )
    languages = tuple(sorted({labels[row] for row in valid_rows})) or (UNDETERMINED,)

    training = []
    calibration = []
    class_counts = [0] * len(languages)
    for row in valid_rows:
        language = languages.index(labels[row])
        class_counts[language] += 1
        example = _Example(
            table["buckets"][row].values.to_numpy(),
            table["counts"][row].values.to_numpy(),
            language,
        )
        (training if class_counts[language] % _CALIBRATE_EVERY else calibration).append(
            example
        )
    model = _train_sgd(training, languages, options)
    return _calibrate(model, calibration, options) if calibration else model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add the predicted language `lang_pred`, its calibrated `lang_score`, and a `lang_rejected` flag for low scores.

    Does not shuffle. Ties go to the language that sorts first. A text that is null or has no letters is
    labelled 'und' with score 0 and rejected.
    """
    labels = np.array([*model.languages, UNDETERMINED], object)

    def predict(texts: pa.Array) -> pa.Array:
        probs = model.probabilities(*model.embed(texts))
        has_letter = (
            pc.match_substring_regex(texts, r"\p{L}")
            .fill_null(False)
            .to_numpy(zero_copy_only=False)
        )
        predicted = labels[np.where(has_letter, probs.argmax(axis=1), -1)]
        score = np.where(predicted != UNDETERMINED, probs.max(axis=1), 0.0)
        columns = [pa.array(predicted, pa.string()), score, score < model.min_score]
        return pa.StructArray.from_arrays(
            columns, ["lang_pred", "lang_score", "lang_rejected"]
        )

    return with_struct_fields(
        docs,
        batched_text_column(
            predict, "lang_pred STRING, lang_score DOUBLE, lang_rejected BOOLEAN"
        ),
    )


def _hash_subwords(words: pa.Array, num_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return hash buckets by subword length (rows) and start position (columns), and each word's column offset."""
    padded_words = pc.binary_join_element_wise("<", words, ">", "")
    lengths = pc.utf8_length(padded_words).to_numpy()
    joined = (
        to_utf8_buffers(padded_words)[0].tobytes().decode() + " " * _MAX_SUBWORD_LENGTH
    )
    code_points = np.frombuffer(joined.encode("utf-32-le"), "<u4")
    remaining = remaining_item_counts(lengths)
    hashes = np.zeros(len(remaining), np.uint64)
    buckets = np.empty((_MAX_SUBWORD_LENGTH, len(remaining)), np.int64)
    for i in range(_MAX_SUBWORD_LENGTH):
        hashes = (
            (hashes ^ hashes >> 32) + code_points[i : i + len(remaining)]
        ) * GOLDEN_RATIO_64
        buckets[i] = np.where(
            remaining > i, ((hashes >> 32) * (num_buckets - 1) >> 32) + 1, _NO_SUBWORD
        )
    offsets = list_offsets(lengths)
    buckets[0, offsets[:-1]] = buckets[0, offsets[1:] - 1] = _NO_SUBWORD
    return buckets, offsets


def _build_subword_bags(texts: pa.Array, num_buckets: int) -> pa.Array:
    """Return the distinct hash buckets of each text and their counts."""
    words = find_letter_words(texts)
    vocabulary, codes = words.vocabulary()
    buckets, offsets = _hash_subwords(vocabulary, num_buckets)
    lengths = np.diff(offsets)[codes]
    token_buckets = buckets[:, ranges(offsets[codes], lengths)]
    flat_indices, counts = np.unique(
        (np.repeat(words.rows, lengths) * num_buckets + token_buckets)[
            token_buckets != _NO_SUBWORD
        ],
        return_counts=True,
    )
    sizes = np.bincount(flat_indices // num_buckets, minlength=len(texts))
    columns = [
        to_list_array((flat_indices % num_buckets).astype(np.int32), sizes),
        to_list_array(counts.astype(np.float32), sizes),
    ]
    return pa.StructArray.from_arrays(columns, ["buckets", "counts"])


def _train_sgd(
    examples: Sequence[_Example], languages: tuple[str, ...], options: LanguageOptions
) -> LanguageModel:
    """Train on one example per step, with a learning rate that decays linearly to zero.

    Embeddings are zero-initialised, so unseen subwords do not favour any language.
    """
    rng = np.random.default_rng(options.seed)
    embeddings = np.zeros((1 << options.bucket_bits, options.dimensions), np.float32)
    output = (
        rng.standard_normal((options.dimensions, len(languages)), np.float32)
        / options.dimensions**0.5
    )
    steps = max(options.min_steps, options.epochs * len(examples)) if examples else 0
    for step in range(steps):
        buckets, counts, language = examples[rng.integers(len(examples))]
        weights = counts / counts.sum()
        vectors = embeddings.take(buckets, axis=0)
        mean_embedding = weights @ vectors
        error = _softmax(mean_embedding @ output)
        error[language] -= 1
        error *= options.learning_rate * (1 - step / steps)
        # Normalise each update by the squared norm of its input, so that long and short texts contribute equally.
        embeddings[buckets] = vectors - np.outer(
            weights / (weights @ weights), output @ error
        )
        output -= np.outer(
            mean_embedding / (1 + mean_embedding @ mean_embedding), error
        )
    return LanguageModel(languages, embeddings, output)


def _calibrate(
    model: LanguageModel, examples: Sequence[_Example], options: LanguageOptions
) -> LanguageModel:
    """Grid-search the logit scaling by likelihood, then pick the lowest threshold >= 0.5 meeting the target precision."""
    rng = np.random.default_rng(options.seed)
    samples = []
    for buckets, counts, language in examples:
        weights = counts / counts.sum(dtype=np.float64)
        for sample_counts in (
            counts,
            *(rng.multinomial(size, weights) for size in _SUBSAMPLE_SIZES),
        ):
            samples.append(
                (
                    sample_counts @ model.embeddings[buckets] / sample_counts.sum(),
                    sample_counts.sum(),
                    language,
                )
            )
    mean_embeddings, sizes, labels = map(np.array, zip(*samples))

    def log_likelihood(candidate: LanguageModel) -> float:
        return np.log(
            candidate.probabilities(mean_embeddings, sizes)[
                np.arange(len(labels)), labels
            ]
            + 1e-12
        ).sum()

    grid = product(_SHARPNESS_GRID, _HALF_SIZE_GRID)
    model = max(
        (
            replace(model, sharpness=sharpness, half_size=half_size)
            for sharpness, half_size in grid
        ),
        key=log_likelihood,
    )
    probs = model.probabilities(mean_embeddings, sizes)
    order = np.argsort(-probs.max(axis=1))
    precision = np.cumsum((probs.argmax(axis=1) == labels)[order]) / np.arange(
        1, len(order) + 1
    )
    threshold = probs.max(axis=1)[order][precision >= options.precision].min(
        initial=1.0
    )
    return replace(model, min_score=max(0.5, float(threshold)))


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
