"""Encode texts to SentencePiece ids and decode them back, without a shuffle.

Each task splits a block of texts into space-prefixed words, segments the distinct words that are not in its
cache, and concatenates the ids for each text. Words are also split at any boundary that no piece can span,
such as before a newline or most punctuation, which greatly reduces the number of distinct words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array, blocks
from tidemark.llm.corpus import batched_text_column, with_struct_fields
from tidemark.llm.piece_model import SPACE_MARK, PieceModel
from tidemark.llm.viterbi import Segmenter
from tidemark.llm.words import from_utf8_buffers, to_utf8_buffers, text_blocks
from tidemark.session import limit_arrow_batches

# Larger batches share more prefixes, but the working arrays take about 20x the batch size in memory.
_ENCODE_BATCH_BYTES = 2 << 20
_WORD_CACHE_BYTES = 3 << 20
_DECODE_BATCH_IDS = 1 << 18


class SentencePieceCodec:
    """Encodes and decodes Arrow columns within a task. Lookup tables are built lazily on first use.

    An LRU cache holds the token ids for up to `cache_bytes` of word text.
    `words_segmented` counts the cache misses.
    """

    def __init__(self, model: PieceModel, cache_bytes: int = _WORD_CACHE_BYTES) -> None:
        self._model = model
        self._remembered_bytes = cache_bytes
        self._recent_words = pa.array([], pa.large_string())
        self._recent_ids = pa.array([], pa.list_(pa.int32()))
        self.words_segmented = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = to_utf8_buffers(
            self._marked(texts.cast(pa.string()).fill_null(""))
        )
        is_word_start = np.zeros(len(data) + 1, bool)
        is_word_start[1:-1] = self._is_border[data[:-1], data[1:]]
        is_word_start[offsets] = True
        boundaries = np.flatnonzero(is_word_start)
        words = from_utf8_buffers(data, boundaries).dictionary_encode()

        ids_by_word = self._ids_of(words.dictionary).take(words.indices)
        text_starts = ids_by_word.offsets.take(np.searchsorted(boundaries, offsets))
        return pa.ListArray.from_arrays(
            text_starts, ids_by_word.values, mask=texts.is_null()
        )

    def decode(self, token_ids: pa.Array) -> pa.Array:
        token_counts = pc.list_value_length(token_ids).fill_null(0).to_numpy()
        prefix = " " if self._model.dummy_prefix else ""
        texts = []
        for block in blocks(token_counts, _DECODE_BATCH_IDS):
            ids = token_ids[block].flatten().fill_null(-1).to_numpy()
            ids = np.where(
                (ids >= 0) & (ids < len(self._surfaces)), ids, self._model.unknown_id
            )
            joined = pc.binary_join(
                to_list_array(self._surfaces.take(ids), token_counts[block]), b""
            )
            texts += [
                raw.decode(errors="replace").removeprefix(prefix)
                for raw in joined.to_pylist()
            ]
        return pa.array(
            texts, pa.string(), mask=token_ids.is_null().to_numpy(zero_copy_only=False)
        )

    def _ids_of(self, words: pa.Array) -> pa.ListArray:
        """Return the token ids of the distinct `words` and mark those words as most recently used."""
        word_indices = pc.index_in(self._recent_words, words).fill_null(-1).to_numpy()
        cache_hits = np.flatnonzero(word_indices >= 0)
        unused_entries = np.flatnonzero(word_indices < 0)
        cache_misses = np.delete(np.arange(len(words)), word_indices[cache_hits])
        cache_misses = cache_misses[
            pc.sort_indices(words.take(cache_misses)).to_numpy()
        ]
        ids, counts = self._segmenter.segment(
            words.take(cache_misses).to_numpy(zero_copy_only=False)
        )
        self.words_segmented += len(cache_misses)

        id_chunks = [
            self._recent_ids.take(cache_hits),
            to_list_array(pa.array(ids, pa.int32()), np.array(counts)),
        ]
        ids_by_word = pa.concat_arrays(id_chunks).take(
            np.argsort(np.append(word_indices[cache_hits], cache_misses))
        )
        words_by_recency = pa.concat_arrays(
            [words, self._recent_words.take(unused_entries)]
        )
        retained_slice = next(
            text_blocks(words_by_recency, self._remembered_bytes), slice(0)
        )
        self._recent_words = words_by_recency[retained_slice]
        self._recent_ids = pa.concat_arrays(
            [ids_by_word, self._recent_ids.take(unused_entries)]
        )[retained_slice]
        return ids_by_word

    def _marked(self, texts: pa.Array) -> pa.Array:
        if self._model.normalizer:
            normalized = pa.array(
                [self._normalizer.normalize(text) for text in texts.to_pylist()],
                pa.string(),
            )
            return pc.replace_substring(normalized, SPACE_MARK, " ")
        if self._model.dummy_prefix:
            return pc.if_else(
                pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
            )
        return texts

    @cached_property
    def _is_border(self) -> np.ndarray:
        """Lookup table of whether a word boundary falls between two adjacent bytes, indexed by [first, second]."""
        pieces = [piece.encode() for piece in self._model.ids]
        byte_values = np.arange(256)
        # Without byte fallback, adjacent unknown characters collapse into one id and must not be split.
        is_encodable = np.isin(
            byte_values, [piece[0] for piece in pieces if len(piece) == 1]
        ) | bool(self._model.byte_ids)
        is_char_start = byte_values & 0xC0 != 0x80
        is_boundary = (is_encodable[:, None] | is_encodable) & is_char_start
        for pair in {pair for piece in pieces for pair in pairwise(piece)}:
            is_boundary[pair] = False
        is_boundary[byte_values != ord(" "), ord(" ")] = True
        return is_boundary

    @cached_property
    def _segmenter(self) -> Segmenter:
        return Segmenter(self._model)

    @cached_property
    def _surfaces(self) -> pa.Array:
        return pa.array(self._model.surfaces, pa.binary())

    @cached_property
    def _normalizer(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self._model.normalizer)


def encode_texts(docs: DataFrame, model: PieceModel, verify: bool = False) -> DataFrame:
    """Add `token_ids` and `n_tokens`. With `verify`, also add `round_trip`: whether the ids decode to the text.

    A null text gets null ids and an empty text an empty array; both count as 0 tokens. The ids match
    SentencePiece's unless the text contains U+2581. SentencePiece treats that as a space, whereas here a
    non-normalizing model encodes it as bytes so that it round-trips. Ties between unigram paths are broken
    in favour of the longest final piece.
    """
    limit_arrow_batches(docs.sparkSession)
    codec = SentencePieceCodec(model)

    def encode(texts: pa.Array) -> pa.Array:
        ids = codec.encode(texts)
        columns = {
            "token_ids": ids,
            "n_tokens": pc.list_value_length(ids).fill_null(0).cast(pa.int64()),
        }
        if verify:
            columns["round_trip"] = pc.equal(
                codec.decode(ids), texts.cast(pa.string())
            ).fill_null(True)
        return pa.record_batch(columns).to_struct_array()

    schema = "token_ids ARRAY<INT>, n_tokens BIGINT" + (
        ", round_trip BOOLEAN" if verify else ""
    )
    return with_struct_fields(
        docs, batched_text_column(encode, schema, _ENCODE_BATCH_BYTES)
    )


def decode_tokens(df: DataFrame, model: PieceModel) -> DataFrame:
    """Add a `text` column decoded from `token_ids`. A null array gives a null text.

    Control ids are dropped. Null or out-of-vocabulary ids decode to the unknown piece, and invalid UTF-8 to U+FFFD.
    """
    limit_arrow_batches(df.sparkSession)
    codec = SentencePieceCodec(model)

    @F.arrow_udf("string")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return map(codec.decode, batches)

    return df.withColumn("text", decode("token_ids"))
