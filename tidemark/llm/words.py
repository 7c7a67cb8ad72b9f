"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tidemark.llm.arrays import GOLDEN_RATIO_64, blocks, mix64, list_parent_indices

# Bytes of text that a task processes at a time. Intermediate arrays use about 30x as much memory.
BLOCK_BYTES = 1 << 20

_IS_NON_SPACE_BYTE = ~np.isin(np.arange(256), list(string.whitespace.encode()))
_IS_LETTER_BYTE = np.isin(np.arange(256), list(string.ascii_letters.encode())) | (
    np.arange(256) >= 128
)
_NON_ASCII_NON_LETTER_PATTERN = r"[^\x00-\x7F\p{L}\p{M}]+"

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


def text_blocks(texts: pa.Array, target_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    """Split a text column on row boundaries into slices of about `target_bytes` bytes."""
    return blocks(pc.binary_length(texts).fill_null(0).to_numpy(), target_bytes)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 data and offset buffers of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy string array from UTF-8 `data` and `offsets` buffers."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


class WordSpans:
    """Byte spans of the words in a block of texts.

    `data` holds the concatenated, newline-terminated texts and `offsets` holds their start positions. Word i
    is `data[starts[i]:ends[i]]` and belongs to text `rows[i]`. `counts` is the word count per text.
    """

    def __init__(
        self, texts: pa.Array, is_word_byte: np.ndarray = _IS_NON_SPACE_BYTE
    ) -> None:
        terminated_texts = pc.binary_join_element_wise(
            texts.cast(pa.string()).fill_null(""), "", "\n"
        )
        self.data, self.offsets = to_utf8_buffers(terminated_texts)
        self._edges = np.flatnonzero(
            np.diff(is_word_byte.take(self.data), prepend=False)
        )
        self.starts, self.ends = self._edges[::2], self._edges[1::2]
        self.counts = np.diff(np.searchsorted(self.starts, self.offsets))
        self.rows = list_parent_indices(self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word in 8-byte chunks, falling back to xxHash for long words."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        windows = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            (windows[self.starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
            + lengths.astype(np.uint64) * GOLDEN_RATIO_64
        )
        pending = np.flatnonzero(lengths > 8)
        for offset in range(8, _LONG_WORD_BYTES, 8):
            chunks = (
                windows[self.starts[pending] + offset]
                & _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ chunks)
            pending = pending[lengths[pending] > offset + 8]
        for word_index in pending:
            hashes[word_index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_index] : self.ends[word_index]]
            )
        return hashes

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct words and each word's index into them."""
        codes, unique_hashes = pd.factorize(self.hashes())
        representative_indices = np.empty(len(unique_hashes), np.int64)
        representative_indices[codes] = np.arange(len(codes))
        return self.strings(representative_indices), codes

    def strings(self, indices: np.ndarray | None = None) -> pa.Array:
        """Return the words at `indices`, or all words by default."""
        words_and_separators = from_utf8_buffers(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_separators.take(
            2 * (np.arange(len(self.rows)) if indices is None else indices)
        ).cast(pa.string())


def find_letter_words(texts: pa.Array) -> WordSpans:
    """Tokenize texts into lowercase runs of Unicode letters, treating digits and punctuation as separators."""
    return WordSpans(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _NON_ASCII_NON_LETTER_PATTERN, " ")
        ),
        _IS_LETTER_BYTE,
    )
