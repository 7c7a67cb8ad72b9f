"""Encode the same texts with a byte-level BPE tokenizer and a SentencePiece model.

In neither tokenizer can a token span a word and the space after it. Texts are therefore pre-tokenized into
space-prefixed words, and each distinct word is encoded once. This gives the same ids as encoding the whole
text, at a fraction of the cost.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tidemark.llm.arrays import to_list_array, list_offsets, list_parent_indices
from tidemark.llm.piece_model import parse_piece_model
from tidemark.llm.words import from_utf8_buffers, to_utf8_buffers

_WORD_CACHE_BYTES = 16 << 20

# Lookup table for the last UTF-8 byte of each Unicode whitespace character; U+3000 is the highest one.
_IS_WHITESPACE_LAST_BYTE = np.isin(
    np.arange(256),
    [char.encode()[-1] for char in map(chr, range(0x3001)) if char.isspace()],
)


@dataclass(frozen=True)
class TokenizerPair:
    """Serialized tokenizers A and B, and the surface bytes of each of their token ids."""

    byte_bpe: str
    piece_model: bytes
    surfaces: tuple[pa.Array, pa.Array]


def load_tokenizer_pair(
    byte_bpe_path: str | Path, piece_model_path: str | Path
) -> TokenizerPair:
    """Load and validate both tokenizers.

    A is a `tokenizers` file with the standard byte-level pre-tokenizer. B is a SentencePiece model that adds
    a dummy space prefix.
    """
    bpe_json = Path(byte_bpe_path).read_text(encoding="utf-8")
    model_proto = Path(piece_model_path).read_bytes()
    bpe_config = json.loads(bpe_json)
    piece_model = parse_piece_model(model_proto)
    pre_tokenizer = bpe_config.get("pre_tokenizer") or {}
    if (
        bpe_config.get("normalizer")
        or pre_tokenizer.get("type") != "ByteLevel"
        or not pre_tokenizer.get("use_regex", True)
    ):
        raise ValueError(
            "Tokenizer A must split its text at byte level and not normalize it."
        )
    if piece_model.normalizer or not piece_model.dummy_prefix:
        raise ValueError(
            "Tokenizer B must put a space before its text and not normalize it."
        )
    surfaces = pa.array(
        _vocabulary_to_bytes(bpe_config["model"]["vocab"]), pa.binary()
    ), pa.array(piece_model.surfaces, pa.binary())
    return TokenizerPair(bpe_json, model_proto, surfaces)


def _vocabulary_to_bytes(vocabulary: dict[str, int]) -> list[bytes]:
    """Return the raw bytes of each byte-level token, indexed by id.

    Printable Latin-1 characters map to their own byte. The rest of the alphabet maps to the remaining bytes in order.
    """
    alphabet = sorted(map(ord, ByteLevel.alphabet()))
    unprintable_bytes = sorted(set(range(256)).difference(alphabet))
    codepoint_to_byte = dict(
        zip(alphabet[-len(unprintable_bytes) :], unprintable_bytes)
    )
    token_bytes = [b""] * (max(vocabulary.values()) + 1)
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(codepoint_to_byte).encode(
            "latin-1", "replace"
        )
    return token_bytes


class TokenizedBatch(NamedTuple):
    """One tokenizer's output for a batch of texts, treated as one concatenated byte sequence.

    `ends` holds each token's end byte offset. `word_starts` and `text_starts` hold the index of the first
    token of each space-prefixed word and of each text, followed by the total token count.
    """

    ids: np.ndarray
    ends: np.ndarray
    word_starts: np.ndarray
    text_starts: np.ndarray


class PairEncoder:
    """Encodes each text, prefixed with a space, with both tokenizers. Create one per task; it has a bounded word cache."""

    def __init__(self, pair: TokenizerPair) -> None:
        self._surfaces = pair.surfaces
        self._byte_bpe = Tokenizer.from_str(pair.byte_bpe)
        self._byte_bpe.encode_special_tokens = True
        self._byte_bpe.no_truncation()
        self._byte_bpe.no_padding()
        self._pieces = SentencePieceProcessor(model_proto=pair.piece_model)
        self._known = self._encode_words(pa.array([], pa.string()))

    def encode(self, texts: pa.Array) -> tuple[TokenizedBatch, TokenizedBatch]:
        """Tokenize `texts`. A text gets no tokens if it is null, empty, or fails to round-trip in either tokenizer."""
        words, word_counts = _pretokenize(texts)
        dict_encoded = words.dictionary_encode()
        encodings, codes = (
            self._recall(dict_encoded.dictionary),
            dict_encoded.indices.to_numpy(),
        )
        text_indices = list_parent_indices(word_counts)
        is_exact = np.ones(len(texts), bool)
        is_exact[
            text_indices[~encodings["exact"].to_numpy(zero_copy_only=False)[codes]]
        ] = False
        codes, word_offsets = codes[is_exact[text_indices]], list_offsets(
            word_counts * is_exact
        )

        def build_batch(id_lists: pa.ListArray, surfaces: pa.Array) -> TokenizedBatch:
            ids_by_word = id_lists.take(codes)
            ids = ids_by_word.flatten().to_numpy()
            word_starts = ids_by_word.offsets.to_numpy()
            ends = np.cumsum(
                pc.binary_length(surfaces).to_numpy()[ids], dtype=np.uint32
            )
            return TokenizedBatch(ids, ends, word_starts, word_starts[word_offsets])

        return build_batch(encodings["a"], self._surfaces[0]), build_batch(
            encodings["b"], self._surfaces[1]
        )

    def _recall(self, words: pa.Array) -> pa.RecordBatch:
        if self._known.nbytes > _WORD_CACHE_BYTES:
            self._known = self._known.filter(pc.is_in(self._known["word"], words))
        uncached_words = words.filter(pc.invert(pc.is_in(words, self._known["word"])))
        self._known = pa.concat_batches(
            [self._known, self._encode_words(uncached_words)]
        )
        return self._known.take(pc.index_in(words, self._known["word"]))

    def _encode_words(self, words: pa.Array) -> pa.RecordBatch:
        word_list = words.to_pylist()
        encoding = self._byte_bpe.encode(
            word_list, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(word_list)
        )
        ids_a = to_list_array(np.array(encoding.ids, np.int32), token_counts)
        ids_b = pa.array(
            self._pieces.encode([word[1:] for word in word_list], num_threads=1),
            pa.list_(pa.int32()),
        )
        match_masks = (
            _tokens_match_words(ids, surfaces, words)
            for ids, surfaces in zip((ids_a, ids_b), self._surfaces)
        )
        return pa.record_batch(
            {"word": words, "a": ids_a, "b": ids_b, "exact": pc.and_(*match_masks)}
        )


def _tokens_match_words(
    ids: pa.ListArray, surfaces: pa.Array, words: pa.Array
) -> pa.Array:
    decoded = pc.binary_join(
        pa.ListArray.from_arrays(ids.offsets, surfaces.take(ids.flatten())), b""
    )
    return pc.equal(decoded, words.cast(pa.binary()))


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Prefix each text with a space and split it before every space that is certain to follow a word.

    Returns the words and the word count of each text. A trailing space stays attached to its word, because
    SentencePiece does not add a dummy prefix to an empty string.
    """
    texts = texts.cast(pa.string()).fill_null("")
    data, offsets = to_utf8_buffers(
        pc.if_else(pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " "))
    )
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[1:-1] = (data[1:] == ord(" ")) & ~_IS_WHITESPACE_LAST_BYTE.take(
        data[:-1]
    )
    is_word_start[offsets - 1] = False
    is_word_start[offsets] = True
    boundaries = np.flatnonzero(is_word_start)
    return from_utf8_buffers(data, boundaries).cast(pa.string()), np.diff(
        np.searchsorted(boundaries, offsets)
    )
