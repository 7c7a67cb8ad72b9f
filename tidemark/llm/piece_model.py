"""Parses the vocabulary and settings from a SentencePiece model file (protobuf format)."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Protobuf field numbers, enum values and wire types used by the model format.
_PIECE, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX = 3, 24
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_UNIGRAM, _BPE = 1, 2
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_VARINT, _FIXED_WIDTHS = 0, {1: 8, 5: 4}

_UNKNOWN_SURFACE = " ⁇ "


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary with the whitespace marker replaced by a plain space.

    `ids` maps the pieces that can match text to their ids, and `surfaces` holds the bytes that each id decodes to.
    `byte_ids` is empty if byte fallback is disabled. `normalizer` holds the serialized model if it requires text
    normalization, and is None otherwise.
    """

    ids: dict[str, int]
    scores: list[float]
    surfaces: list[bytes]
    unknown_id: int
    byte_ids: dict[int, int]
    is_bpe: bool
    dummy_prefix: bool
    normalizer: bytes | None


def load_piece_model(path: str | Path) -> PieceModel:
    return parse_piece_model(Path(path).read_bytes())


def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a unigram or BPE model. User-defined pieces and pieces that cross word boundaries are not supported."""
    pieces = []
    specs = {_TRAINER: {}, _NORMALIZER: {}}
    for field_number, value in _fields(content):
        if field_number == _PIECE:
            pieces.append(dict(_fields(value)))
        elif field_number in specs:
            specs[field_number].update(_fields(value))
    trainer_spec = specs[_TRAINER]
    normalizer_spec = specs[_NORMALIZER]
    texts = [piece[_TEXT].decode().replace(SPACE_MARK, " ") for piece in pieces]
    kinds = [piece.get(_KIND, _NORMAL) for piece in pieces]
    model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
    if model_type not in (_UNIGRAM, _BPE) or not set(kinds) <= {
        _NORMAL,
        _UNKNOWN,
        _CONTROL,
        _BYTE,
    }:
        raise ValueError(
            "Only unigram and BPE models without user-defined or unused pieces are supported."
        )
    if trainer_spec.get(_SPACE_AS_SUFFIX) or any(
        " " in text.lstrip(" ") for text in texts
    ):
        raise ValueError("The model has pieces that reach over the end of a word.")

    surfaces = [_surface_bytes(text, kind) for text, kind in zip(texts, kinds)]
    needs_normalization = normalizer_spec.get(_CHARACTER_MAP) or normalizer_spec.get(
        _SQUEEZE_SPACES, True
    )
    return PieceModel(
        ids={text: id_ for id_, text in enumerate(texts) if kinds[id_] == _NORMAL},
        scores=[
            struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0] for piece in pieces
        ],
        surfaces=surfaces,
        unknown_id=kinds.index(_UNKNOWN),
        byte_ids={
            surfaces[id_][0]: id_ for id_, kind in enumerate(kinds) if kind == _BYTE
        },
        is_bpe=model_type == _BPE,
        dummy_prefix=bool(normalizer_spec.get(_DUMMY_PREFIX, True)),
        normalizer=content if needs_normalization else None,
    )


def _surface_bytes(text: str, kind: int) -> bytes:
    if kind == _BYTE:
        return bytes([int(text.strip("<>"), 16)])
    return {_NORMAL: text, _UNKNOWN: _UNKNOWN_SURFACE, _CONTROL: ""}[kind].encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == _VARINT:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                (_FIXED_WIDTHS[tag & 7], offset)
                if tag & 7 in _FIXED_WIDTHS
                else _read_varint(message, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
