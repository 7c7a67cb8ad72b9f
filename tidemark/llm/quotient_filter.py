"""Counting quotient filters that store the full remainder, and a distributed merge for them.

An n-gram's word ids are packed into a key, which is hashed with an invertible function. The leading bits,
the quotient, are stored implicitly: one bit marks a quotient as occupied, and another marks the end of its
run of remainders. No bits are truncated, so counts are exact and every n-gram can be decoded. Filters keep
their keys sorted, so they merge like sorted runs, and the keys with a given prefix form a filter of their own.

See Pandey et al., "A General-Purpose Counting Filter: Making Every Bit Count", SIGMOD 2017.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tidemark.llm.arrays import GOLDEN_RATIO_64, to_list_array, mix64

_GOLDEN_RATIO_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))
_MIN_ID_BITS = 16


@dataclass(frozen=True)
class KeyCodec:
    """Converts between n-grams of `width` ids, each at most `largest_id`, and uniformly distributed keys.

    A key is a column of as many 64-bit limbs as the ids need. The first limb has `head_bits` bits, is mixed
    with a hash of the other limbs, and holds the quotient.
    """

    width: int
    largest_id: int

    @property
    def id_bits(self) -> int:
        return max(self.largest_id.bit_length(), _MIN_ID_BITS)

    @property
    def per_limb(self) -> int:
        return min(64 // self.id_bits, self.width)

    @property
    def head_bits(self) -> int:
        return self.per_limb * self.id_bits

    @property
    def limb_bits(self) -> list[int]:
        return [
            min(self.per_limb, self.width - start) * self.id_bits
            for start in range(0, self.width, self.per_limb)
        ]

    def encode(self, ids: Iterable[np.ndarray]) -> np.ndarray:
        """Encode n-grams, given as one id array per position, into keys."""
        ids = list(ids)
        keys = np.zeros((len(self.limb_bits), len(ids[0])), np.uint64)
        for position, column in enumerate(ids):
            limb, slot = divmod(position, self.per_limb)
            keys[limb] |= column.astype(np.uint64) << slot * self.id_bits
        keys[0] = self._scramble(keys[0] ^ self._tail_hash(keys), GOLDEN_RATIO_64)
        return keys

    def decode(self, keys: np.ndarray) -> np.ndarray:
        """Decode each key into a row of ids."""
        limbs = [
            self._scramble(keys[0], _GOLDEN_RATIO_INVERSE) ^ self._tail_hash(keys),
            *keys[1:],
        ]
        limb_slots = (divmod(position, self.per_limb) for position in range(self.width))
        ids = [
            limbs[limb] >> slot * self.id_bits & _low_bits_mask(self.id_bits)
            for limb, slot in limb_slots
        ]
        return np.column_stack(ids).astype(np.int64)

    def _scramble(self, head: np.ndarray, multiplier: np.uint64) -> np.ndarray:
        """Hash `head` with an odd multiplier. The xorshift is self-inverse, so the inverse multiplier inverts the hash."""
        head = head * multiplier & _low_bits_mask(self.head_bits)
        head ^= head >> (self.head_bits + 1) // 2
        return head * multiplier & _low_bits_mask(self.head_bits)

    def _tail_hash(self, keys: np.ndarray) -> np.ndarray | np.uint64:
        hashed = np.uint64(0)
        for limb in keys[1:]:
            hashed = mix64(hashed ^ limb)
        return hashed & _low_bits_mask(self.head_bits)


class KeyCounts(NamedTuple):
    """Distinct keys in ascending order, with their counts."""

    keys: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> KeyCounts:
        """Sort the keys and sum the counts of duplicates."""
        order = np.argsort(keys[0]) if len(keys) == 1 else np.lexsort(keys[::-1])
        keys = keys[:, order]
        group_starts = np.flatnonzero(
            np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[: len(order)]
        )
        return cls(keys[:, group_starts], np.add.reduceat(counts[order], group_starts))


class QuotientFilter(NamedTuple):
    """Counts of the keys whose leading `prefix_bits` bits equal `prefix`. Built in bulk, so it has no empty slots.

    `occupieds` has one bit per quotient. `run_ends` and `repeats` have one bit per slot, marking the last slot
    of each quotient's run and the slots with a count above one. Only the latter have an entry in `counters`.
    """

    prefix: int
    prefix_bits: int
    slots: int
    occupieds: bytes
    run_ends: bytes
    remainders: bytes
    repeats: bytes
    counters: bytes

    @classmethod
    def build(
        cls, key_counts: KeyCounts, codec: KeyCodec, prefix_bits: int
    ) -> QuotientFilter:
        """Build a filter from one or more keys that share a prefix."""
        (heads, *tails), counts = key_counts
        quotient_bits, remainder_bits = _quotient_remainder_bits(
            codec, prefix_bits, len(heads)
        )
        quotients = heads >> remainder_bits & _low_bits_mask(quotient_bits)
        occupied = np.zeros(1 << quotient_bits, bool)
        occupied[quotients] = True
        limbs = zip(
            [heads & _low_bits_mask(remainder_bits), *tails],
            [remainder_bits, *codec.limb_bits[1:]],
        )
        return cls(
            prefix=int(heads[0]) >> codec.head_bits - prefix_bits,
            prefix_bits=prefix_bits,
            slots=len(heads),
            occupieds=np.packbits(occupied).tobytes(),
            run_ends=np.packbits(
                np.append(quotients[1:] != quotients[:-1], True)
            ).tobytes(),
            remainders=b"".join(_pack_uints(values, bits) for values, bits in limbs),
            repeats=np.packbits(counts > 1).tobytes(),
            counters=_pack_uints(counts[counts > 1], int(counts.max()).bit_length()),
        )

    def tally(self, codec: KeyCodec) -> KeyCounts:
        """Return all keys and their counts. The k-th run belongs to the k-th occupied quotient."""
        _, remainder_bits = _quotient_remainder_bits(
            codec, self.prefix_bits, self.slots
        )
        quotients = np.repeat(
            _set_bit_positions(self.occupieds),
            np.diff(_set_bit_positions(self.run_ends), prepend=-1),
        )
        limbs, start = [], 0
        for bits in [remainder_bits, *codec.limb_bits[1:]]:
            stop = start + _bits_to_bytes(bits) * self.slots
            limbs.append(_unpack_uints(self.remainders[start:stop], self.slots))
            start = stop
        limbs[0] |= (
            quotients.astype(np.uint64) << remainder_bits
            | self.prefix << codec.head_bits - self.prefix_bits
        )
        counts = np.ones(self.slots, np.int64)
        repeated_slots = _set_bit_positions(self.repeats)
        counts[repeated_slots] = _unpack_uints(self.counters, len(repeated_slots))
        return KeyCounts(np.stack(limbs), counts)


_FILTER_ARROW_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("width", "lane", *QuotientFilter._fields[:3])]
    + [(name, pa.binary()) for name in QuotientFilter._fields[3:]]
)
FILTER_SCHEMA = from_arrow_schema(_FILTER_ARROW_SCHEMA)


@dataclass(frozen=True)
class FilterMerger:
    """Merges per-task filters into 2 ** `shard_bits` shards for each n-gram width.

    Each step splits a filter into at most 2 ** `step_bits` smaller ones, to limit per-filter overhead.
    Until prefixes reach `shard_bits` bits, they are salted with a `lane` so that every merge stays shard-sized.
    """

    largest_id: int
    shard_bits: int
    step_bits: int = 12

    def deal(
        self, key_counts: KeyCounts, width: int, source_id: int, known_bits: int = 0
    ) -> pa.RecordBatch:
        """Partition keys that share `known_bits` leading bits into `FILTER_SCHEMA` rows for the next step.

        `source_id` determines their lane.
        """
        codec = KeyCodec(width, self.largest_id)
        prefix_bits = min(known_bits + self.step_bits, self.shard_bits)
        prefixes = key_counts.keys[0] >> 1 >> codec.head_bits - prefix_bits - 1
        offsets = [*np.unique(prefixes, return_index=True)[1], len(prefixes)]
        parts = (
            KeyCounts(key_counts.keys[:, start:stop], key_counts.counts[start:stop])
            for start, stop in zip(offsets, offsets[1:])
        )
        group_key = {
            "width": width,
            "lane": source_id % (1 << self.shard_bits - prefix_bits),
        }
        rows = [
            group_key | QuotientFilter.build(part, codec, prefix_bits)._asdict()
            for part in parts
        ]
        return pa.RecordBatch.from_pylist(rows, _FILTER_ARROW_SCHEMA)

    def frequent(self, filters_df: DataFrame, min_count: int) -> DataFrame:
        """Merge filters from `deal` and return the `ids` and exact `count` of n-grams seen at least `min_count` times."""

        def merge_and_split(group: pa.Table) -> pa.Table:
            width, lane, prefix_bits = (
                group[name][0].as_py() for name in ("width", "lane", "prefix_bits")
            )
            return pa.table(self.deal(self._merged(group)[0], width, lane, prefix_bits))

        def decode_frequent_ngrams(group: pa.Table) -> pa.Table:
            (keys, counts), codec = self._merged(group)
            ids = codec.decode(keys[:, counts >= min_count])
            id_lists = to_list_array(ids.ravel(), np.full(len(ids), codec.width))
            return pa.table({"ids": id_lists, "count": counts[counts >= min_count]})

        for _ in range(self.step_bits, self.shard_bits, self.step_bits):
            filters_df = filters_df.groupBy("width", "prefix", "lane").applyInArrow(
                merge_and_split, FILTER_SCHEMA
            )
        return filters_df.groupBy("width", "prefix").applyInArrow(
            decode_frequent_ngrams, "ids ARRAY<BIGINT>, count BIGINT"
        )

    def _merged(self, group: pa.Table) -> tuple[KeyCounts, KeyCodec]:
        codec = KeyCodec(group["width"][0].as_py(), self.largest_id)
        rows = group.select(QuotientFilter._fields).to_pylist()
        keys, counts = zip(*(QuotientFilter(**row).tally(codec) for row in rows))
        return KeyCounts.of(np.concatenate(keys, axis=1), np.concatenate(counts)), codec


def _quotient_remainder_bits(
    codec: KeyCodec, prefix_bits: int, num_slots: int
) -> tuple[int, int]:
    """Return the quotient and remainder bit widths, chosen to give roughly one quotient per slot."""
    quotient_bits = min(num_slots.bit_length(), codec.head_bits - prefix_bits)
    return quotient_bits, codec.head_bits - prefix_bits - quotient_bits


def _low_bits_mask(bits: int) -> np.uint64:
    return np.uint64((1 << bits) - 1)


def _bits_to_bytes(bits: int) -> int:
    return (bits + 7) // 8


def _set_bit_positions(bitmap: bytes) -> np.ndarray:
    return np.flatnonzero(np.unpackbits(np.frombuffer(bitmap, np.uint8)))


def _pack_uints(values: np.ndarray, bits: int) -> bytes:
    return (
        values.astype("<u8")
        .view(np.uint8)
        .reshape(-1, 8)[:, : _bits_to_bytes(bits)]
        .tobytes()
    )


def _unpack_uints(data: bytes, count: int) -> np.ndarray:
    padded = np.zeros((count, 8), np.uint8)
    byte_width = len(data) // max(count, 1)
    padded[:, :byte_width] = np.frombuffer(data, np.uint8).reshape(count, byte_width)
    return padded.view("<u8").ravel()
