"""Build word shingle sets from texts and count how many shingles of each set occur in other sets."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import (
    to_list_array,
    is_first_occurrence,
    is_duplicated,
    remaining_item_counts,
    mix64,
    list_parent_indices,
    set_digests,
    window_hashes,
)
from tidemark.llm.corpus import map_blocks, batched_text_column
from tidemark.llm.words import WordSpans
from tidemark.session import get_parallelism

_SHINGLES_PER_SHARD = 1_000_000
_PACKED_BLOCK_BYTES = 2 << 20

# Sentinels: the fingerprint for shingles already known to be shared, and the owner of their placeholder entry.
_KNOWN_SHARED = 0
_MANY_OWNERS = 0


class ShingleSets(NamedTuple):
    """The concatenated 64-bit shingle hashes of a batch of texts, and the size of each text's set."""

    values: np.ndarray
    sizes: np.ndarray


def shingle_sets(texts: pa.Array, width: int) -> ShingleSets:
    """Hash the distinct `width`-word shingles of each text after ASCII lowercasing.

    A text with fewer than `width` words yields one shingle, and an empty text yields none.
    """
    words = WordSpans(pc.ascii_lower(texts))
    remaining_words = remaining_item_counts(words.counts)
    is_full_window = remaining_words >= np.minimum(words.counts, width)[words.rows]
    hashes = window_hashes(words.hashes(), remaining_words, width)[is_full_window]
    rows = words.rows[is_full_window]
    is_first = is_first_occurrence(hashes + mix64(np.arange(len(texts)))[rows])
    return ShingleSets(
        hashes[is_first], np.bincount(rows[is_first], minlength=len(texts))
    )


def shingles(width: int) -> Column:
    """Return the shingle set of the `text` column as an array column."""

    def compute_shingles(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        return to_list_array(sets.values.view(np.int64), sets.sizes)

    return batched_text_column(compute_shingles, "ARRAY<BIGINT>")


def set_summary(width: int) -> Column:
    """Return the `size` and 128-bit `digest` of the `text` column's shingle set. Equal sets have equal digests."""

    def summarize(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, width)
        digests = pa.StructArray.from_arrays(
            list(set_digests(*sets).T), ["high", "low"]
        )
        return pa.StructArray.from_arrays([sets.sizes, digests], ["size", "digest"])

    return batched_text_column(
        summarize, "size BIGINT, digest STRUCT<high: BIGINT, low: BIGINT>"
    )


def count_shared_shingles(
    texts_df: DataFrame, width: int, total_shingles: int
) -> DataFrame:
    """Return an upper bound on the number of shingles `shared` with a different set, for each set that has any.

    A set is identified by `owner`, the high half of its digest. Shingles are shuffled as packed arrays of
    32-bit fingerprints across enough shards to bound the shard size. The partial counts are then packed and
    shuffled by owner. A shingle that is shared within its block is emitted only once, so common shingles
    cannot skew a shard. Hash collisions can only increase a count.
    """
    num_shards = max(
        get_parallelism(texts_df.sparkSession),
        total_shingles // _SHINGLES_PER_SHARD + 1,
    )
    schema = "shard BIGINT, prints ARRAY<INT>, owners ARRAY<BIGINT>"
    # An entry's shard depends on its block, so sort to make a retried task produce the same blocks.
    sorted_df = texts_df.select("text").sortWithinPartitions(F.xxhash64("text"))
    return (
        map_blocks(
            sorted_df,
            lambda batch: _pack_shingles_by_shard(batch["text"], width, num_shards),
            schema,
            _PACKED_BLOCK_BYTES,
        )
        .groupBy("shard")
        .applyInArrow(
            lambda group: _count_shared_shingles(group, num_shards),
            "shard BIGINT, owners ARRAY<BIGINT>, counts ARRAY<INT>",
        )
        .groupBy("shard")
        .applyInArrow(_sum_shared_counts, "owner BIGINT, shared BIGINT")
    )


def _pack_shingles_by_shard(
    texts: pa.Array, width: int, num_shards: int
) -> pa.RecordBatch:
    sets = shingle_sets(texts, width)
    set_ids = set_digests(*sets)[:, 0]
    rows = list_parent_indices(sets.sizes)
    is_first_copy = is_first_occurrence(set_ids)[rows]
    hashes = sets.values[is_first_copy]
    owners = set_ids[rows[is_first_copy]]

    shuffle_keys = (hashes >> 32) % num_shards << 32 | hashes & 0xFFFFFFFF
    is_shared = is_duplicated(shuffle_keys)
    placeholder_keys = np.unique(shuffle_keys[is_shared])
    salted_shards = (owners[is_shared].view(np.uint64) + hashes.sum()) % num_shards
    shuffle_keys[is_shared] = salted_shards << 32 | _KNOWN_SHARED
    shuffle_keys = np.concatenate([shuffle_keys, placeholder_keys])
    owners = np.concatenate([owners, np.full(len(placeholder_keys), _MANY_OWNERS)])

    return _group_by_shard(
        shuffle_keys >> 32,
        num_shards,
        prints=shuffle_keys.astype(np.uint32).view(np.int32),
        owners=owners,
    )


def _group_by_shard(
    shard_ids: np.ndarray, num_shards: int, **columns: np.ndarray
) -> pa.RecordBatch:
    """Return one row per non-empty shard, with each column's values collected into a list."""
    shard_ids = shard_ids.astype(np.min_scalar_type(num_shards))
    order = np.argsort(shard_ids, kind="stable")
    distinct_shards, sizes = np.unique(shard_ids, return_counts=True)
    list_columns = {
        name: to_list_array(values[order], sizes) for name, values in columns.items()
    }
    return pa.record_batch({"shard": distinct_shards.astype(np.int64), **list_columns})


def _count_shared_shingles(group: pa.Table, num_shards: int) -> pa.Table:
    fingerprints, owners = (
        pc.list_flatten(group[name]).to_numpy() for name in ("prints", "owners")
    )
    is_repeated = is_duplicated(fingerprints) | (fingerprints == _KNOWN_SHARED)
    fingerprints = fingerprints[is_repeated]
    owners = owners[is_repeated]
    is_distinct = is_first_occurrence(owners + fingerprints) | (
        fingerprints == _KNOWN_SHARED
    )
    fingerprints = fingerprints[is_distinct]
    owners = owners[is_distinct]
    is_shared = (is_duplicated(fingerprints) | (fingerprints == _KNOWN_SHARED)) & (
        owners != _MANY_OWNERS
    )
    owners, counts = np.unique(owners[is_shared], return_counts=True)
    return pa.table(
        _group_by_shard(
            owners % num_shards,
            num_shards,
            owners=owners,
            counts=counts.astype(np.int32),
        )
    )


def _sum_shared_counts(tallies: pa.Table) -> pa.Table:
    partial_counts = pa.table(
        {name: pc.list_flatten(tallies[name]) for name in ("owners", "counts")}
    )
    totals = partial_counts.group_by("owners", use_threads=False).aggregate(
        [("counts", "sum")]
    )
    return pa.table({"owner": totals["owners"], "shared": totals["counts_sum"]})
