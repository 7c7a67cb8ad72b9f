"""Token alignment between two tokenizers, for transferring embeddings or teacher predictions.

Two tokens are *linked* if their byte ranges overlap. A *group boundary* is a byte offset at which both
tokenizers end a token. Links and boundaries come from a two-pointer merge of the token end offsets,
vectorized over all texts in a block: one array holds the pointers, each step advances them all, and
finished ones are dropped. Long texts are split into segments at word starts so they don't become stragglers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array, list_offsets, list_parent_indices
from tidemark.llm.coded_blocks import (
    explode_block_entries,
    iter_blocks,
    lookup_values_by_code,
    lookup_block_entries,
    to_struct_list,
    pack_codes,
    encode_and_store_blocks,
    unpack_codes,
)
from tidemark.llm.corpus import valid_utf8_text, with_struct_fields
from tidemark.llm.token_pair import PairEncoder, TokenizerPair, TokenizedBatch
from tidemark.llm.words import from_utf8_buffers, to_utf8_buffers, text_blocks
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches

BLOCK_BYTES = 2 << 20

_WORDS_PER_SEGMENT = 128
_ALIGNMENT_SCHEMA = "a_ids ARRAY<INT>, b_ids ARRAY<INT>, links ARRAY<STRUCT<a INT, b INT, ends_group BOOLEAN>>, groups STRING"
_SUMMARY_SCHEMA = "doc_id BIGINT, n_a BIGINT, n_b BIGINT, n_groups BIGINT, n_links BIGINT, groups STRING"
_BLOCK_SCHEMA = f"documents ARRAY<STRUCT<{_SUMMARY_SCHEMA}>>, entries ARRAY<STRUCT<a_id INT, b_id INT, count BIGINT>>, codes BINARY"


class Alignment(NamedTuple):
    """The ordered links for a block of texts: each link's two token indices and whether it ends a group."""

    a: TokenizedBatch
    b: TokenizedBatch
    link_a: np.ndarray
    link_b: np.ndarray
    is_cut: np.ndarray

    def link_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.link_a, self.a.text_starts))

    def group_counts(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.link_a[self.is_cut], self.a.text_starts))

    def groups(self) -> pa.Array:
        """Serialize each text's groups as 'a1,a2|b1;a3|b2,b3', with decimal token ids."""
        a, b = self.a, self.b
        last_a = self.link_a[self.is_cut]
        last_b = self.link_b[self.is_cut]
        sizes = np.column_stack(
            [np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)]
        ).ravel()
        is_from_a = np.repeat(np.tile([True, False], len(last_a)), sizes)
        text_starts = a.text_starts + b.text_starts

        delimiters = ",", "|", ";", ""
        codes = np.empty(len(is_from_a), np.int32)
        codes[is_from_a], codes[~is_from_a] = a.ids, b.ids
        id_strings = pa.array(
            np.repeat(np.arange(codes.max(initial=0) + 1), len(delimiters))
        ).cast(pa.string())
        dictionary = pc.binary_join_element_wise(
            id_strings, pa.array(delimiters).take(np.arange(len(id_strings)) % 4), ""
        )
        codes *= len(delimiters)
        side_ends = np.cumsum(sizes) - 1
        codes[side_ends[::2]] += delimiters.index("|")
        codes[side_ends[1::2]] += delimiters.index(";")
        codes[text_starts[text_starts > 0] - 1] |= delimiters.index("")
        data, offsets = to_utf8_buffers(dictionary.take(codes))
        return from_utf8_buffers(data, offsets[text_starts]).cast(pa.string())


def merge_in_lockstep(a: TokenizedBatch, b: TokenizedBatch) -> Alignment:
    """Link each segment's two current tokens, advance the one that ends first (both on a tie), and repeat."""
    starts_a, starts_b = (
        np.union1d(side.text_starts, side.word_starts[::_WORDS_PER_SEGMENT])
        for side in (a, b)
    )
    state = np.stack([starts_a[:-1], starts_b[:-1], starts_a[1:]]).astype(np.int64)
    # The sum of the two pointers increases with every link, so it gives each link a unique, ordered slot.
    link_a_by_slot = np.full(len(a.ids) + len(b.ids), -1, np.int32)
    is_boundary = np.zeros(len(link_a_by_slot), bool)
    while state.size:
        pos_a, pos_b, stop_a = state
        end_a = a.ends[pos_a]
        end_b = b.ends[pos_b]
        slot = pos_a + pos_b
        link_a_by_slot[slot], is_boundary[slot] = pos_a, end_a == end_b
        pos_a += end_a <= end_b
        pos_b += end_b <= end_a
        is_active = pos_a < stop_a
        if not is_active.all():
            state = state.compress(is_active, axis=1)
    slots = np.flatnonzero(link_a_by_slot >= 0).astype(np.int32)
    return Alignment(
        a, b, link_a_by_slot[slots], slots - link_a_by_slot[slots], is_boundary[slots]
    )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add `a_ids`, `b_ids`, `links` and `groups` for each text, prefixed with a space, without a shuffle.

    Each link holds the zero-based token positions `a` and `b` and an `ends_group` flag. Special token strings
    are treated as plain text. A text that is null, empty, or does not round-trip through both tokenizers gets
    empty lists and empty `groups`. A task needs about 60 bytes of memory per byte of its longest text.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)

    @F.arrow_udf(_ALIGNMENT_SCHEMA)
    def align(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = PairEncoder(broadcast_tokenizers.value)
        for texts in batches:
            for block in text_blocks(texts):
                yield _split_alignment_by_text(
                    merge_in_lockstep(*encoder.encode(texts[block]))
                )

    return with_struct_fields(docs, align(valid_utf8_text()))


@dataclass(frozen=True)
class CorpusAlignment:
    """Corpus-level alignment statistics for two vocabularies.

    `pairs` has one row per linked `a_id` and `b_id`, with its link `count` and `is_best`, which marks the
    highest count per `b_id`, including ties. `documents` has `doc_id`, token counts `n_a` and `n_b`, `n_groups`,
    `n_links`, `groups`, `n_best` (links whose pair is best) and `count_sum` (pair counts summed over its links).
    """

    pairs: DataFrame
    documents: DataFrame


def align_corpus(
    docs: DataFrame,
    tokenizers: TokenizerPair,
    abridge: Callable[[pa.Array], pa.Array] | None = None,
    block_bytes: int = BLOCK_BYTES,
) -> CorpusAlignment:
    """Align each text once, as `align_tokens` does, and score its links against corpus-wide pair counts.

    Each input row produces one row in `documents`, all zeros if it has no tokens. Duplicate rows are counted
    separately, and other columns are ignored. `groups` strings are several times longer than their texts; pass
    `abridge` to replace them with other strings, such as digests, before they are stored.
    """
    broadcast_tokenizers = docs.sparkSession.sparkContext.broadcast(tokenizers)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), valid_utf8_text())
    blocks = encode_and_store_blocks(
        texts,
        partial(_encode_links, broadcast_tokenizers, abridge),
        _BLOCK_SCHEMA,
        block_bytes,
    )
    # Each window partition is bounded by the vocabulary size of tokenizer A.
    is_best = F.col("count") == F.max("count").over(Window.partitionBy("b_id"))
    pair_counts = (
        explode_block_entries(blocks)
        .groupBy("a_id", "b_id")
        .agg(F.sum("count").alias("count"))
    )
    pairs = materialize(pair_counts.withColumn("is_best", is_best))
    enriched_blocks = lookup_block_entries(blocks, pairs, ["a_id", "b_id"])
    return CorpusAlignment(
        pairs,
        enriched_blocks.mapInArrow(
            _aggregate_links, f"{_SUMMARY_SCHEMA}, n_best BIGINT, count_sum BIGINT"
        ),
    )


def _split_alignment_by_text(alignment: Alignment) -> pa.Array:
    a = alignment.a
    b = alignment.b
    link_counts = alignment.link_counts()
    text_indices = list_parent_indices(link_counts)
    links = {
        "a": alignment.link_a - a.text_starts[text_indices],
        "b": alignment.link_b - b.text_starts[text_indices],
        "ends_group": alignment.is_cut,
    }
    columns = {
        "a_ids": to_list_array(a.ids, np.diff(a.text_starts)),
        "b_ids": to_list_array(b.ids, np.diff(b.text_starts)),
        "links": to_list_array(pa.record_batch(links).to_struct_array(), link_counts),
        "groups": alignment.groups(),
    }
    return pa.record_batch(columns).to_struct_array()


def _encode_links(
    tokenizers: Broadcast,
    abridge: Callable[[pa.Array], pa.Array] | None,
    blocks: Batches,
) -> Batches:
    """Dictionary-encode each block's links, with one entry per distinct id pair and one code per link."""
    encoder = PairEncoder(tokenizers.value)
    for block in blocks:
        a, b = encoder.encode(block["text"])
        alignment = merge_in_lockstep(a, b)
        documents = to_struct_list(
            doc_id=block["doc_id"],
            n_a=np.diff(a.text_starts).astype(np.int64),
            n_b=np.diff(b.text_starts).astype(np.int64),
            n_groups=alignment.group_counts(),
            n_links=alignment.link_counts(),
            groups=abridge(alignment.groups()) if abridge else alignment.groups(),
        )
        codes, unique_pairs = pd.factorize(
            a.ids[alignment.link_a].astype(np.int64) << 32 | b.ids[alignment.link_b]
        )
        a_ids, b_ids = (
            ids.astype(np.int32) for ids in np.divmod(unique_pairs, 1 << 32)
        )
        entries = to_struct_list(a_id=a_ids, b_id=b_ids, count=np.bincount(codes))
        yield pa.record_batch(
            {"documents": documents, "entries": entries, "codes": pack_codes(codes)}
        )


def _aggregate_links(batches: Batches) -> Batches:
    for block in iter_blocks(batches):
        documents = pa.RecordBatch.from_struct_array(block["documents"].values)
        codes = unpack_codes(block["codes"])
        doc_offsets = list_offsets(documents["n_links"].to_numpy())
        for output_col, source_col in (("n_best", "is_best"), ("count_sum", "count")):
            values = lookup_values_by_code(
                block, source_col, int(codes.max(initial=0)) + 1
            )
            documents = documents.append_column(
                output_col, pa.array(np.diff(list_offsets(values[codes])[doc_offsets]))
            )
        yield documents
