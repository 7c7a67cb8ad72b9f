"""Per-language collocation mining: finds phrases whose parts rarely occur without each other.

1. Count words and assign an id to those frequent enough to appear in a candidate.
2. Count the n-grams of these words in each block of texts, using counting quotient filters.
3. Merge the filters by prefix and read back the frequent n-grams with exact counts.
4. Join this small set of n-grams to find each one's lowest-scoring split and whether a longer phrase subsumes it.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.arrays import mix64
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
from tidemark.llm.corpus import valid_utf8_text
from tidemark.llm.quotient_filter import (
    FILTER_SCHEMA,
    FilterMerger,
    KeyCodec,
    KeyCounts,
)
from tidemark.llm.words import WordSpans
from tidemark.operators.ordering import number_rows, require_positive
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize, materialize_with_metrics
from tidemark.session import get_parallelism
from tidemark.sources.batches import Batches

UNDETERMINED = "und"
MAX_SCORE = 1_000_000

_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(b".,;:!?\n\x0b\x0c\r"))
_IS_WORD_BYTE = ~_IS_SEGMENT_DELIMITER & ~np.isin(np.arange(256), list(b" \t"))
_BLOCK_SCHEMA = (
    "entries ARRAY<STRUCT<lang: STRING, word: STRING, count: BIGINT>>, codes BINARY"
)


@dataclass(frozen=True)
class PhraseOptions:
    """Phrase mining options. A candidate has 2 to `max_words` words and occurs at least `min_count` times.

    A candidate is dropped if a longer one containing it accounts for at least `absorbed_percent` of its occurrences.
    `block_bytes` is the amount of text counted per block, and `shard_ngrams` is the approximate number of n-grams
    merged per shard. Neither affects the result.
    """

    max_words: int = 3
    min_count: int = 10
    absorbed_percent: int = 50
    block_bytes: int = 4 << 20
    shard_ngrams: int = 2_000_000

    def __post_init__(self) -> None:
        require_positive("number of words after a phrase's first", self.max_words - 1)
        for name in ("min_count", "absorbed_percent", "block_bytes", "shard_ngrams"):
            require_positive(name, getattr(self, name))


def mine_phrases(
    docs: DataFrame, options: PhraseOptions = PhraseOptions()
) -> DataFrame:
    """Mine phrases from `text` per `lang`, returning one row per retained candidate. A null `lang` becomes 'und'.

    A-Z are lowercased. Words are delimited by spaces and tabs, and phrases never span any of `.,;:!?`
    or a line break. Occurrences may overlap, and duplicate rows are counted each time. Null and empty texts
    are ignored, and empty input returns no rows.

    Returns `lang`, `phrase`, its `count`, the language's total word count `lang_words`, and the `left_count`
    and `right_count` of the two parts of the split with the lowest `score`. The score is the exact floor of
    1,000,000 * count ** 2 / (left_count * right_count). Ties go to the earliest split.
    """
    lang = F.coalesce(
        F.make_valid_utf8(F.col("lang").cast("string")), F.lit(UNDETERMINED)
    ).alias("lang")
    texts = docs.select(lang, valid_utf8_text())
    blocks = encode_and_store_blocks(
        texts, partial(map, _encode_words), _BLOCK_SCHEMA, options.block_bytes
    )
    aggregated = (
        explode_block_entries(blocks)
        .groupBy("lang", "word")
        .agg(F.sum("count").alias("count"))
    )
    word_counts, metrics = materialize_with_metrics(
        aggregated, F.zeroifnull(F.sum("count")).alias("words")
    )
    vocabulary, max_id = number_rows(
        word_counts.where(F.col("count") >= options.min_count), ["lang", "word"], "id"
    )

    num_shards = max(
        get_parallelism(docs.sparkSession), metrics["words"] // options.shard_ngrams + 1
    )
    merger = FilterMerger(max_id, shard_bits=(num_shards - 1).bit_length())
    blocks_with_ids = lookup_block_entries(
        blocks, vocabulary.select("lang", "word", "id"), ["lang", "word"]
    )
    filters = blocks_with_ids.mapInArrow(
        partial(_count_ngrams, merger, options.max_words), FILTER_SCHEMA
    )
    candidates = materialize(merger.frequent(filters, options.min_count))

    scored = materialize(
        _score(
            _drop_subsumed_phrases(candidates, options.absorbed_percent),
            candidates,
            vocabulary,
        )
    )
    lang_totals = materialize(
        word_counts.groupBy("lang").agg(F.sum("count").alias("lang_words"))
    )
    return lookup_join(scored, lang_totals, ["lang"], "phrase", "inner")


def top_phrases(phrases: DataFrame, limit: int) -> DataFrame:
    """Return the top `limit` phrases per language with a 1-based `rank`: by score, then count, then UTF-8 order.

    Uses a range-partitioned sort so that no task has to hold an entire language.
    """
    require_positive("limit", limit)
    with_sort_keys = phrases.withColumns(
        {"_score": -F.col("score"), "_count": -F.col("count")}
    )
    numbered = number_rows(
        with_sort_keys, ["lang", "_score", "_count", "phrase"], "_position"
    ).rows
    first_positions = materialize(
        numbered.groupBy("lang").agg(F.min("_position").alias("_first"))
    )
    ranked = lookup_join(numbered, first_positions, ["lang"], "phrase").withColumn(
        "rank", F.expr("_position - _first + 1")
    )
    return ranked.where(F.col("rank") <= limit).drop(
        "_score", "_count", "_position", "_first"
    )


def _encode_words(rows: pa.RecordBatch) -> pa.RecordBatch:
    """Dictionary-encode a block's words. The stream stores each word as its code plus one, and 0 after each segment."""
    words = WordSpans(pc.ascii_lower(rows["text"]), _IS_WORD_BYTE)
    encoded_words = words.strings().dictionary_encode()
    encoded_langs = rows["lang"].dictionary_encode()
    lang_codes = encoded_langs.indices.to_numpy().astype(np.int64)[words.rows]
    codes, unique_keys = pd.factorize(
        lang_codes << 32 | encoded_words.indices.to_numpy()
    )
    entries = to_struct_list(
        lang=encoded_langs.dictionary.take(unique_keys >> 32),
        word=encoded_words.dictionary.take(unique_keys & 0xFFFFFFFF),
        count=np.bincount(codes),
    )
    segment_ends = np.unique(
        np.searchsorted(
            words.starts, np.flatnonzero(_IS_SEGMENT_DELIMITER.take(words.data))
        )
    )
    return pa.record_batch(
        {"entries": entries, "codes": pack_codes(np.insert(codes + 1, segment_ends, 0))}
    )


def _count_ngrams(merge: FilterMerger, max_words: int, batches: Batches) -> Batches:
    """Count each block's n-grams, skipping any that contain id 0, which marks segment ends and rare words."""
    for block in iter_blocks(batches):
        stream = unpack_codes(block["codes"])
        ids = np.append(
            0, lookup_values_by_code(block, "id", int(stream.max(initial=0)))
        )[stream]
        source_id = int(mix64(np.array([block["block"].as_py()]))[0])
        starts = np.flatnonzero(ids)
        for width in range(2, max_words + 1):
            starts = starts[ids[starts + width - 1] > 0]
            keys = KeyCodec(width, merge.largest_id).encode(
                ids[starts + offset] for offset in range(width)
            )
            yield merge.deal(
                KeyCounts.of(keys, np.ones(len(starts), np.int64)), width, source_id
            )


def _drop_subsumed_phrases(candidates: DataFrame, threshold_percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer phrase.

    Checking one-word extensions is enough, since the most frequent containing phrase is always among them.
    """
    subphrases_expr = "explode(array(slice(ids, 1, size(ids) - 1), slice(ids, 2, size(ids) - 1))) AS ids"
    extensions = (
        candidates.where("size(ids) > 2")
        .selectExpr(subphrases_expr, "count")
        .groupBy("ids")
    )
    joined = candidates.join(
        extensions.agg(F.max("count").alias("longer")), "ids", "left"
    )
    is_retained = F.isnull("longer") | (
        100 * _widen_count(F.col("longer"))
        < threshold_percent * _widen_count(F.col("count"))
    )
    return materialize(joined.where(is_retained).drop("longer"))


def _score(
    phrases: DataFrame, candidates: DataFrame, vocabulary: DataFrame
) -> DataFrame:
    """Score each phrase by its lowest-scoring split.

    A single join looks up the phrase's words and both sides of every split. All are at least as frequent as
    the phrase, so they always have a match.
    """
    part_counts = vocabulary.selectExpr(
        "array(id) AS part", "count AS part_count", "lang", "word"
    ).unionByName(
        candidates.selectExpr("ids AS part", "count AS part_count"),
        allowMissingColumns=True,
    )
    split_spans_expr = (
        "k -> array(array(1, k), array(k + 1, size(ids) - k), array(k + 1, 1))"
    )
    spans_expr = f"explode(array_distinct(flatten(transform(sequence(1, size(ids) - 1), {split_spans_expr})))) AS span"
    parts = phrases.selectExpr("ids", "count", spans_expr).withColumn(
        "part", F.expr("slice(ids, span[0], span[1])")
    )
    with_parts = (
        lookup_join(parts, part_counts, ["part"], "ids", "inner")
        .groupBy("ids", "count")
        .agg(
            F.max("lang").alias("lang"),
            F.sort_array(F.collect_list(F.struct("span", "part_count", "word"))).alias(
                "parts"
            ),
        )
    )

    def score_split(k: Column) -> Column:
        counts = F.map_from_arrays("parts.span", "parts.part_count")
        left = counts[F.array(F.lit(1), k)]
        right = counts[F.array(k + 1, F.size("ids") - k)]
        numerator = (
            MAX_SCORE * _widen_count(F.col("count")) * _widen_count(F.col("count"))
        )
        score = F.call_function(
            "div", numerator, _widen_count(left) * _widen_count(right)
        )
        return F.struct(
            score.alias("score"),
            k.alias("k"),
            left.alias("left_count"),
            right.alias("right_count"),
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), F.size("ids") - 1), score_split)
    )
    scored = with_parts.select(
        "lang",
        F.array_join("parts.word", " ").alias("phrase"),
        "count",
        weakest_split.alias("cut"),
    )
    return scored.select(
        "lang", "phrase", "count", "cut.left_count", "cut.right_count", "cut.score"
    )


def _widen_count(count: Column) -> Column:
    """Cast a count to decimal, since products of counts can overflow 64 bits."""
    return count.cast("decimal(19, 0)")
