"""Exact text deduplication by deterministic block naming, using only built-in Spark functions.

Texts are split into fixed-size blocks. The blocks are sorted, and each gets an id (its `name`): the position
of its first occurrence in sort order. Adjacent ids are then paired and assigned ids in the same way, level by
level, until each text has a single id. Ids come from comparing contents, so they cannot collide, and no
sort key is longer than a block. Texts are shuffled once; each later level has half as many ids.

See Karp, Miller and Rosenberg, "Rapid Identification of Repeated Patterns", STOC 1972.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import KEY, document_key, bind_once, valid_utf8_text
from tidemark.operators.ordering import require_positive
from tidemark.operators.skew import find_hot_keys, is_hot_key, lookup_join
from tidemark.scratch import materialize, materialize_counting
from tidemark.session import get_parallelism

BLOCK_BYTES = 2048

# Matches any run of ASCII whitespace except a single space, which is already normalized.
_WHITESPACE_PATTERN = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"
_SALTS_PER_TASK = 16


def normalize_whitespace() -> Column:
    """Return the `text` column with whitespace runs collapsed to one space and nulls as empty strings."""
    return F.regexp_replace(
        F.coalesce(valid_utf8_text(), F.lit("")), _WHITESPACE_PATTERN, " "
    )


def dedup_exact(
    docs: DataFrame, content: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Group documents by equal content and add `keep_id` (the group's minimum id), `group_size` and `kept`.

    `content` is an expression on `text` and defaults to `normalize_whitespace()`, so leading and trailing
    whitespace is significant, and null and empty texts form one group. One document is kept per group: null ids
    sort first, and ties on id are broken by text hash. Duplicate rows count once and all get the same result.
    Texts are compared in full, at any length Spark supports.
    """
    content_ids = assign_content_ids(docs, content, block_bytes)
    duplicate_groups = materialize(
        content_ids.groupBy("level", "name")
        .agg(F.min(KEY).alias("_first"), F.count("*").alias("_members"))
        .filter("_members > 1")
    )
    duplicates = materialize(
        lookup_join(
            content_ids, duplicate_groups, ["level", "name"], KEY, "inner"
        ).drop("level", "name")
    )
    keyed_docs = docs.drop(*duplicates.columns).withColumn(KEY, document_key())
    keep_key = F.coalesce("_first", KEY)
    result_cols = {
        "keep_id": keep_key["doc_id"],
        "group_size": F.coalesce("_members", F.lit(1)),
        "kept": keep_key == F.col(KEY),
    }
    return (
        lookup_join(keyed_docs, duplicates, [KEY], KEY)
        .withColumns(result_cols)
        .drop(*duplicates.columns)
    )


def assign_content_ids(
    docs: DataFrame, content: Column | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return each document's `KEY` and a content id (`level`, `name`) that matches if and only if contents match.

    Content ids are not comparable across calls.
    """
    require_positive("block size", block_bytes)
    content = (
        normalize_whitespace() if content is None else F.coalesce(content, F.lit(""))
    )

    def split_into_blocks(data: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.length(data), F.lit(1)), F.lit(block_bytes)
        )
        return F.transform(starts, lambda start: F.substring(data, start, block_bytes))

    def add_positions(blocks: Column) -> Column:
        return F.transform(
            blocks, lambda block, position: F.struct(position, F.size(blocks), block)
        )

    blocks = bind_once(
        bind_once(content.cast("binary"), split_into_blocks), add_positions
    )
    items = docs.select(
        document_key(), F.inline(blocks).alias("place", "length", "value")
    )
    resolved_by_level = []
    while True:
        value_ids, n_unresolved = _assign_value_ids(items)
        resolved_by_level.append(
            value_ids.filter("length = 1").select(
                KEY, F.lit(len(resolved_by_level)).alias("level"), "name"
            )
        )
        if not n_unresolved:
            return materialize(reduce(DataFrame.union, resolved_by_level).distinct())
        items = _pair_adjacent_ids(value_ids.filter("length > 1"))


def _pair_adjacent_ids(value_ids: DataFrame) -> DataFrame:
    """Pair adjacent ids to build the next level's items. With an odd count, the last id is paired with null."""
    pair_ids = [
        F.max(F.when(F.col("place") % 2 == parity, F.col("name"))).alias(
            f"name_{parity}"
        )
        for parity in (0, 1)
    ]
    next_level_cols = F.shiftright("place", 1).alias("place"), F.shiftright(
        F.col("length") + 1, 1
    ).alias("length")
    return value_ids.groupBy(KEY, *next_level_cols).agg(
        F.struct(*pair_ids).alias("value")
    )


def _assign_value_ids(items: DataFrame) -> tuple[DataFrame, int]:
    """Replace each `value` with an id in `name`, and count the items of texts that still have several ids.

    Hashes are used only for partitioning. Hot values are salted across many tasks, and their ids are
    then reconciled by comparing one representative per salt.
    """
    hot_keys = find_hot_keys(items, ["value"])
    partition_key = F.xxhash64("value")
    is_salted = is_hot_key(["value"], hot_keys) if hot_keys else F.lit(False)
    if hot_keys:
        rows_per_salt = (
            sum(hot_keys.values())
            // (_SALTS_PER_TASK * get_parallelism(items.sparkSession))
            + 1
        )
        salt_counts_sql = ", ".join(
            f"{key}L, {n_rows // rows_per_salt + 1}" for key, n_rows in hot_keys.items()
        )
        salt = F.pmod(
            F.xxhash64(KEY, "place", F.spark_partition_id()),
            F.expr(f"map({salt_counts_sql})")[partition_key],
        )
        partition_key = F.when(is_salted, F.xxhash64(partition_key, salt)).otherwise(
            partition_key
        )

    representative = F.when(
        (F.col("rank") == F.col("name")) & is_salted, F.col("value")
    ).alias("specimen")
    ranked = (
        items.withColumn("route", partition_key)
        .repartition("route")
        .sortWithinPartitions("route", "value")
        .withColumn("rank", F.monotonically_increasing_id())
        .withColumn("name", F.min("rank").over(Window.partitionBy("route", "value")))
        .select(KEY, "place", "length", "name", representative)
    )
    value_ids, n_unresolved = materialize_counting(ranked, F.col("length") > 1)
    if hot_keys:
        # The mapping is small: one row per salt, and the salt count is bounded by the number of tasks.
        canonical_id = (
            F.min("name").over(Window.partitionBy("specimen")).alias("agreed")
        )
        id_mapping = materialize(
            value_ids.filter("specimen IS NOT NULL").select("name", canonical_id)
        )
        value_ids = value_ids.join(F.broadcast(id_mapping), "name", "left").withColumn(
            "name", F.coalesce("agreed", "name")
        )
    return value_ids.select(KEY, "place", "length", "name"), n_unresolved
