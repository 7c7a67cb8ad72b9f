"""Selective joins between wide rows and a lookup table that avoid shuffling unmatched rows."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier
from tidemark.operators.skew import fits_broadcast, key_hash_sql, salted_join
from tidemark.scratch import materialize

# The Bloom filter is an array of 64-bit words, at most 32 MiB. Each key sets four bits in a single word.
_MAX_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_BIT_SHIFTS = (0, 6, 12, 18)
_WORD_SHIFT = 24


def might_contain_key(keys: DataFrame, on: Sequence[str]) -> Column:
    """Return a Bloom filter predicate for rows whose `on` columns occur in `keys`. Column types must match.

    `keys` is read twice. False positives are rare up to about 50 million keys, after which the filter saturates.
    """
    num_words = min(keys.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
    mask_sql = " | ".join(
        f"shiftleft(1L, CAST(shiftright(hash, {shift}) & 63 AS INT))"
        for shift in _BIT_SHIFTS
    )
    nonzero_words = (
        keys.selectExpr(f"{key_hash_sql(on)} AS hash")
        .groupBy(
            F.expr(
                f"CAST(pmod(shiftright(hash, {_WORD_SHIFT}), {num_words}) AS INT) AS place"
            )
        )
        .agg(F.expr(f"bit_or({mask_sql}) AS bits"))
        .toArrow()
    )
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["place"].to_numpy()] = nonzero_words["bits"].to_numpy()
    broadcast_words = keys.sparkSession.sparkContext.broadcast(words)

    @F.arrow_udf("boolean")
    def in_filter(column: pa.Array) -> pa.Array:
        hashes = column.to_numpy()
        masks = np.bitwise_or.reduce(
            [1 << (hashes >> shift & 63) for shift in _BIT_SHIFTS]
        )
        return pa.array(
            broadcast_words.value[(hashes >> _WORD_SHIFT) % num_words] & masks == masks
        )

    return in_filter(F.expr(key_hash_sql(on)))


def prefilter_by_keys(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Filter `rows` to those in `keys` without a shuffle. May keep false positives above the broadcast threshold."""
    keys = _cast_keys_to_match(rows, keys, on)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), list(on), "left_semi").select(
            *map(quote_identifier, rows.columns)
        )
    return rows.filter(might_contain_key(keys, on))


def prefilter_if_large(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Apply `prefilter_by_keys` before a join. Skipped if `rows` can be broadcast, which saves a pass over `keys`."""
    return rows if fits_broadcast(rows) else prefilter_by_keys(rows, keys, on)


def sparse_anti_join(rows: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the `rows` whose key is not in `keys`. Only possible matches are shuffled."""
    keys = _cast_keys_to_match(rows, keys, on)
    if fits_broadcast(keys):
        return rows.join(F.broadcast(keys), list(on), "left_anti")
    may_match = might_contain_key(keys, on)
    return (
        rows.filter(may_match)
        .join(keys, list(on), "left_anti")
        .unionByName(rows.filter(~may_match))
    )


def sparse_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    spread_by: Column | str,
    reused: bool = False,
) -> DataFrame:
    """Run a many-to-one left join in which unmatched rows bypass the shuffle.

    A `lookup` within the broadcast threshold needs no shuffle at all. Above it, both sides are read
    more than once, so `lookup` should be materialized. If `reused` is set, the shuffled rows are
    materialized so that all consumers of the result share one shuffle.
    """
    if fits_broadcast(lookup):
        return rows.join(lookup, list(on), "left")
    may_match = might_contain_key(lookup, on)
    joined = salted_join(rows.filter(may_match), lookup, on, spread_by)
    return (materialize(joined) if reused else joined).unionByName(
        rows.filter(~may_match), allowMissingColumns=True
    )


def _cast_keys_to_match(
    rows: DataFrame, keys: DataFrame, on: Sequence[str]
) -> DataFrame:
    return keys.select(*(F.col(name).cast(rows.schema[name].dataType) for name in on))
