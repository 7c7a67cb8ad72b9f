"""Dictionary-encoded blocks for joining a corpus's words or links to a table too large to broadcast.

Each block of texts becomes one row: a dictionary of distinct `entries` and a packed array of `codes` that
index into it. Only the entries are aggregated and joined, so even a hot key appears at most once per block.
The codes stay packed in a single value and are joined back to the lookup results by block.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.corpus import rebatch_by_bytes
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches


def encode_and_store_blocks(
    texts: DataFrame,
    encode: Callable[[Batches], Batches],
    schema: str,
    block_bytes: int,
) -> DataFrame:
    """Encode each size-bounded block of `texts` as one row and materialize it with a unique `block` id."""
    encoded = texts.mapInArrow(
        lambda batches: encode(rebatch_by_bytes(batches, block_bytes)), schema
    )
    return materialize(encoded.withColumn("block", F.monotonically_increasing_id()))


def explode_block_entries(blocks: DataFrame) -> DataFrame:
    """Return one row per entry, with its `block`, its zero-based `code` and the entry's fields."""
    return blocks.select(
        "block", F.posexplode("entries").alias("code", "entry")
    ).select("block", "code", "entry.*")


def lookup_block_entries(
    blocks: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Replace `entries` with `found`: each matched entry's `code` and the non-key columns of `lookup_df`."""
    match_struct = F.struct("code", *lookup_df.drop(*join_keys).columns)
    matched = lookup_join(
        explode_block_entries(blocks).select("block", "code", *join_keys),
        lookup_df,
        join_keys,
        "block",
        "inner",
    )
    matches_by_block = matched.groupBy("block").agg(
        F.collect_list(match_struct).alias("found")
    )
    return blocks.drop("entries").join(matches_by_block.hint("merge"), "block", "left")


def iter_blocks(batches: Batches) -> Iterator[pa.StructScalar]:
    """Yield stored blocks one row at a time, without copying."""
    for batch in batches:
        yield from batch.to_struct_array()
        pa.default_memory_pool().release_unused()


def lookup_values_by_code(
    block: pa.StructScalar, column: str, n_codes: int
) -> np.ndarray:
    """Return an integer column of `found` as a dense array indexed by code, with 0 for unmatched codes."""
    values = np.zeros(n_codes, np.int64)
    matches = block["found"].values
    if matches is not None:
        values[matches.field("code").to_numpy()] = matches.field(column).to_numpy(
            zero_copy_only=False
        )
    return values


def to_struct_list(**fields: np.ndarray | pa.Array) -> pa.Array:
    """Combine parallel columns into a single list of structs."""
    structs = pa.record_batch(fields).to_struct_array()
    return pa.ListArray.from_arrays([0, len(structs)], structs)


def pack_codes(codes: np.ndarray) -> pa.Array:
    """Compress an array of codes into a single binary value."""
    byte_width = np.min_scalar_type(codes.max(initial=0)).itemsize
    return pa.array(
        [
            bytes([byte_width])
            + zstandard.compress(codes.astype(f"<u{byte_width}").tobytes(), 1)
        ],
        pa.binary(),
    )


def unpack_codes(packed: pa.BinaryScalar) -> np.ndarray:
    data = packed.as_py()
    return np.frombuffer(zstandard.decompress(data[1:]), f"<u{data[0]}")
