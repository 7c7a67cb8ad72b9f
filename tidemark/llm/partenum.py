"""PartEnum signatures for exact set-similarity joins: sufficiently similar sets always share a signature.

Set sizes are bucketed into bands. A pair is handled in the band of its smaller set, which bounds the Hamming
distance between the two. For each band the shingle domain is hash-partitioned into groups of three parts, with
enough groups that at least one contains at most one difference. Every two-part subset of a group yields a
signature, the hash of the set's shingles in those parts, and one of the subsets excludes that difference.
See Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006.

Parts that are empty or contain only boilerplate produce signatures shared by unrelated sets. To limit these false
positives, extra groups are generated and prefix filtering is applied: a set uses its signatures rarest first, until
any set sharing none of them would exceed the distance bound. The rarest shared signature is in both sets' prefixes.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import blocks, mix64, list_parent_indices
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.sources.batches import Batches

_NUM_PARTS = 3
_OMITTED_PARTS = 1
_SUBSETS = list(combinations(range(_NUM_PARTS), _NUM_PARTS - _OMITTED_PARTS))

_GROUP_SURPLUS = 1.5
_EXTRA_GROUPS = 4
_SHINGLES_PER_BLOCK = 200_000

_SIGNATURE_SCHEMA = (
    "node BIGINT, band INT, slot INT, tolerance INT, rank DOUBLE, signature BIGINT"
)


def candidate_stars(sets: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate edges from `node` to `hub`, with the number of `signatures` linking them.

    `sets` has `node`, `shingles`, their `size`, an upper bound on how many are `shared`, and a `rank`. The hub of
    a signature is the lowest-rank set that has it. Any two sets that meet the threshold have a common hub, which
    may be one of the two. Each signature therefore produces one row per set rather than one per pair.
    """

    def generate_signature_batches(batches: Batches) -> Batches:
        for batch in batches:
            for block in blocks(batch["size"].to_numpy(), _SHINGLES_PER_BLOCK):
                yield from generate_signatures(batch[block], threshold)

    signatures = sets.select("node", "shingles", "size", "shared", "rank").mapInArrow(
        generate_signature_batches, _SIGNATURE_SCHEMA
    )
    shared_signatures = materialize(
        signatures.groupBy("signature")
        .agg(F.count("*").alias("holders"), F.min_by("node", "rank").alias("hub"))
        .filter("holders > 1")
    )
    with_counts = (
        lookup_join(signatures.drop("rank"), shared_signatures, ["signature"], "node")
        .drop("signature")
        .repartition("node")
    )

    # One mismatched signature in a group implies at least one difference; all of them imply _OMITTED_PARTS + 1.
    rarest_first = F.asc_nulls_first("holders"), "slot"
    group_window = Window.partitionBy(
        "node", "band", F.expr(f"slot DIV {len(_SUBSETS)}")
    ).orderBy(*rarest_first)
    rank_in_group = F.row_number().over(group_window)
    preceding_window = (
        Window.partitionBy("node", "band")
        .orderBy(*rarest_first)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        with_counts.withColumn("place", rank_in_group)
        .withColumn(
            "proves",
            F.expr(
                f"CASE place WHEN 1 THEN 1 WHEN {len(_SUBSETS)} THEN {_OMITTED_PARTS} ELSE 0 END"
            ),
        )
        .withColumn("differences", F.zeroifnull(F.sum("proves").over(preceding_window)))
        .filter("differences <= tolerance AND hub IS NOT NULL")
        .groupBy("node", "hub")
        .agg(F.count("*").alias("signatures"))
    )


def generate_signatures(
    sets: pa.RecordBatch, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield all signatures of each set, for its own size band and the bands of any smaller sets it could match.

    Band b contains the sizes with bit length b. `tolerance` is the maximum Hamming distance to a match in that band.
    """
    sizes = sets["size"].to_numpy()
    min_match_sizes = -(-sizes * threshold.numerator // threshold.denominator)
    min_bands = np.frexp(min_match_sizes)[1]
    max_bands = np.frexp(sizes)[1]
    for band in range(min_bands.min(), max_bands.max() + 1):
        band_sets = sets.filter((min_bands <= band) & (band <= max_bands))
        max_size = (1 << band) - 1
        num_groups = (
            int(
                _GROUP_SURPLUS
                * _max_hamming_distance(max_size, threshold)
                / (_OMITTED_PARTS + 1)
            )
            + _EXTRA_GROUPS
        )
        shingles = band_sets["shingles"].flatten().to_numpy().view(np.uint64)
        part_hashes = np.zeros(len(band_sets) * num_groups * _NUM_PARTS, np.uint64)
        part_ids = (shingles % (num_groups * _NUM_PARTS)).astype(np.int64)
        np.add.at(
            part_hashes,
            list_parent_indices(band_sets["size"].to_numpy()) * num_groups * _NUM_PARTS
            + part_ids,
            mix64(shingles),
        )

        slots = np.arange(num_groups * len(_SUBSETS))
        hashes = part_hashes.reshape(-1, _NUM_PARTS)[:, _SUBSETS].sum(axis=2).reshape(
            -1, len(slots)
        ) + mix64(slots << 8 | band)
        tolerances = _max_hamming_distance(
            np.minimum(band_sets["shared"].to_numpy(), max_size), threshold
        )
        yield pa.record_batch(
            {
                "node": np.repeat(band_sets["node"].to_numpy(), len(slots)),
                "band": np.full(hashes.size, band, np.int32),
                "slot": np.tile(slots.astype(np.int32), len(band_sets)),
                "tolerance": np.repeat(tolerances.astype(np.int32), len(slots)),
                "rank": np.repeat(band_sets["rank"].to_numpy(), len(slots)),
                "signature": hashes.ravel().view(np.int64),
            }
        )


def _max_hamming_distance(
    overlap: int | np.ndarray, threshold: Fraction
) -> int | np.ndarray:
    """Return the maximum Hamming distance between two sets that share `overlap` shingles and meet the threshold."""
    return (
        overlap * (threshold.denominator - threshold.numerator) // threshold.numerator
    )
