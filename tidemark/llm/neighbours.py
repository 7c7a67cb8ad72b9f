"""Approximate nearest neighbour search by cosine similarity, using an LSH forest.

Each tree hashes every vector to a long label of random-hyperplane bits and stores the labels sorted, so a
prefix lookup is a range scan. A query starts at its longest matching prefix, then shortens the prefix in all
trees one bit at a time and scores the rows in the widening ranges exactly. It stops once a row as similar as
its k-th best would have been found with the target probability, so recall holds for any data distribution.

The top levels of the trees are distributed across the cluster. A *route* is a short hash prefix that partitions
the rows into roughly shard-sized cells, each with its own forest. A query probes only its own cell on each route,
which resolves queries with close neighbours. The rest are retried with twice as many routes, as long as that is
cheaper than falling back to the root, where they probe every shard. Each query carries its current k-th best
score as a lower bound, so that no shard searches further than a single global forest would.
See Bawa et al., "LSH Forest", WWW 2005, and for the stopping rule Aumüller et al., "PUFFINN", ESA 2019.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.arrays import to_list_array, ranges
from tidemark.operators.ordering import require_positive
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize, materialize_counting

# A 64-bit key holds the label in its low bits and the tree index above it, so all trees share one sorted array.
_LABEL_BITS = 48
_LABEL_BATCH_SIZE = 256
_MIN_SHARDS = 8

_RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)


@dataclass(frozen=True)
class ForestOptions:
    """Search options. `recall` is the minimum probability of finding each true neighbour.

    A task holds about one shard of rows and one block of queries. The first pass uses `routes` routes
    and shuffles the rows once per route.
    """

    recall: float = 0.95
    trees: int = 96
    shard_rows: int = 32_768
    block_queries: int = 8_192
    seed: int = 0
    routes: int = 4


class Forest:
    """An LSH forest index over the vectors of one shard."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, options: ForestOptions
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._options = options
        self._norms = np.linalg.norm(vectors, axis=1)
        shape = vectors.shape[1], options.trees * _LABEL_BITS
        self._planes = np.random.default_rng(options.seed).standard_normal(
            shape, np.float32
        )
        keys = self.label(vectors).ravel()
        order = np.argsort(keys)
        self._keys = keys[order]
        self._rows = (order // options.trees).astype(np.int32)
        self.rows_scored = 0

    def label(self, vectors: np.ndarray) -> np.ndarray:
        """Return the hash key of each vector in each tree."""
        num_trees = self._options.trees
        packed = np.zeros((len(vectors), num_trees, 8), np.uint8)
        for start in range(0, len(vectors), _LABEL_BATCH_SIZE):
            batch = slice(start, start + _LABEL_BATCH_SIZE)
            sign_bits = np.packbits(
                vectors[batch].astype(np.float32) @ self._planes > 0
            )
            packed[batch, :, : _LABEL_BITS // 8] = sign_bits.reshape(
                -1, num_trees, _LABEL_BITS // 8
            )
        return packed.view("<u8")[:, :, 0] | (
            np.arange(num_trees, dtype=np.uint64) << _LABEL_BITS
        )

    def search(
        self,
        query: np.ndarray,
        keys: np.ndarray,
        query_id: int,
        k: int,
        min_score: float = -1.0,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and cosines of the top `k` rows found, nearest first. Rows below `min_score` may be missed."""
        low = high = np.searchsorted(self._keys, keys)
        unvisited = self._ids != query_id
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        norm = np.linalg.norm(query)
        for depth in range(self._longest_match(keys, low), -1, -1):
            suffix_mask = np.uint64((1 << (_LABEL_BITS - depth)) - 1)
            new_low = np.searchsorted(self._keys, keys & ~suffix_mask)
            new_high = np.searchsorted(self._keys, keys | suffix_mask, "right")
            is_candidate = np.zeros(len(unvisited), bool)
            is_candidate[
                self._rows[
                    ranges(
                        np.append(new_low, high),
                        np.append(low - new_low, new_high - high),
                    )
                ]
            ] = True
            low, high = new_low, new_high

            rows = np.flatnonzero(is_candidate & unvisited)
            unvisited[rows] = False
            self.rows_scored += len(rows)
            cosines = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query) / (
                self._norms[rows] * norm
            )
            qualifies = cosines >= (scores[-1] if len(scores) == k else -np.inf)
            ids = np.append(ids, self._ids[rows[qualifies]])
            scores = np.append(scores, cosines[qualifies])
            top_k = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[top_k], scores[top_k]
            min_score = max(min_score, scores[-1]) if len(ids) == k else min_score
            if self._chance_of_miss(min_score, depth) < 1 - self._options.recall:
                break
        return ids, scores

    def _longest_match(self, keys: np.ndarray, insertion_points: np.ndarray) -> int:
        """Return the longest prefix length shared with any row. In each tree, the best match sorts next to the query."""
        adjacent_keys = self._keys.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        return _LABEL_BITS - int((adjacent_keys ^ keys).min()).bit_length()

    def _chance_of_miss(self, cosine: float, depth: int) -> float:
        bit_collision_prob = 1 - math.acos(max(-1.0, min(1.0, cosine))) / math.pi
        return (1 - bit_collision_prob**depth) ** self._options.trees


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    options: ForestOptions = ForestOptions(),
    rows_scored: Accumulator | None = None,
) -> DataFrame:
    """Return `query_id`, 1-based `rank`, `vec_id` and exact cosine `score` for the top `k` rows found per query.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches its own id
    or a vector of a different dimension, and returns all candidates if there are fewer than `k`. Ties go to
    the smaller id. Rows are skipped if the id is null, or the vector is null, empty, all zeros or has a null or
    non-finite component. Rows are deduplicated by id and dimension, keeping the vector that sorts first.
    `rows_scored` accumulates the number of cosines computed, which is useful for tuning the options.
    """
    require_positive("number of neighbours", k)
    require_positive("number of routes", options.routes)
    # Among identical vectors only the k smallest ids can be returned. Keep one extra in case the query is one of them.
    duplicate_rank = F.row_number().over(
        Window.partitionBy("embedding").orderBy("vec_id")
    )
    candidates = (
        _select_valid_vectors(vectors)
        .withColumn("copy_no", duplicate_rank)
        .filter(F.col("copy_no") <= k + 1)
        .drop("copy_no")
    )
    rows, num_rows = materialize_counting(candidates, F.lit(True))
    pending_queries = _select_valid_vectors(queries).withColumn("floor", F.lit(-1.0))

    search_pass = _SearchPass(
        options.routes,
        bits=(
            max(_MIN_SHARDS, math.ceil(num_rows / options.shard_rows)) - 1
        ).bit_length(),
    )
    top_k = None
    while True:
        matches = search_pass.search(rows, pending_queries, k, options, rows_scored)
        top_k = materialize(
            _select_top_k(
                matches if top_k is None else matches.unionByName(top_k.drop("rank")), k
            )
        )
        if not search_pass.bits:
            return top_k
        kth_scores = top_k.filter(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "score AS floor"
        )
        updated_queries = (
            pending_queries.drop("floor")
            .join(kth_scores, "vec_id", "left")
            .fillna({"floor": -1.0})
        )
        pending_queries, num_pending = materialize_counting(
            updated_queries.filter(F.col("floor") < search_pass.reach(options)),
            F.lit(True),
        )
        if not num_pending:
            return top_k
        # A root pass shuffles the rows once per block of queries, versus once per route for a routed pass.
        num_routes = 2 * search_pass.routes
        search_pass = (
            _SearchPass(num_routes, search_pass.bits)
            if num_routes < num_pending / options.block_queries
            else _SearchPass(routes=1, bits=0)
        )


@dataclass(frozen=True)
class _SearchPass:
    """One search pass over `routes` routes with `bits`-bit prefixes. With zero bits it is the root pass."""

    routes: int
    bits: int

    def reach(self, options: ForestOptions) -> float:
        """Return the minimum cosine at which two vectors share a cell often enough to meet the target recall.

        Both routing and the forest search can miss a neighbour, so each targets the square root of the recall.
        """
        if not self.bits:
            return -1.0
        cell_collision_prob = 1 - (1 - math.sqrt(options.recall)) ** (1 / self.routes)
        return math.cos(math.pi * (1 - cell_collision_prob ** (1 / self.bits)))

    def search(
        self,
        rows: DataFrame,
        queries: DataFrame,
        k: int,
        options: ForestOptions,
        rows_scored: Accumulator | None,
    ) -> DataFrame:
        """Search each query's cells. Cells without queries are not shuffled.

        Large cells are split into shards, and each block of queries is searched against every shard of its cell.
        """
        queries = queries.withColumn(
            "floor", F.greatest("floor", F.lit(self.reach(options)))
        )
        rows, queries = (
            df.withColumn("cell", F.explode(self._cells(options.seed)))
            for df in (rows, queries)
        )
        cell_key = ["dimensions", "cell"]
        num_shards = F.greatest(
            F.ceil(F.count("*") / options.shard_rows),
            F.lit(1 if self.bits else _MIN_SHARDS),
        )
        block_counts = queries.groupBy(cell_key).agg(
            F.ceil(F.count("*") / options.block_queries).alias("blocks")
        )
        partition_counts = materialize(
            rows.groupBy(cell_key)
            .agg(num_shards.alias("shards"))
            .join(block_counts, cell_key)
        )
        rows, queries = (
            lookup_join(df, partition_counts, cell_key, "vec_id", "inner")
            for df in (rows, queries)
        )
        index_side = rows.withColumn("shard", _hash_partition_id("shards")).withColumn(
            "block", _explode_partition_ids("blocks")
        )
        query_side = queries.withColumn(
            "block", _hash_partition_id("blocks")
        ).withColumn("shard", _explode_partition_ids("shards"))
        cell_options = (
            replace(options, recall=math.sqrt(options.recall)) if self.bits else options
        )

        def search_shard(shard: pa.Table, query_block: pa.Table) -> pa.Table:
            if not len(shard) or not len(query_block):
                return _RESULT_SCHEMA.empty_table()
            forest = Forest(
                shard["vec_id"].to_numpy(),
                _rescale_embeddings(shard["embedding"].combine_chunks()),
                cell_options,
            )
            matches = _search_forest(forest, query_block, k)
            if rows_scored is not None:
                rows_scored.add(forest.rows_scored)
            return matches

        # toDF assigns new column ids, avoiding ambiguous references when both sides come from the same table.
        grouped = [
            df.toDF(*df.columns).groupBy(*cell_key, "shard", "block")
            for df in (index_side, query_side)
        ]
        return (
            grouped[0]
            .cogroup(grouped[1])
            .applyInArrow(search_shard, "query_id BIGINT, vec_id BIGINT, score DOUBLE")
        )

    def _cells(self, seed: int) -> Column:
        """Return a vector's cell id for each route: the route index in the high bits, followed by the hash prefix."""
        num_routes, num_bits = self.routes, self.bits

        @F.arrow_udf("ARRAY<BIGINT>")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            lengths = pc.list_value_length(embeddings).to_numpy()
            cells = np.empty((len(lengths), num_routes), np.int64)
            for length in np.unique(lengths):
                planes = np.random.default_rng([seed, num_routes]).standard_normal(
                    (length, num_routes * num_bits)
                )
                sign_bits = (
                    _rescale_embeddings(embeddings.filter(lengths == length)) @ planes
                    > 0
                ).reshape(-1, num_routes, num_bits)
                cells[lengths == length] = np.arange(
                    num_routes
                ) << num_bits | sign_bits @ (1 << np.arange(num_bits))
            return to_list_array(cells.ravel(), np.full(len(cells), num_routes))

        return (
            assign_cells("embedding")
            if num_bits
            else F.array(F.hash("dimensions").cast("long"))
        )


def _select_valid_vectors(df: DataFrame) -> DataFrame:
    is_finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    valid_df = df.filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    by_id = valid_df.groupBy(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("dimensions"),
    )
    return by_id.agg(F.min("embedding").alias("embedding"))


def _select_top_k(matches: DataFrame, k: int) -> DataFrame:
    distinct_matches = matches.groupBy("query_id", "vec_id").agg(
        F.max("score").alias("score")
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return distinct_matches.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def _hash_partition_id(num_partitions_col: str) -> Column:
    return F.pmod(F.xxhash64("vec_id"), num_partitions_col)


def _explode_partition_ids(num_partitions_col: str) -> Column:
    return F.expr(f"explode(sequence(0L, {num_partitions_col} - 1))")


def _search_forest(forest: Forest, query_block: pa.Table, k: int) -> pa.Table:
    query_ids = query_block["vec_id"].to_numpy()
    queries = _rescale_embeddings(query_block["embedding"].combine_chunks())
    search_args = zip(
        queries, forest.label(queries), query_ids, query_block["floor"].to_numpy()
    )
    neighbour_ids, scores = zip(
        *(
            forest.search(query, keys, query_id, k, min_score)
            for query, keys, query_id, min_score in search_args
        )
    )
    columns = (
        np.repeat(query_ids, list(map(len, neighbour_ids))),
        np.concatenate(neighbour_ids),
        np.concatenate(scores),
    )
    return pa.table(list(columns), schema=_RESULT_SCHEMA)


def _rescale_embeddings(embeddings: pa.Array) -> np.ndarray:
    """Stack vectors of equal dimension, scaling each by a power of two to prevent overflow without changing cosines."""
    vectors = (
        embeddings.flatten().to_numpy().astype(np.float64).reshape(len(embeddings), -1)
    )
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
