import numpy as np
import pytest

from tests.llm.support import with_conflicting_columns
from tests.support import data_dir, rows
from tidemark.llm.neighbours import Forest, ForestOptions, nearest_neighbours
from tidemark.llm.queries import read_table, similar_embeddings
from tidemark.session import create_local_df


def embeddings(spark, records):
    return create_local_df(spark, records, "vec_id BIGINT, embedding ARRAY<DOUBLE>")


def cosine_similarities(vectors: np.ndarray, row: int) -> np.ndarray:
    scores = (
        vectors
        @ vectors[row]
        / np.linalg.norm(vectors, axis=1)
        / np.linalg.norm(vectors[row])
    )
    scores[row] = -np.inf
    return scores


def test_recall_against_brute_force_with_exact_scores(spark):
    ids, vectors = map(
        np.array,
        zip(
            *rows(
                read_table(spark, data_dir("sf0.1"), "embeddings"),
                "vec_id",
                "embedding",
            )
        ),
    )
    result = rows(similar_embeddings(spark, data_dir("sf0.1")))
    hits = []
    for row in np.flatnonzero(ids % 50 == 0):
        _, ranks, neighbour_ids, scores = zip(
            *(record for record in result if record[0] == ids[row])
        )
        exact_scores = cosine_similarities(vectors, row)
        assert ranks == (1, 2, 3, 4, 5) and list(scores) == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            exact_scores[np.searchsorted(ids, neighbour_ids)], abs=1e-14
        )
        hits += list(np.isin(ids[np.argsort(-exact_scores)[:5]], neighbour_ids))
    assert len(hits) == len(result) and np.mean(hits) >= 0.9


@pytest.mark.parametrize("spread, most_scored", [(0.3, 0.02), (100.0, 0.6)])
def test_forest_maintains_recall_and_prunes_candidates_on_clustered_data(
    spread, most_scored
):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(400, 48)), 20, axis=0) + spread * rng.normal(
        size=(8000, 48)
    )
    forest = Forest(np.arange(8000), vectors, ForestOptions())
    query_ids = range(0, 8000, 80)
    neighbour_ids = [
        forest.search(vectors[row], keys, row, 5)[0]
        for row, keys in zip(query_ids, forest.label(vectors[query_ids]))
    ]
    assert (
        np.mean(
            [
                np.isin(np.argsort(-cosine_similarities(vectors, row))[:5], ids)
                for row, ids in zip(query_ids, neighbour_ids)
            ]
        )
        >= 0.93
    )
    assert forest.rows_scored < most_scored * 8000 * len(query_ids)


@pytest.mark.parametrize(
    "spread, block_queries", [(0.3, 8192), (0.45, 8192), (0.45, 10)]
)
def test_search_prunes_candidates_across_shards_on_clustered_data(
    spark, spread, block_queries
):
    rng = np.random.default_rng(0)
    vectors = np.repeat(rng.normal(size=(400, 48)), 20, axis=0) + spread * rng.normal(
        size=(8000, 48)
    )
    vectors_df = embeddings(spark, enumerate(vectors.tolist()))
    rows_scored = spark.sparkContext.accumulator(0)
    options = ForestOptions(block_queries=block_queries)
    query_ids = range(0, 8000, 50)
    result = nearest_neighbours(
        vectors_df, vectors_df.filter("vec_id % 50 = 0"), 5, options, rows_scored
    )
    actual = set(rows(result, "query_id", "vec_id"))
    expected = {
        (row, neighbour)
        for row in query_ids
        for neighbour in np.argsort(-cosine_similarities(vectors, row))[:5]
    }
    assert len(actual) == len(expected) and len(actual & expected) >= 0.95 * len(
        expected
    )
    assert rows_scored.value < 0.05 * 8000 * len(query_ids)


def test_ties_are_broken_by_smallest_id_excluding_self(spark):
    vectors_df = embeddings(spark, [(id_, [1.0, 2.0, 3.0]) for id_ in range(500)])
    result = nearest_neighbours(
        vectors_df,
        vectors_df.filter("vec_id IN (1, 400)"),
        3,
        ForestOptions(block_queries=1),
    )
    expected = [(1, 1, 0), (1, 2, 2), (1, 3, 3), (400, 1, 0), (400, 2, 1), (400, 3, 2)]
    assert rows(result, "query_id", "rank", "vec_id") == expected


def test_skips_invalid_vectors_and_returns_all_candidates_when_fewer_than_k(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [1.0, -np.inf],
        [1.0, 0.0, 0.0],
    ]
    valid_vector_rows = [
        (10, [1.0, 0.0]),
        (11, [-1e300, 0.0]),
        (12, [0.0, 1e-300]),
        (12, [0.0, 1e-300]),
        (None, [1.0, 0.0]),
    ]
    vectors_df = with_conflicting_columns(
        embeddings(spark, [*enumerate(invalid_vectors), *valid_vector_rows]),
        "score",
        "rank",
        "shard",
    )
    assert rows(
        nearest_neighbours(vectors_df, vectors_df.filter("vec_id <= 10"), 5)
    ) == [(10, 1, 12, 0.0), (10, 2, 11, -1.0)]
    assert rows(nearest_neighbours(vectors_df.limit(0), vectors_df, 5)) == []
    assert rows(nearest_neighbours(vectors_df, vectors_df.limit(0), 5)) == []
