"""Tests for joins and prefilters that avoid shuffling unmatched rows."""

from __future__ import annotations

from tests.support import rows, shuffled_columns
from tidemark.operators import sparse
from tidemark.operators.sparse import prefilter_by_keys, sparse_join


def test_prefilter_keeps_all_matches_with_few_false_positives(spark, as_if_large):
    filtered_df = prefilter_by_keys(
        spark.range(20_000),
        spark.range(0, 20_000, 20).selectExpr("INT(id) AS id"),
        ["id"],
    )
    assert not shuffled_columns(filtered_df)
    assert (
        filtered_df.filter("id % 20 = 0").count() == 1000 and filtered_df.count() < 1250
    )


def test_sparse_join_matches_left_join_even_when_filter_is_saturated(
    spark, as_if_large, monkeypatch
):
    left_df = spark.range(3000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id END AS key"
    )
    lookup_df = spark.range(0, 3000, 7).selectExpr("id AS key", "-id AS value")
    expected = rows(left_df.join(lookup_df, "key", "left"), "id", "value")
    assert (
        rows(sparse_join(left_df, lookup_df, ["key"], "id"), "id", "value") == expected
    )
    monkeypatch.setattr(sparse, "_MAX_WORDS", 1)
    assert (
        rows(sparse_join(left_df, lookup_df, ["key"], "id"), "id", "value") == expected
    )
