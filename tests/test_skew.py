"""Tests that skew-aware operators match naive implementations and distribute a hot key's rows across tasks."""

from __future__ import annotations

import random
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, get_physical_plan, rows
from tidemark.operators.running import (
    SLICE_COLUMN,
    RunningAggregate,
    hot_key_slices,
    with_running_aggregates,
)
from tidemark.operators.skew import find_hot_keys, lookup_join, repartition_if_small
from tidemark.operators.timelines import as_of_join, build_state_periods
from tidemark.session import create_local_df


@pytest.fixture
def facts(spark):
    """Return a skewed DataFrame in which two thirds of the rows have key 0."""
    return spark.range(0, 6000, 1, 4).selectExpr(
        "id", "CASE WHEN id < 4000 THEN 0 WHEN id < 5990 THEN id END AS key"
    )


def largest_partition_share(df, partition_col) -> float:
    sizes = [size for _, size in df.groupBy(partition_col).count().collect()]
    return max(sizes) / sum(sizes)


def test_only_hot_keys_are_reported(facts):
    assert list(find_hot_keys(facts, ["key"]).values()) == [
        pytest.approx(4000, rel=0.05)
    ]
    assert find_hot_keys(facts, ["id"]) == {}
    assert find_hot_keys(facts.limit(0), ["key"]) == {}


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, as_if_large, facts, how):
    lookup_df = spark.range(5000).selectExpr("id AS key", "-id AS value")
    assert rows(lookup_join(facts, lookup_df, ["key"], "id", how)) == rows(
        facts.join(lookup_df, "key", how)
    )


def test_salted_join_balances_partitions(spark, as_if_large, facts):
    joined_df = lookup_join(
        facts, spark.range(5000).toDF("key"), ["key"], "id", "inner"
    )
    assert largest_partition_share(joined_df, F.spark_partition_id()) < 0.45


def test_salted_join_distributes_duplicate_rows_across_partitions(spark, as_if_large):
    duplicates_df = spark.range(0, 6400, 1, 64).selectExpr(
        "least(id, 0) AS key", "'same' AS text"
    )
    joined_df = lookup_join(
        duplicates_df, spark.range(5).toDF("key"), ["key"], "text", "inner"
    )
    assert largest_partition_share(joined_df, F.spark_partition_id()) < 0.45


def test_small_lookup_is_broadcast_without_salting(spark, facts):
    plan = get_physical_plan(
        lookup_join(facts, spark.range(10).toDF("key"), ["key"], "id")
    )
    assert "BroadcastHashJoin" in plan
    assert "_salt" not in plan


def test_repartitions_only_when_input_has_too_few_files(spark, facts, tmp_path):
    for num_files, expect_shuffle in ((1, True), (4, False)):
        facts.coalesce(num_files).write.parquet(str(tmp_path / str(num_files)))
        result_df = repartition_if_small(
            spark.read.parquet(str(tmp_path / str(num_files))), "id"
        )
        assert ("Exchange" in get_physical_plan(result_df)) == expect_shuffle


def test_running_aggregates_span_hot_key_slices(facts):
    hot_key_df = facts.filter("key = 0")
    sliced_df = hot_key_df.withColumn(
        SLICE_COLUMN, hot_key_slices(hot_key_df, ["key"], ["id"])
    )
    id_col = F.col("id")
    result_df = with_running_aggregates(
        sliced_df,
        ["key"],
        ["id"],
        below=RunningAggregate("sum", id_col),
        above=RunningAggregate("min", id_col, "after"),
    )
    assert largest_partition_share(sliced_df, SLICE_COLUMN) < 0.45
    assert rows(result_df, "id", "below", "above") == [
        (n, n * (n - 1) // 2, n + 1 if n < 3999 else None) for n in range(4000)
    ]


def test_state_periods_match_sequential_reference(spark, as_if_large):
    rng = random.Random(7)
    states = [("hot", ts, rng.choice([None, "", "a"])) for ts in range(300)]
    states += [("steady", ts, "a") for ts in range(300)]
    states += [("cold", 1, None), ("cold", 5, None), ("cold", 9, "b")]
    expected = []
    for key, changes in groupby(states, key=lambda state: state[0]):
        period_starts = [
            next(run) for _, run in groupby(changes, key=lambda state: state[2])
        ]
        end_times = [ts for _, ts, _ in period_starts[1:]] + [None]
        expected += [
            (key, n, value, ts, end)
            for n, ((_, ts, value), end) in enumerate(zip(period_starts, end_times), 1)
        ]
    periods_df = build_state_periods(
        create_local_df(spark, states, "key STRING, stamp BIGINT, value STRING"),
        "key",
        "stamp",
        ["value"],
    )
    assert rows(periods_df) == sorted(expected)


def test_as_of_join_matches_brute_force_reference(spark, as_if_large):
    rng = random.Random(3)
    events = [
        (rng.choice("hhhc"), event_no, timestamp_at(rng.randrange(2, 30)))
        for event_no in range(60)
    ]
    probes = [
        (
            rng.choice("hhhhcn"),
            probe_no,
            timestamp_at(rng.choice([10, rng.randrange(32)])),
        )
        for probe_no in range(400)
    ]
    expected = []
    for key, probe_no, probe_time in probes:
        candidates = [
            (event_time, -event_no)
            for event_key, event_no, event_time in events
            if event_key == key
        ]
        prior_events = [
            candidate for candidate in candidates if candidate[0] <= probe_time
        ]
        expected.append(
            (
                probe_no,
                -max(prior_events)[1] if prior_events else None,
                len(candidates) - len(prior_events),
            )
        )
    schema = "key STRING, number INT, time TIMESTAMP_NTZ"
    joined_df = as_of_join(
        create_local_df(spark, probes, schema),
        create_local_df(spark, events, schema),
        "key",
        "time",
        "time",
    )
    assert rows(joined_df, "number", "event.number", "later_events") == expected
