"""Tests that check approximate aggregates against exact results and predictions against held-out data."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from datetime import date, datetime, timedelta
from statistics import mean

import pytest
from pyspark.sql import functions as F

from tests.support import make_change, data_dir, connect_duckdb, make_feed_df, rows
from tidemark.crm import LINKS
from tidemark.queries import audits, feeds
from tidemark.queries.common_sql import IS_VALID_CHANGE
from tidemark.reports.forecasts import forecast_daily_volume, score_download_risk
from tidemark.session import create_local_df


@pytest.fixture(params=["sample", "awkward"])
def folder(request, awkward_dir):
    return awkward_dir if request.param == "awkward" else data_dir("sf0.1")


def test_distinct_counts_are_within_five_percent(spark, folder):
    exact_result = connect_duckdb(folder).execute(
        """SELECT coalesce(period, 'all'), count(*), count(DISTINCT nullif(id, '')),
            count(DISTINCT nullif(content_document_id, '')), count(DISTINCT nullif(linked_entity_id, ''))
        FROM (SELECT *, strftime(received_at, '%Y-%m') AS period FROM link_feed) GROUP BY ROLLUP (period) ORDER BY 1"""
    )
    for approx, exact in zip(
        rows(feeds.approx_feed_cardinality(spark, folder)),
        exact_result.fetchall(),
        strict=True,
    ):
        assert approx[:2] == exact[:2]
        assert approx[2:] == pytest.approx(exact[2:], rel=0.05)


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, folder):
    lags = {}
    for feed in ("link", "version"):
        monthly_lags = connect_duckdb(folder).execute(
            f"""SELECT date_trunc('month', received_at)::DATE, list(epoch_us(received_at) // 1000 - system_modstamp)
            FROM {feed}_feed WHERE {IS_VALID_CHANGE} GROUP BY 1"""
        )
        lags |= {
            (feed, month): sorted(values) for month, values in monthly_lags.fetchall()
        }
    for feed, month, count, max_lag, *percentiles in rows(
        feeds.approx_arrival_lag(spark, folder)
    ):
        exact_lags = lags.pop((feed, month))
        assert (count, max_lag) == (len(exact_lags), exact_lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            ranks = range(
                bisect_left(exact_lags, lag) + 1, bisect_right(exact_lags, lag) + 1
            )
            assert any(
                abs(rank - quantile * count) <= 0.002 * count + 1 for rank in ranks
            )
    assert not lags


def test_hot_keys_include_all_frequent_keys_and_no_rare_keys(spark, folder):
    conn = connect_duckdb(folder)
    [(total,)] = conn.execute("SELECT count(*) FROM link_feed").fetchall()
    counts = conn.execute(
        """SELECT name, value, count(*) FROM (UNPIVOT link_feed ON id, content_document_id, linked_entity_id)
        WHERE value <> '' GROUP BY ALL"""
    )
    exact_counts = {(name, value): count for name, value, count in counts.fetchall()}
    approx_counts = {
        (name, value): count
        for name, value, count in rows(feeds.approx_hot_keys(spark, folder))
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.002 * total
    } <= approx_counts.keys()
    for key, estimate in approx_counts.items():
        assert exact_counts[key] >= 0.001 * total
        assert abs(estimate - exact_counts[key]) <= 0.001 * total


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_forecast_error_is_comparable_to_weekday_mean_baseline(spark, scale):
    daily_counts_sql = (
        "SELECT received_at::DATE, count(DISTINCT arrival_no) FROM link_feed GROUP BY 1"
    )
    counts = dict(connect_duckdb(data_dir(scale)).execute(daily_counts_sql).fetchall())
    days = [max(counts) - timedelta(days=offset) for offset in reversed(range(84))]
    forecast = rows(feeds.forecast_daily_changes(spark, data_dir(scale)))
    assert [row[:2] for row in forecast] == [
        (day, counts.get(day, 0)) for day in days[56:]
    ]

    baseline = {
        weekday: mean(
            counts.get(day, 0) for day in days[:56] if day.weekday() == weekday
        )
        for weekday in range(7)
    }
    baseline_mae = mean(
        abs(actual - baseline[day.weekday()]) for day, actual, _ in forecast
    )
    assert (
        mean(abs(actual - predicted) for _, actual, predicted in forecast)
        <= 1.25 * baseline_mae
    )


def test_forecast_ignores_volume_spikes_and_held_out_days(spark):
    mondays = [datetime(2025, 1, 6) + timedelta(weeks=week) for week in range(9)]
    volumes = [20, 20, 20, 900, 20, 20, 20, 20, 500]
    feed_df = make_feed_df(
        spark,
        LINKS,
        *(
            make_change("a", 1, received_at=day)
            for day, n in zip(mondays, volumes)
            for _ in range(n)
        ),
    )
    sunday, monday = rows(forecast_daily_volume(feed_df, LINKS, horizon_days=2))
    assert sunday == (date(2025, 3, 2), 0, 0)
    assert monday == (date(2025, 3, 3), 500, pytest.approx(20, abs=4))


def test_forecast_handles_short_or_empty_feed(spark):
    assert rows(
        forecast_daily_volume(make_feed_df(spark, LINKS, make_change("a", 1)), LINKS)
    ) == [(date(2025, 1, 1), 1, 0)]
    assert rows(forecast_daily_volume(make_feed_df(spark, LINKS), LINKS)) == []


def test_download_scores_rank_held_out_failures_above_successes(spark):
    predictions = rows(audits.predict_download_failures(spark, data_dir("sf0.1")))
    labels = connect_duckdb(data_dir("sf0.1")).execute(
        """SELECT id, coalesce(http_status, 404) >= 400
        FROM version_replica LEFT JOIN file_payloads USING (version_data_url)
        WHERE version_data_url <> ''
            AND system_modstamp > (
                SELECT last_system_modstamp FROM sync_state WHERE state_name = 'ContentVersionSync')"""
    )
    assert [row[:2] for row in predictions] == sorted(labels.fetchall())
    successes = sorted(score for _, failed, score in predictions if not failed)
    doubled_ranks = [
        bisect_left(successes, score) + bisect_right(successes, score)
        for _, failed, score in predictions
        if failed
    ]
    assert mean(doubled_ranks) / 2 / len(successes) >= 0.7


def test_download_scores_handle_edge_cases_without_label_leakage(spark):
    schema = "id INT, content_location STRING, is_deleted BOOLEAN, content_size INT, failed BOOLEAN"
    train_df = create_local_df(
        spark, [(0, "E", False, 10, True), (0, "S", False, 10, False)] * 50, schema
    )
    pending_df = create_local_df(
        spark,
        [
            (1, "S", None, -5, True),
            (2, None, True, None, True),
            (3, "E", False, 2**31 - 1, False),
        ],
        schema,
    )
    scores = rows(score_download_risk(train_df, pending_df), "id", "failure_score")
    assert 0 < scores[0][1] < scores[1][1] < scores[2][1] < 1
    flipped_df = pending_df.withColumn("failed", ~F.col("failed"))
    assert (
        rows(
            score_download_risk(train_df.repartition(3), flipped_df),
            "id",
            "failure_score",
        )
        == scores
    )
    assert (
        rows(score_download_risk(train_df.limit(0), pending_df), "failure_score")
        == [(0.5,)] * 3
    )
