"""Tests for global row numbering, batch assignment and the ledger built on them."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support import timestamp_at, make_change, make_feed_df, rows
from tidemark.crm import FILES, LINKS
from tidemark.functions.stamps import MAX_EPOCH_MS, to_iso_text
from tidemark.operators import ledger
from tidemark.operators.cursor import Cursor, advance_cursor, summarize_outcomes
from tidemark.operators.incremental import filter_after_cursor, order_by_cursor
from tidemark.operators.ordering import assign_batches, number_rows, preview_first_n
from tidemark.operators.validation import validate_required
from tidemark.session import create_local_df


@pytest.mark.parametrize("partitions", [1, 7])
def test_row_numbers_follow_sort_order_regardless_of_partitioning(
    spark, as_if_large, partitions
):
    unsorted_df = spark.range(0, 500, 1, partitions).selectExpr(
        "nullif(pmod(id * 37, 500), 0) AS value"
    )
    numbered, last_number = number_rows(unsorted_df, ["value"], "number")
    assert rows(numbered) == [(value or None, value + 1) for value in range(500)]
    assert last_number == 500


def test_skewed_sort_key_is_distributed_across_tasks(spark, as_if_large):
    numbered = number_rows(
        spark.range(0, 4000, 1, 8).selectExpr("'same' AS value"), ["value"], "number"
    ).rows
    assert rows(numbered, "number") == [(number,) for number in range(1, 4001)]
    assert (
        max(
            row_count
            for _, row_count in numbered.groupBy(F.input_file_name()).count().collect()
        )
        <= 1500
    )


def test_empty_input_yields_no_batches(spark):
    batched, count = assign_batches(spark.range(0), ["id"], 3)
    assert (rows(batched), count) == ([], 0)


@pytest.mark.parametrize("size", [0, -1, 2.5])
def test_batch_size_must_be_positive(spark, size):
    with pytest.raises(ValueError, match="positive"):
        assign_batches(spark.range(1), ["id"], size)


def test_changes_are_ordered_by_timestamp_then_key_then_arrival(spark):
    feed = make_feed_df(
        spark,
        LINKS,
        make_change("b", 1),
        make_change("a", 2),
        make_change("B", 1),
        make_change(None, 1),
        make_change("b", 1),
    )
    assert rows(order_by_cursor(feed, LINKS), "record_no", "arrival_no") == [
        (1, 4),
        (2, 3),
        (3, 1),
        (4, 5),
        (5, 2),
    ]
    assert rows(preview_first_n(feed, LINKS.order, ["arrival_no"], n=2)) == [
        (1, 4),
        (2, 3),
    ]


@pytest.mark.parametrize(
    "stamp",
    [
        "millis",
        "timestamp_millis(millis)",
        "timestampadd(MILLISECOND, millis, TIMESTAMP_NTZ '1970-01-01')",
    ],
)
def test_cursor_is_exclusive_for_every_timestamp_type(spark, stamp):
    feed = make_feed_df(
        spark, LINKS, *(make_change(f"L{step}", step) for step in (4, 5, 6, 7, None))
    )
    timestamped_df = feed.selectExpr("id", "system_modstamp AS millis").selectExpr(
        "id", f"{stamp} AS stamp"
    )
    assert rows(
        filter_after_cursor(timestamped_df, "stamp", timestamp_at(5)), "id"
    ) == [("L6",), ("L7",)]
    assert rows(
        filter_after_cursor(
            timestamped_df, "stamp", timestamp_at(7) - timedelta(microseconds=1)
        ),
        "id",
    ) == [("L7",)]


def test_skip_reason_lists_every_missing_field(spark):
    records = [("L1", "D1", 0), (" ", "D1", 1), ("L1", "", 1), (None, None, None)]
    changes = create_local_df(
        spark, records, "id STRING, content_document_id STRING, system_modstamp BIGINT"
    )
    assert [
        row.skip_reason
        for row in validate_required(changes, LINKS.required, [LINKS.stamp]).collect()
    ] == [
        None,
        None,
        "Skipped: No ContentDocumentId.",
        "Skipped: No Id. No ContentDocumentId. No SystemModstamp.",
    ]


def test_ledger_assigns_batches_and_marks_only_partial_batch_as_final(spark):
    feed = make_feed_df(
        spark,
        LINKS,
        make_change("", 1),
        *(make_change("L", step) for step in range(1, 6)),
    )
    outcomes = ledger.validate_changes(feed, LINKS)
    assert rows(
        ledger.build_ledger(outcomes, LINKS, 2), "batch_no", "batch_stamp", "status"
    ) == [
        (None, None, "Not Attempted (Missing Data)"),
        *[(1, to_iso_text(timestamp_at(2)), "Success (Batched)")] * 2,
        *[(2, to_iso_text(timestamp_at(4)), "Success (Batched)")] * 2,
        (3, to_iso_text(timestamp_at(5)), "Success (Batched - Final)"),
    ]
    assert ("Success (Batched - Final)",) not in rows(
        ledger.build_ledger(outcomes, LINKS, 5), "status"
    )


def test_batches_without_valid_timestamp_are_marked_skipped(spark):
    feed = make_feed_df(
        spark,
        FILES,
        make_change("V", 1),
        *[make_change("V", None, system_modstamp=MAX_EPOCH_MS + 1)] * 4,
    )
    outcomes = feed.selectExpr("*", "string(NULL) AS status", "string(NULL) AS error")
    assert rows(
        ledger.build_ledger(outcomes, FILES, 2).select("batch_no", "status").distinct()
    ) == [
        (1, "Success (Batched)"),
        (2, "Skipped (No valid timestamp in batch)"),
        (3, "Skipped (No valid timestamp in final batch)"),
    ]


@pytest.mark.parametrize(
    ("policy", "previous", "expected"),
    [
        ("skip", Cursor(), Cursor(timestamp_at(3), "D")),
        ("hold", Cursor(), Cursor(timestamp_at(1), "a")),
        ("skip", Cursor(timestamp_at(8), "z"), Cursor(timestamp_at(8), "z")),
    ],
)
def test_cursor_follows_error_policy_and_is_monotonic(
    spark, policy, previous, expected
):
    step_by_id = {"missing": 0, "a": 1, "b": 2, "failed": 2, "c": 3, "D": 3}
    feed = make_feed_df(
        spark, FILES, *(make_change(id_, step) for id_, step in step_by_id.items())
    )
    id_by_status = {ledger.MISSING_DATA: "missing", ledger.DOWNLOAD_FAILED: "failed"}
    outcomes = ledger.add_status(
        feed,
        {
            status: F.when(F.col("id") == id_, "why")
            for status, id_ in id_by_status.items()
        },
    )
    assert (
        advance_cursor(
            outcomes, summarize_outcomes(outcomes, FILES), FILES, previous, policy
        )
        == expected
    )
