"""Tests for reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date, datetime

from tests.support import timestamp_at, make_change, make_feed_df, rows, make_table_df
from tidemark.crm import LINK_TABLE, LINKS, VERSION_TABLE
from tidemark.functions.stamps import to_epoch_ms
from tidemark.reports import drift, feeds, files, links
from tidemark.session import create_local_df


def test_account_usage_deduplicates_documents_across_direct_and_contact_links(spark):
    contacts = [
        ("C1", "A1", None),
        ("", "A1", False),
        ("C2", "A1", True),
        ("C3", "A2", False),
    ]
    link_pairs = [("A1", "D1"), ("C1", "D1"), ("", "D2"), ("C2", "D3")]
    base_version = {
        "content_document_id": "D1",
        "is_latest": True,
        "object_url": "at/it",
    }
    versions = [
        {**base_version, "id": "V1", "content_size": 100},
        {
            **base_version,
            "id": "V2",
            "content_size": 7,
            "system_modstamp": timestamp_at(1),
        },
    ]
    usage_df = links.summarize_account_usage(
        make_table_df(
            spark,
            LINK_TABLE.schema,
            [
                {"linked_entity_id": entity_id, "content_document_id": document_id}
                for entity_id, document_id in link_pairs
            ],
        ),
        make_table_df(spark, VERSION_TABLE.schema, versions),
        create_local_df(
            spark, contacts, "id STRING, account_id STRING, is_deleted BOOLEAN"
        ),
    )
    assert rows(usage_df) == [("A1", 2, 2, 7, 1), ("A2", 1, 0, 0, 0)]


def test_late_change_at_or_before_cursor_is_reported_as_missed(spark):
    second_poll_time = datetime(2025, 1, 1, 1, 25)
    late_changes = [
        make_change(id_, step, received_at=second_poll_time)
        for id_, step in [("a", 4), ("b", 5), ("c", 6)]
    ]
    missed_df = feeds.missed_changes(
        make_feed_df(spark, LINKS, make_change("a", 5), *late_changes),
        LINKS,
        timestamp_at(0),
        poll_minute=25,
    )
    assert rows(missed_df, "id", "poll_time", "cursor_time", "superseded") == [
        ("a", second_poll_time, timestamp_at(5), True),
        ("b", second_poll_time, timestamp_at(5), False),
    ]


def test_month_end_counts_reflect_deletes_and_undeletes(spark):
    def make_change_in_month(id_, month, is_deleted):
        return make_change(
            id_,
            None,
            system_modstamp=to_epoch_ms(datetime(2025, month, 1)),
            is_deleted=is_deleted,
        )

    changes = [
        make_change_in_month("a", 1, None),
        make_change_in_month("b", 1, False),
        make_change_in_month("a", 2, True),
        make_change_in_month("a", 5, False),
    ]
    assert rows(
        feeds.compute_month_end_counts(make_feed_df(spark, LINKS, *changes), LINKS)
    ) == [
        (date(2025, 1, 1), 2, 0, 2),
        (date(2025, 2, 1), 1, 1, 0),
        (date(2025, 5, 1), 2, 0, 0),
    ]


def test_later_batches_advance_cursor_past_failed_batch(spark):
    feed_df = make_feed_df(
        spark,
        LINKS,
        *(
            make_change(id_, step)
            for step, id_ in enumerate(["long", "a", "long", "b"], 1)
        ),
    )
    assert rows(
        feeds.simulate_batch_outcomes(feed_df, LINKS, timestamp_at(0), {"id": 3}, 1),
        "batch_no",
        "status",
        "cursor_after",
    ) == [
        (1, "Failed (Batched)", timestamp_at(0)),
        (2, "Success (Batched)", timestamp_at(2)),
        (3, "Failed (Batched)", timestamp_at(2)),
        (4, "Success (Batched)", timestamp_at(4)),
    ]


def test_drift_report_classifies_each_mismatch_type(spark):
    timestamps_by_id = {
        "extra": timestamp_at(5),
        "unstamped": None,
        "stale": timestamp_at(4),
        "ahead": timestamp_at(6),
        "differs": timestamp_at(5),
        "same": timestamp_at(5),
    }
    table_df = make_table_df(
        spark,
        LINK_TABLE.schema,
        [
            make_change(id_, None, system_modstamp=ts)
            for id_, ts in timestamps_by_id.items()
        ],
    )
    changes = [
        make_change(id_, 5)
        for id_ in ("missing", "unstamped", "stale", "ahead", "same")
    ]
    feed_df = make_feed_df(
        spark, LINKS, *changes, make_change("differs", 5, visibility="")
    )
    expected_findings = ["ahead", "differs", "extra", "missing", "stale", "unstamped"]
    assert rows(drift.find_mismatches(table_df, feed_df, LINKS), "id", "finding") == [
        (finding, finding) for finding in expected_findings
    ]


def test_detects_invalid_missing_and_duplicate_version_numbers(spark):
    versions = [
        {"content_document_id": "D1", "version_number": number}
        for number in ("1", "01", "4", "0", "x", None)
    ]
    versions.append(
        {"content_document_id": "whole", "version_number": "1", "is_latest": True}
    )
    assert rows(
        files.find_broken_version_chains(
            make_table_df(spark, VERSION_TABLE.schema, versions)
        )
    ) == [("D1", 6, 0, 3, 2, 1)]
