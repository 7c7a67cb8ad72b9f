"""Tests that job results stay correct when every write task fails after its side effects and is retried."""

from __future__ import annotations

import pytest

from tests.support import (
    assert_matches_sql,
    timestamp_at,
    data_dir,
    fail_first_task_attempts,
    rows,
)
from tidemark.queries import contacts, contacts_sql, feeds, feeds_sql, syncs, syncs_sql


@pytest.fixture(autouse=True)
def lost_tasks(spark, monkeypatch):
    fail_first_task_attempts(spark, monkeypatch)


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        pytest.param(
            syncs.sync_files_summary,
            syncs_sql.SYNC_FILES_SUMMARY,
            id="copies and counts",
        ),
        pytest.param(
            feeds.export_ordered_changes,
            feeds_sql.EXPORT_ORDERED_CHANGES,
            id="numbers and chunks",
        ),
        pytest.param(
            contacts.resolve_merged_contacts,
            contacts_sql.RESOLVE_MERGED_CONTACTS,
            id="loops",
        ),
    ],
)
def test_task_retries_do_not_change_results(spark, query, sql):
    assert_matches_sql(query(spark, data_dir("sf0.001")), sql, data_dir("sf0.001"))
