"""Tests for parsing changes from recorded API pages. All responses, including malformed ones, are synthetic."""

from __future__ import annotations

import json

from tests.support import rows
from tidemark.crm import LINKS
from tidemark.session import create_local_df
from tidemark.sources.recorded_pages import (
    parse_recorded_changes,
    select_valid_responses,
)
from tidemark.sources.tables import Journal

SCHEMA = "response_no BIGINT, object_name STRING, query_no BIGINT, page_no INT, http_status INT, body STRING"


def page(done: bool, *ids: str) -> str:
    return json.dumps(
        {"done": done, "records": [{"Id": id_, "SystemModstamp": 5} for id_ in ids]}
    )


def test_keeps_first_valid_response_per_page_and_quarantines_incomplete_queries(
    spark, tmp_path
):
    missing_page = [(1, 1, 200, page(False, "lost")), (1, 3, 200, page(True, "lost"))]
    duplicate_page = [
        (2, 2, 200, page(True, "c")),
        (2, 1, 200, page(False, "a", "b")),
        (2, 1, 200, page(True, "late")),
    ]
    truncated_page = [(3, 1, 200, page(True, "cut")[:-2])]
    retried_page = [
        (4, 1, 200, page(True, "cut")[:-1]),
        (4, 1, 503, page(True, "failed")),
        (4, 1, 200, page(True, "d")),
    ]
    page_after_done = [(5, 1, 200, page(True, "e")), (5, 2, 200, page(True, "beyond"))]
    responses = [
        *missing_page,
        *duplicate_page,
        *truncated_page,
        *retried_page,
        *page_after_done,
    ]
    responses_df = create_local_df(
        spark,
        [
            (response_no, LINKS.source.name, *response)
            for response_no, response in enumerate(responses)
        ],
        SCHEMA,
    )
    quarantine = Journal(spark, str(tmp_path))

    changes_df = parse_recorded_changes(
        responses_df, select_valid_responses(responses_df, quarantine), LINKS
    )

    assert rows(
        changes_df, "query_no", "page_no", "record_no", "id", "system_modstamp"
    ) == [
        (2, 1, 1, "a", 5),
        (2, 1, 2, "b", 5),
        (2, 2, 1, "c", 5),
        (4, 1, 1, "d", 5),
        (5, 1, 1, "e", 5),
    ]
    assert rows(quarantine.entries(), "query_no", "last_page", "whole_pages") == [
        (1, 3, 2),
        (3, None, 0),
    ]
