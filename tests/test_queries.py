"""Test that every query with a reference SQL statement returns the same results as that statement."""

from __future__ import annotations

from functools import partial

import pytest

from tests.support import (
    assert_matches_sql,
    data_dir,
    force_large_input_paths,
    run_concurrently,
)
from tidemark.queries import (
    audits,
    audits_sql,
    contacts,
    contacts_sql,
    feeds,
    feeds_sql,
    syncs,
    syncs_sql,
    tables,
    tables_sql,
)

MODULES = {
    syncs: syncs_sql,
    tables: tables_sql,
    feeds: feeds_sql,
    contacts: contacts_sql,
    audits: audits_sql,
}
CASES = {
    name: (query, getattr(sql_module, name.upper()))
    for module, sql_module in MODULES.items()
    for name, query in vars(module).items()
    if callable(query) and hasattr(sql_module, name.upper())
}


def assert_query_matches_sql(spark, folder: str, name: str) -> None:
    query, sql = CASES[name]
    assert_matches_sql(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def sample_checks(request, spark):
    return run_concurrently(
        request, partial(assert_query_matches_sql, spark, data_dir("sf0.01"))
    )


@pytest.fixture(scope="module")
def awkward_checks(request, spark, awkward_dir):
    with force_large_input_paths(spark):
        return run_concurrently(
            request, partial(assert_query_matches_sql, spark, awkward_dir)
        )


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_sample_tables(sample_checks, name):
    sample_checks[name].result()


@pytest.mark.parametrize("name", CASES)
def test_query_matches_sql_on_edge_case_tables(awkward_checks, name):
    awkward_checks[name].result()
