"""Tests for physical plan properties that determine performance at scale."""

from __future__ import annotations

import re

import pytest

from tests.support import timestamp_at, data_dir, get_physical_plan
from tidemark.crm import LINKS, VERSIONS
from tidemark.operators.incremental import scan_incremental
from tidemark.operators.merge import merge_newer_wins
from tidemark.operators.skew import repartition_if_single_partition
from tidemark.operators.validation import get_latest_changes
from tidemark.queries import audits, contacts, feeds
from tidemark.queries.dataset import CONTACT_TABLE, Dataset
from tidemark.sources.csv_reader import scan_csv


@pytest.fixture
def data(spark):
    return Dataset(spark, data_dir("sf0.001"))


def test_incremental_scan_pushes_down_cursor_filter_and_prunes_columns(data):
    plan = get_physical_plan(
        scan_incremental(data.feed(VERSIONS), ["id"], VERSIONS.stamp, timestamp_at(0))
    )
    assert "GreaterThan(system_modstamp,1735689600000)" in plan
    assert "ReadSchema: struct<id:string,system_modstamp:bigint>" in plan


def test_merge_pre_aggregates_changes_and_shuffles_each_side_once(data):
    plan = get_physical_plan(
        merge_newer_wins(
            data.table("link_replica"),
            get_latest_changes(data.feed(LINKS), LINKS),
            "id",
            LINKS.stamp,
        )
    )
    assert plan.count("Exchange") == 2
    assert "partial_min_by" in plan


def test_repartitions_only_single_partition_feeds_large_enough_to_split(spark, data):
    tiny_df = data.feed(LINKS)
    single_partition_df = Dataset(spark, data_dir("sf0.1")).feed(LINKS)
    large_df = spark.range(10**9).toDF(LINKS.arrival)
    is_repartitioned = [
        "Exchange"
        in get_physical_plan(repartition_if_single_partition(feed, LINKS.arrival))
        for feed in (tiny_df, single_partition_df, large_df)
    ]
    assert is_repartitioned == [False, True, False]


def test_filter_on_cells_does_not_reparse_records(spark, data, tmp_path):
    (tmp_path / "a.csv").write_text("id\na\n")
    conformed = scan_csv(spark, str(tmp_path)).conformed(data.specs[CONTACT_TABLE])
    assert (
        get_physical_plan(conformed.filter("cells[1] = '0' OR cells[2] = 'x'")).count(
            "regexp_extract_all"
        )
        == 2
    )


@pytest.mark.parametrize(
    "query",
    [
        audits.duplicate_stored_objects,
        audits.audit_version_urls,
        audits.audit_object_store,
    ],
)
def test_store_audits_do_not_shuffle_bodies(spark, as_if_large, data, query):
    plan = spark._jvm.PythonSQLUtils.explainString(
        query(spark, data.folder)._jdf.queryExecution(), "formatted"
    )
    exchange_inputs = re.findall(r"Exchange\nInput \[\d+\]: (.*)", plan)
    assert exchange_inputs
    assert not any("body#" in columns for columns in exchange_inputs)


@pytest.mark.parametrize(
    "query",
    [
        audits.account_file_usage,
        audits.name_objects,
        audits.version_at_link_time,
        contacts.check_contact_constraints,
        contacts.coerce_contact_cells,
        feeds.find_missed_changes,
        feeds.normalize_stamps,
    ],
)
def test_reports_avoid_python_udfs_cross_joins_and_single_partition_stages(
    spark, as_if_large, data, query
):
    assert not re.search(
        "Python|Arrow|Cartesian|NestedLoop|SinglePartition",
        get_physical_plan(query(spark, data.folder)),
    )
