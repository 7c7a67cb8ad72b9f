"""Validation, summary and estimation queries for the link and version change feeds."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import (
    FILES,
    ID_LENGTH,
    INITIAL_TIME,
    LINK_POLL_MINUTE,
    LINKS,
    VERSION_TABLE,
    VERSIONS,
)
from tidemark.operators.incremental import filter_after_cursor, order_by_cursor
from tidemark.operators.skew import repartition_if_small
from tidemark.plans.csv_split import export_csv, scan_chunks
from tidemark.plans.sync import LEDGER_BATCH_SIZE
from tidemark.queries.dataset import Dataset
from tidemark.reports import drift, estimates, exports, feeds, forecasts
from tidemark.sources import json_lines
from tidemark.sources.recorded_pages import (
    parse_recorded_changes,
    select_valid_responses,
)
from tidemark.specs import FeedSpec

_LINK_IDS = ("id", "linked_entity_id", "content_document_id")
_EXPORT_RECORDS = 5_000


def extract_recorded_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and return both feeds' records from fully recorded queries. Incomplete queries are quarantined."""
    data = Dataset(spark, data_dir)
    recorded_pages = data.table("crm_pages")
    responses = select_valid_responses(
        recorded_pages, data.replica.journal("incomplete_queries")
    )
    output_columns = [
        "query_no",
        "page_no",
        "record_no",
        "id",
        "content_document_id",
        "is_deleted",
        "system_modstamp",
    ]
    links, versions = (
        data.replica.journal(f"{feed.name}_extracts")
        .append(parse_recorded_changes(recorded_pages, responses, feed))
        .select(F.lit(feed.name).alias("feed"), *output_columns)
        for feed in (LINKS, VERSIONS)
    )
    return links.union(versions)


def cursor_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's sync start time and a summary of its pending changes."""
    data = Dataset(spark, data_dir)
    backlogs = [
        feeds.summarize_backlog(data.feed(feed), feed, data.cursor(feed), INITIAL_TIME)
        for feed in (LINKS, VERSIONS)
    ]
    return reduce(DataFrame.union, backlogs)


def validate_required_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return both feeds' records with missing required fields, including those no incremental sync would read."""
    return _union_feed_reports(
        Dataset(spark, data_dir), feeds.find_incomplete_records, LINKS, FILES
    )


def check_version_lengths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare string lengths in the version feed with the version table's column limits."""
    data = Dataset(spark, data_dir)
    return exports.profile_column_lengths(
        data.feed(VERSIONS), data.specs[VERSION_TABLE.name]
    )


def normalize_stamps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each JSON line's timestamp to a UTC time and a cursor string."""
    lines = repartition_if_small(Dataset(spark, data_dir).table("link_json"), "line_no")
    return json_lines.normalize_stamps(lines, LINKS)


def compact_link_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest change for each link, so that later merges read less data."""
    data = Dataset(spark, data_dir)
    return data.replica.journal("link_feed_compacted").append(
        feeds.compact_changes(data.feed(LINKS), LINKS)
    )


def export_ordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export pending link changes to CSV chunks in timestamp order, and read them back."""
    data = Dataset(spark, data_dir)
    pending = filter_after_cursor(data.feed(LINKS), LINKS.stamp, data.start(LINKS))
    manifest = export_csv(
        order_by_cursor(pending, LINKS),
        data.replica.path("changes.csv"),
        _EXPORT_RECORDS,
    )
    exported_files = data.replica.journal("exported_files").append(manifest)
    return (
        scan_chunks(exported_files)
        .rows(LINKS.order)
        .selectExpr(
            f"(chunk_no - 1) * {_EXPORT_RECORDS} + record_no AS record_no",
            "chunk_file",
            "bigint(arrival_no) AS arrival_no",
            "nullif(id, '') AS id",
            "bigint(system_modstamp) AS system_modstamp",
        )
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each linked entity's high-water mark, based on its latest link change."""
    return feeds.compute_high_water_marks(
        Dataset(spark, data_dir).feed(LINKS), LINKS, "linked_entity_id"
    )


def link_batch_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate which batches of the next link sync would commit or roll back on a target with fixed-length IDs."""
    data = Dataset(spark, data_dir)
    max_lengths = dict.fromkeys(_LINK_IDS, ID_LENGTH)
    return feeds.simulate_batch_outcomes(
        data.feed(LINKS), LINKS, data.start(LINKS), max_lengths, LEDGER_BATCH_SIZE
    )


def link_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the old and new value of each field that the next link sync would update."""
    data = Dataset(spark, data_dir)
    pending = filter_after_cursor(data.feed(LINKS), LINKS.stamp, data.start(LINKS))
    return drift.find_field_changes(data.table("link_replica"), pending, LINKS)


def reconcile_link_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links that differ between the link table and the latest source state."""
    data = Dataset(spark, data_dir)
    return drift.find_mismatches(data.table("link_replica"), data.feed(LINKS), LINKS)


def link_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an SCD Type 2 history table with the validity period of each link state."""
    data = Dataset(spark, data_dir)
    return data.replica.journal("link_history").append(
        feeds.build_history(data.feed(LINKS), LINKS)
    )


def find_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the link changes missed by hourly polling."""
    return feeds.missed_changes(
        Dataset(spark, data_dir).feed(LINKS), LINKS, INITIAL_TIME, LINK_POLL_MINUTE
    )


def conflicting_link_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links delivered with conflicting values for the same timestamp."""
    return feeds.find_conflicting_changes(Dataset(spark, data_dir).feed(LINKS), LINKS)


def feed_health_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of deliveries, redeliveries, invalid rows, late rows and deletions for both feeds."""
    return _union_feed_reports(
        Dataset(spark, data_dir), feeds.compute_daily_health, LINKS, VERSIONS
    )


def links_at_month_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the live, deleted and new links in the source at the end of each month."""
    counts = feeds.compute_month_end_counts(Dataset(spark, data_dir).feed(LINKS), LINKS)
    return counts.withColumnsRenamed(
        {name: f"{name}_links" for name in ("live", "deleted", "new")}
    )


def approx_feed_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct links, documents and entities with changes, per month and overall."""
    count_columns = {
        "link_count": "id",
        "document_count": "content_document_id",
        "entity_count": "linked_entity_id",
    }
    return estimates.estimate_monthly_cardinality(
        Dataset(spark, data_dir).feed(LINKS), LINKS, count_columns
    )


def approx_arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrival lag percentiles per feed and month."""
    return _union_feed_reports(
        Dataset(spark, data_dir), estimates.estimate_arrival_lag, LINKS, VERSIONS
    )


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent link, entity and document IDs in the link feed, with estimated counts."""
    return estimates.find_frequent_values(
        Dataset(spark, data_dir).feed(LINKS), _LINK_IDS
    )


def forecast_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the link feed's daily volume over its last four weeks with a forecast from earlier weeks."""
    return forecasts.forecast_daily_volume(Dataset(spark, data_dir).feed(LINKS), LINKS)


def _union_feed_reports(
    data: Dataset,
    report_fn: Callable[[DataFrame, FeedSpec], DataFrame],
    *specs: FeedSpec,
) -> DataFrame:
    reports = [
        report_fn(data.feed(feed), feed).select(F.lit(feed.name).alias("feed"), "*")
        for feed in specs
    ]
    return reduce(DataFrame.union, reports)
