"""Queries that create the replica tables and repair or refresh them outside the hourly sync."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import LINKS, VERSION_TABLE, VERSIONS
from tidemark.operators.incremental import scan_incremental
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.merge import (
    INSERTED,
    UNCHANGED,
    get_rows_to_insert,
    set_audit_timestamp,
    upsert_columns,
    upsert_overwrite,
)
from tidemark.operators.validation import to_table_rows, is_valid, get_latest_changes
from tidemark.plans.record_sync import RecordSync
from tidemark.plans.setup import create_tables, describe_tables
from tidemark.queries.dataset import RUN_TIME, TRIAL_SYNC_OPTIONS, Dataset
from tidemark.sources.catalog import CatalogTable


def create_replica_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create and load the declared tables, rerun the setup, and describe the resulting catalog tables."""
    data = Dataset(spark, data_dir)
    database = f"replica_{uuid.uuid4().hex}"
    location = data.replica.path("warehouse")
    create_tables(spark, database, location, data.specs.values())
    for name in data.specs:
        CatalogTable(spark, f"{database}.{name}").append(data.table(name))
    create_tables(spark, database, location, data.specs.values())
    return describe_tables(spark, database, data.specs)


def extract_changed_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the declared fields of the versions changed since the cursor, without validating or merging them."""
    data = Dataset(spark, data_dir)
    changes = scan_incremental(
        data.feed(VERSIONS), VERSIONS.fields, VERSIONS.stamp, data.start(VERSIONS)
    )
    return data.replica.journal("version_extracts").append(changes)


def merge_versions_newer_wins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the full version feed into the version table, enforcing length limits and preserving stored URLs."""
    data = Dataset(spark, data_dir)
    table = data.replica.snapshot_table(data.specs[VERSION_TABLE.name])
    return (
        RecordSync(
            VERSIONS, table, data.replica.journal("version_ledger"), TRIAL_SYNC_OPTIONS
        )
        .apply(data.feed(VERSIONS))
        .table
    )


def insert_missing_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append missing versions so that URL write-backs have a row to update. Existing rows are not rewritten."""
    data = Dataset(spark, data_dir)
    table = data.replica.append_table(VERSION_TABLE)
    existing = table.read()
    inserted = table.append(
        get_rows_to_insert(
            existing, get_latest_changes(data.feed(VERSIONS), VERSIONS), VERSIONS.key
        )
    )
    output_columns = [
        "id",
        "content_document_id",
        "version_number",
        "title",
        "system_modstamp",
        "object_url",
    ]
    return existing.select(*output_columns, F.lit(UNCHANGED).alias("action")).union(
        inserted.select(*output_columns, F.lit(INSERTED))
    )


def upsert_links_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each link's last valid change by arrival order, even if the stored row has a newer timestamp."""
    data = Dataset(spark, data_dir)
    last_delivered = get_latest_per_key(
        data.feed(LINKS).filter(is_valid(LINKS)),
        [LINKS.key],
        LINKS.arrival,
        [LINKS.stamp],
    )
    merged = upsert_overwrite(
        data.replica.links.read(), to_table_rows(last_delivered, LINKS), LINKS.key
    )
    return data.replica.links.replace(_with_audit_columns(merged)).rows


def upsert_link_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert only `share_type` and `visibility` from each link's latest valid change."""
    data = Dataset(spark, data_dir)
    latest_changes = get_latest_changes(data.feed(LINKS), LINKS)
    merged = upsert_columns(
        data.replica.links.read(),
        latest_changes,
        LINKS.key,
        ["share_type", "visibility"],
    )
    return data.replica.links.replace(_with_audit_columns(merged)).rows


def _with_audit_columns(merged: DataFrame) -> DataFrame:
    return set_audit_timestamp(merged, "audit_time", RUN_TIME).select(
        *LINKS.fields, "audit_time", "action"
    )
