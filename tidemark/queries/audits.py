"""Audits and catalogs of the replicated links, versions and stored files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.crm import FILES
from tidemark.functions.stamps import timestamp_literal
from tidemark.functions.text import all_non_empty
from tidemark.operators.skew import lookup_join
from tidemark.queries.dataset import CONTACT_TABLE, STORE_URL, Dataset
from tidemark.reports import files, forecasts, links
from tidemark.sources.downloads import MIN_ERROR_STATUS


def orphan_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find active links whose document or contact is deleted or has not been replicated."""
    data = Dataset(spark, data_dir)
    return links.find_orphaned_links(
        data.table("link_replica"),
        data.table("version_replica"),
        data.table(CONTACT_TABLE),
    )


def entity_file_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a catalog of each record's linked documents, with their current version and object URL."""
    data = Dataset(spark, data_dir)
    catalog = links.build_file_catalog(
        data.table("link_replica"), data.table("version_replica")
    )
    return data.replica.journal("entity_file_catalog").append(catalog)


def account_file_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the document count, total bytes and number of documents without a stored copy for each account."""
    data = Dataset(spark, data_dir)
    return links.summarize_account_usage(
        data.table("link_replica"),
        data.table("version_replica"),
        data.table(CONTACT_TABLE),
    )


def version_at_link_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest document version as of each link's last modification time."""
    data = Dataset(spark, data_dir)
    return links.get_versions_at_link_time(
        data.table("link_replica"), data.table("version_replica")
    )


def document_sharing_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that are connected through shared records and must be migrated or archived together."""
    return links.find_connected_documents(
        Dataset(spark, data_dir).table("link_replica")
    )


def name_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the object key and URL of each version in the feed, flagging keys the store would reject."""
    return files.preview_object_keys(Dataset(spark, data_dir).feed(FILES), STORE_URL)


def audit_object_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify stored objects by whether the version table still references them."""
    data = Dataset(spark, data_dir)
    return files.classify_object_usage(
        data.table("stored_objects"), data.table("version_replica"), STORE_URL
    )


def audit_version_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each version's URL resolves to an uncorrupted object belonging to that version."""
    data = Dataset(spark, data_dir)
    return files.validate_version_urls(
        data.table("version_replica"), data.table("stored_objects"), STORE_URL
    )


def verify_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Download each version in the feed and validate it against its declared size and checksum."""
    data = Dataset(spark, data_dir)
    return files.validate_payloads(data.feed(FILES), data.downloader)


def duplicate_stored_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find identical files stored under multiple keys and report the space used by the duplicates."""
    return files.find_duplicate_objects(
        Dataset(spark, data_dir).table("stored_objects")
    )


def audit_version_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents whose replicated version history is incomplete."""
    return files.find_broken_version_chains(
        Dataset(spark, data_dir).table("version_replica")
    )


def predict_download_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted failure scores and actual outcomes for versions after the cursor, training on earlier ones."""
    data = Dataset(spark, data_dir)
    url_column = "version_data_url"
    versions = data.table("version_replica").filter(all_non_empty(url_column))
    with_status = lookup_join(
        versions,
        data.table("file_payloads").select(url_column, "http_status"),
        [url_column],
        "id",
    )
    labelled = with_status.withColumn(
        "failed", F.expr(f"(http_status < {MIN_ERROR_STATUS}) IS NOT TRUE")
    )
    is_pending = F.col(FILES.stamp) > timestamp_literal(data.start(FILES))
    scored = forecasts.score_download_risk(
        labelled.filter(~is_pending), labelled.filter(is_pending)
    )
    return scored.select("id", "failed", "failure_score")
