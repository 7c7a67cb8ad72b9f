"""Audits of file versions and the object store. Payloads are reduced to sizes and checksums before any shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.names import (
    is_valid_object_key,
    object_key_from_url,
    object_key,
    record_id_from_key,
    object_url,
)
from tidemark.functions.text import is_true, all_non_empty
from tidemark.operators.ledger import DOWNLOAD_FAILED, STORE_FAILED
from tidemark.operators.skew import lookup_join
from tidemark.scratch import materialize
from tidemark.sources.downloads import Downloader
from tidemark.sources.object_store import ObjectStore


def fingerprint() -> list[Column]:
    """Return `size_bytes` and `md5` expressions for the `body` column."""
    return [F.expr("bigint(length(body)) AS size_bytes"), F.expr("md5(body) AS md5")]


def preview_object_keys(changes: DataFrame, base_url: str) -> DataFrame:
    """Return the object key and URL each delivered version would get, and whether the key is valid for the store."""
    key_expr = object_key("id", "title", "file_extension").alias("object_key")
    keys_df = (
        changes.filter(all_non_empty("id"))
        .select("arrival_no", "id", key_expr)
        .distinct()
    )
    return keys_df.withColumns(
        {
            "object_url": object_url(base_url, "object_key"),
            "storable": is_valid_object_key("object_key"),
        }
    )


def audit_store_contents(
    store: ObjectStore, inventory: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Read back each object after a sync and return its size, MD5 and action: 'created', 'overwritten' or 'kept'."""
    copied_df = ledger.filter("object_url IS NOT NULL").selectExpr(
        "object_key", "true AS copied", "false AS listed"
    )
    action_expr = "CASE WHEN NOT any(copied) THEN 'kept' WHEN any(listed) THEN 'overwritten' ELSE 'created' END AS action"
    keys_df = (
        copied_df.union(inventory.selectExpr("object_key", "false", "true"))
        .groupBy("object_key")
        .agg(F.expr(action_expr))
    )
    stored_df = store.measure_objects(keys_df, checksums=True).filter(
        "stored_bytes IS NOT NULL"
    )
    return stored_df.selectExpr(
        "object_key", "stored_bytes AS size_bytes", "stored_md5 AS md5", "action"
    )


def add_reference_counts(
    objects: DataFrame, versions: DataFrame, base_url: str
) -> DataFrame:
    """Add `referencing_rows`, the number of version rows whose URL references each `object_key`."""
    versions_by_key = versions.groupBy(
        object_key_from_url(base_url, F.col("object_url")).alias("object_key")
    )
    joined_df = lookup_join(
        objects,
        versions_by_key.agg(F.count("*").alias("referencing_rows")),
        ["object_key"],
        F.struct("*"),
    )
    return joined_df.fillna({"referencing_rows": 0})


def classify_retry_outcomes(
    first_ledger: DataFrame, second_ledger: DataFrame
) -> DataFrame:
    """Return the second run's outcome for each delivery whose download failed in the first run."""
    failed_df = (
        first_ledger.filter(F.col("status") == DOWNLOAD_FAILED)
        .select("arrival_no")
        .distinct()
    )
    outcome_expr = f"""CASE status
        WHEN '{DOWNLOAD_FAILED}' THEN 'still_failing'
        WHEN '{STORE_FAILED}' THEN 'refused'
        ELSE 'copied'
    END AS outcome"""
    size_expr = "IF(object_url IS NULL, NULL, size_bytes) AS size_bytes"
    retried_df = second_ledger.selectExpr(
        "arrival_no", "id", "object_key", outcome_expr, size_expr
    ).distinct()
    return retried_df.join(failed_df, "arrival_no")


def classify_object_usage(
    objects: DataFrame, versions: DataFrame, base_url: str
) -> DataFrame:
    """Classify each object as 'referenced' by a version URL, 'unreferenced' (matches only a version ID) or 'stray'."""
    reference_counts = versions.groupBy(
        object_key_from_url(base_url, F.col("object_url")).alias("object_key")
    ).count()
    object_metadata = objects.select(
        "object_key", *fingerprint(), record_id_from_key("object_key").alias("owner")
    )
    finding_expr = """CASE
        WHEN count > 0 THEN 'referenced'
        WHEN version_id IS NOT NULL THEN 'unreferenced'
        ELSE 'stray'
    END AS finding"""
    return (
        lookup_join(
            object_metadata,
            versions.selectExpr("id AS owner", "id AS version_id"),
            ["owner"],
            "object_key",
        )
        .join(reference_counts, "object_key", "left")
        .selectExpr(
            "object_key",
            "size_bytes",
            "coalesce(count, 0) AS referencing_rows",
            "version_id",
            finding_expr,
        )
    )


def validate_version_urls(
    versions: DataFrame, objects: DataFrame, base_url: str
) -> DataFrame:
    """Check that each version's URL resolves to its own uncorrupted object, reporting the first failed check."""
    key_expr = object_key_from_url(base_url, F.col("object_url")).alias("object_key")
    references = versions.select(
        "id", "object_url", "content_size", "checksum", key_expr
    )
    finding_expr = """CASE
        WHEN coalesce(object_url, '') = '' THEN 'no_url'
        WHEN object_key IS NULL THEN 'other_store'
        WHEN size_bytes IS NULL THEN 'dangling'
        WHEN NOT startswith(object_key, concat(id, '_')) THEN 'other_version'
        WHEN size_bytes != content_size OR (checksum != '' AND lower(checksum) != md5) THEN 'damaged'
        ELSE 'ok'
    END AS finding"""
    joined_df = lookup_join(
        references, objects.select("object_key", *fingerprint()), ["object_key"], "id"
    )
    return joined_df.selectExpr(
        "id", "object_url", finding_expr, "size_bytes AS stored_bytes"
    )


def validate_payloads(changes: DataFrame, downloader: Downloader) -> DataFrame:
    """Download each distinct URL once and validate every delivery against its declared size and checksum."""
    url_col = "version_data_url"
    changes_with_url = changes.filter(all_non_empty(url_col))
    downloads = downloader.fetch_binary(
        changes_with_url.select(url_col).distinct(),
        url_col,
        keep=F.struct(*fingerprint()),
    )
    responses = materialize(downloads.select(url_col, "http_status", "body.*"))
    outcome_expr = """CASE
        WHEN size_bytes IS NULL THEN 'download_failed'
        WHEN size_bytes != content_size THEN 'size_mismatch'
        WHEN coalesce(checksum, '') = '' THEN 'unchecked'
        WHEN lower(checksum) != md5 THEN 'checksum_mismatch'
        ELSE 'verified'
    END AS outcome"""
    expected_df = changes_with_url.select(
        "arrival_no", "id", url_col, "content_size", "checksum"
    ).distinct()
    joined_df = lookup_join(expected_df, responses, [url_col], "arrival_no")
    return joined_df.selectExpr(
        "arrival_no", "id", "http_status", "size_bytes", "md5", outcome_expr
    )


def find_duplicate_objects(objects: DataFrame) -> DataFrame:
    """Find groups of objects with identical content by SHA-256, and the storage used by the redundant copies."""
    return (
        objects.groupBy(F.sha2("body", 256), *fingerprint())
        .agg(
            F.min(F.struct("stored_at", "object_key"))["object_key"].alias("first_key"),
            F.count("*").alias("copies"),
        )
        .filter("copies > 1")
        .selectExpr(
            "first_key",
            "md5",
            "size_bytes",
            "copies",
            "size_bytes * (copies - 1) AS spare_bytes",
        )
    )


def find_broken_version_chains(versions: DataFrame) -> DataFrame:
    """Find documents with missing, duplicate or invalid version numbers, or without exactly one latest version."""
    version_number = F.expr(
        r"IF(version_number RLIKE r'\A\d{1,9}\z', nullif(try_cast(version_number AS BIGINT), 0), NULL)"
    )
    return (
        versions.filter(all_non_empty("content_document_id"))
        .withColumn("number", version_number)
        .groupBy("content_document_id")
        .agg(
            F.count("*").alias("versions"),
            F.count_if(is_true("is_latest")).alias("latest_versions"),
            F.expr("count_if(number IS NULL) AS bad_numbers"),
            F.expr(
                "coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers"
            ),
            F.expr("count(number) - count(DISTINCT number) AS repeated_numbers"),
        )
        .filter(
            "latest_versions != 1 OR bad_numbers + missing_numbers + repeated_numbers > 0"
        )
    )
