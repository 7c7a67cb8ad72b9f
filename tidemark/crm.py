"""Specs for the CRM feeds replicated by the standard jobs: document links and file versions."""

from __future__ import annotations

from datetime import datetime

from tidemark.specs import ColumnSpec, FeedSpec, TableSpec

# Default start time (UTC) for a feed with no stored cursor.
INITIAL_TIME = datetime(2024, 1, 1)

# The minute of each hour at which the link feed is polled.
LINK_POLL_MINUTE = 25

# Record IDs have a fixed length and a prefix that identifies the entity type.
ID_LENGTH = 18
CONTACT_PREFIX = "CON"
USER_PREFIX = "USR"

# Fields extracted for document-to-record links, in source column order.
LINKS = FeedSpec(
    name="link",
    state_name="ContentDocumentLinkSync",
    required=("id", "content_document_id"),
    source=TableSpec(
        "ContentDocumentLink",
        (
            ColumnSpec("id", is_key=True),
            ColumnSpec("linked_entity_id"),
            ColumnSpec("content_document_id"),
            ColumnSpec("is_deleted", "Boolean"),
            ColumnSpec("system_modstamp", "DateTime"),
            ColumnSpec("share_type"),
            ColumnSpec("visibility"),
        ),
    ),
)

# Fields extracted for document file versions, in source column order.
VERSIONS = FeedSpec(
    name="version",
    state_name="ContentVersionSync",
    required=("id", "content_document_id"),
    source=TableSpec(
        "ContentVersion",
        (
            ColumnSpec("id", is_key=True),
            ColumnSpec("content_document_id"),
            ColumnSpec("is_latest", "Boolean"),
            ColumnSpec("content_url"),
            ColumnSpec("content_body_id"),
            ColumnSpec("version_number"),
            ColumnSpec("title"),
            ColumnSpec("description"),
            ColumnSpec("reason_for_change"),
            ColumnSpec("sharing_option"),
            ColumnSpec("sharing_privacy"),
            ColumnSpec("path_on_client"),
            ColumnSpec("rating_count", "Int32"),
            ColumnSpec("is_deleted", "Boolean"),
            ColumnSpec("content_modified_date", "DateTime"),
            ColumnSpec("content_modified_by_id"),
            ColumnSpec("positive_rating_count", "Int32"),
            ColumnSpec("negative_rating_count", "Int32"),
            ColumnSpec("featured_content_boost", "Int32"),
            ColumnSpec("featured_content_date", "DateTime"),
            ColumnSpec("owner_id"),
            ColumnSpec("created_by_id"),
            ColumnSpec("created_date", "DateTime"),
            ColumnSpec("last_modified_by_id"),
            ColumnSpec("last_modified_date", "DateTime"),
            ColumnSpec("system_modstamp", "DateTime"),
            ColumnSpec("tag_csv"),
            ColumnSpec("file_type"),
            ColumnSpec("publish_status"),
            ColumnSpec("content_size", "Int32"),
            ColumnSpec("file_extension"),
            ColumnSpec("first_publish_location_id"),
            ColumnSpec("origin"),
            ColumnSpec("network_id"),
            ColumnSpec("content_location"),
            ColumnSpec("text_preview"),
            ColumnSpec("external_document_info1"),
            ColumnSpec("external_document_info2"),
            ColumnSpec("checksum"),
            ColumnSpec("is_major_version", "Boolean"),
            ColumnSpec("is_asset_enabled", "Boolean"),
            ColumnSpec("version_data_url"),
        ),
    ),
)

# Version feed variant for the file sync, which also requires the download URL to copy a file.
FILES = FeedSpec(
    name=VERSIONS.name,
    state_name=VERSIONS.state_name,
    required=("id", "version_data_url", "content_document_id"),
    source=VERSIONS.source,
)

# Columns holding a version's document ID and download URL.
DOCUMENT_ID_COLUMN = "content_document_id"
URL_COLUMN = "version_data_url"

OBJECT_URL = ColumnSpec("object_url", max_length=1000)
LINK_TABLE = TableSpec("link_replica", LINKS.source.columns)
VERSION_TABLE = TableSpec("version_replica", (*VERSIONS.source.columns, OBJECT_URL))
