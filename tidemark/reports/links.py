"""Reports that join the link, version and contact tables, which are synced independently."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.crm import CONTACT_PREFIX, USER_PREFIX
from tidemark.functions.text import is_true, all_non_empty
from tidemark.operators.components import connected_components
from tidemark.operators.latest import get_latest_per_key
from tidemark.operators.skew import lookup_join
from tidemark.operators.timelines import as_of_join
from tidemark.scratch import materialize

DOCUMENT_ID_COL = "content_document_id"
ENTITY_ID_COL = "linked_entity_id"


def filter_active(df: DataFrame) -> DataFrame:
    """Filter out soft-deleted rows."""
    return df.filter(~is_true("is_deleted"))


def get_attachments(links: DataFrame) -> DataFrame:
    """Return the entity ID and document ID of each active link that has both."""
    return (
        filter_active(links)
        .filter(all_non_empty(ENTITY_ID_COL, DOCUMENT_ID_COL))
        .select(ENTITY_ID_COL, DOCUMENT_ID_COL)
    )


def get_current_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return `version_id` and `columns` for each document's most recent active version flagged `is_latest`."""
    flagged_df = filter_active(versions).filter(
        is_true("is_latest") & all_non_empty(DOCUMENT_ID_COL)
    )
    candidates = flagged_df.select(DOCUMENT_ID_COL, "id", "system_modstamp", *columns)
    latest_df = get_latest_per_key(
        candidates, [DOCUMENT_ID_COL], "system_modstamp", ["id"]
    )
    return latest_df.selectExpr(DOCUMENT_ID_COL, "id AS version_id", *columns)


def find_orphaned_links(
    links: DataFrame, versions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Find active links whose document or contact is unknown or deleted, with one row per finding."""

    def find_orphans(
        df: DataFrame, targets: DataFrame, join_key: str, target_type: str
    ) -> DataFrame:
        finding_expr = (
            f"IF(gone, 'deleted_{target_type}', 'unknown_{target_type}') AS finding"
        )
        joined_df = lookup_join(
            df.select("id", ENTITY_ID_COL, DOCUMENT_ID_COL), targets, [join_key], "id"
        )
        return joined_df.filter("gone IS NOT FALSE").selectExpr(
            "id", finding_expr, ENTITY_ID_COL, DOCUMENT_ID_COL
        )

    document_status = (
        versions.filter(all_non_empty(DOCUMENT_ID_COL))
        .groupBy(DOCUMENT_ID_COL)
        .agg(F.every(is_true("is_deleted")).alias("gone"))
    )
    contact_status = contacts.select(
        F.col("id").alias(ENTITY_ID_COL), is_true("is_deleted").alias("gone")
    )
    contact_links = filter_active(links).filter(
        F.col(ENTITY_ID_COL).startswith(CONTACT_PREFIX)
    )
    document_findings = find_orphans(
        filter_active(links), document_status, DOCUMENT_ID_COL, "document"
    )
    return document_findings.union(
        find_orphans(contact_links, contact_status, ENTITY_ID_COL, "contact")
    )


def build_file_catalog(links: DataFrame, versions: DataFrame) -> DataFrame:
    """List each entity's linked documents, with their current version and object URL where available."""
    link_counts = (
        get_attachments(links)
        .groupBy(ENTITY_ID_COL, DOCUMENT_ID_COL)
        .agg(F.count("*").alias("link_count"))
    )
    current_versions = get_current_versions(
        versions, "title", "content_size", "object_url"
    )
    return lookup_join(
        link_counts, current_versions, [DOCUMENT_ID_COL], ENTITY_ID_COL
    ).select(*link_counts.columns, *current_versions.columns[1:])


def summarize_account_usage(
    links: DataFrame, versions: DataFrame, contacts: DataFrame
) -> DataFrame:
    """Return each account's contact count, document count, total bytes and number of documents with no stored copy.

    Includes documents linked to the account itself or to any of its contacts.
    """
    account_contacts = materialize(
        filter_active(contacts)
        .filter(all_non_empty("account_id"))
        .select("id", "account_id")
    )
    accounts = account_contacts.groupBy("account_id").agg(
        F.count("*").alias("contacts")
    )
    entity_accounts = account_contacts.selectExpr(
        f"id AS {ENTITY_ID_COL}", "account_id"
    ).union(accounts.select("account_id", "account_id"))
    active_links = (
        filter_active(links)
        .filter(all_non_empty(DOCUMENT_ID_COL))
        .select(ENTITY_ID_COL, DOCUMENT_ID_COL)
    )
    account_links = lookup_join(
        active_links, entity_accounts, [ENTITY_ID_COL], DOCUMENT_ID_COL, "inner"
    )
    documents = materialize(
        account_links.select("account_id", DOCUMENT_ID_COL).distinct()
    )
    usage = (
        lookup_join(
            documents,
            get_current_versions(versions, "content_size", "object_url"),
            [DOCUMENT_ID_COL],
            "account_id",
        )
        .groupBy("account_id")
        .agg(
            F.count("*").alias("document_count"),
            F.sum("content_size").alias("total_bytes"),
            F.count_if(~all_non_empty("object_url")).alias("without_copy"),
        )
    )
    return accounts.join(usage, "account_id", "left").fillna(0)


def get_versions_at_link_time(links: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the latest document version as of each link's last modification, and the number of later versions."""
    version_events = versions.filter(
        all_non_empty(DOCUMENT_ID_COL) & F.isnotnull("created_date")
    ).select(DOCUMENT_ID_COL, "id", "created_date")
    link_times = links.select("id", DOCUMENT_ID_COL, "system_modstamp")
    is_joinable = all_non_empty(DOCUMENT_ID_COL) & F.isnotnull("system_modstamp")
    joined_df = as_of_join(
        link_times.filter(is_joinable),
        version_events,
        DOCUMENT_ID_COL,
        "system_modstamp",
        "created_date",
    ).selectExpr(
        "id",
        DOCUMENT_ID_COL,
        "event.id AS version_id",
        "event.created_date AS version_created",
        "later_events AS later_versions",
    )
    unjoinable_df = link_times.filter(~is_joinable).selectExpr(
        "id", DOCUMENT_ID_COL, "IF(system_modstamp IS NULL, NULL, 0L) AS later_versions"
    )
    return joined_df.unionByName(unjoinable_df, allowMissingColumns=True)


def find_connected_documents(links: DataFrame) -> DataFrame:
    """Group documents into connected components through shared linked entities, excluding users."""
    attachments = get_attachments(links)
    non_user_links = attachments.filter(~F.col(ENTITY_ID_COL).startswith(USER_PREFIX))
    # Connect an entity's documents to its lowest document ID, giving one edge per document instead of one per pair.
    hubs = materialize(
        non_user_links.groupBy(ENTITY_ID_COL).agg(
            F.min(DOCUMENT_ID_COL).alias("hub"), F.max(DOCUMENT_ID_COL).alias("last")
        )
    )
    edges = lookup_join(
        non_user_links,
        hubs.filter("hub != last"),
        [ENTITY_ID_COL],
        DOCUMENT_ID_COL,
        "inner",
    )
    components = connected_components(
        edges.selectExpr(f"{DOCUMENT_ID_COL} AS a", "hub AS b")
    )

    documents = materialize(
        attachments.selectExpr(DOCUMENT_ID_COL, "0 AS entities")
        .union(hubs.selectExpr("hub", "1"))
        .groupBy(DOCUMENT_ID_COL)
        .agg(F.sum("entities").alias("entities"))
        .join(
            components.withColumnRenamed("node", DOCUMENT_ID_COL),
            DOCUMENT_ID_COL,
            "left",
        )
        .selectExpr(
            DOCUMENT_ID_COL,
            "entities",
            f"coalesce(component, {DOCUMENT_ID_COL}) AS component",
        )
    )
    component_stats = documents.groupBy("component").agg(
        F.min(DOCUMENT_ID_COL).alias("group_id"),
        F.count("*").alias("group_documents"),
        F.sum("entities").alias("group_entities"),
    )
    return lookup_join(
        documents, component_stats, ["component"], DOCUMENT_ID_COL, "inner"
    ).drop("component", "entities")
