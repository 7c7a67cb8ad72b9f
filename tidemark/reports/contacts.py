"""Reports on contact dependencies through merges and reporting lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.chains import compute_dependency_depths, resolve_chains
from tidemark.operators.skew import lookup_join
from tidemark.reports.links import ENTITY_ID_COL, filter_active
from tidemark.scratch import materialize


def find_merge_survivors(contacts: DataFrame, links: DataFrame) -> DataFrame:
    """Resolve each merged contact to its surviving record, and count the active links to reassign."""
    chains = resolve_chains(
        contacts.selectExpr("id AS node", "nullif(master_record_id, '') AS next")
    )
    link_counts = (
        filter_active(links).groupBy(F.col(ENTITY_ID_COL).alias("node")).count()
    )
    return chains.join(link_counts, "node", "left").selectExpr(
        "node AS id",
        "outcome",
        "last AS survivor_id",
        "int(hops) AS hops",
        "coalesce(count, 0) AS live_links",
    )


def assign_load_waves(contacts: DataFrame) -> DataFrame:
    """Assign each contact a load wave after its manager and merge target. Dependency cycles block loading."""
    references = contacts.selectExpr(
        "id AS node", "explode(array(reports_to_id, master_record_id)) AS needs"
    )
    known_ids = contacts.selectExpr("id AS needs", "true AS known")
    edges = materialize(
        lookup_join(references.filter("needs != ''"), known_ids, ["needs"], "node")
    )
    depths = compute_dependency_depths(edges.filter("known")).selectExpr(
        "*", "depth IS NULL AS blocked"
    )
    return (
        contacts.selectExpr("id AS node")
        .join(depths, "node", "left")
        .join(edges.filter("known IS NULL").groupBy("node").count(), "node", "left")
        .selectExpr(
            "node AS id",
            "int(IF(blocked IS NULL, 0, depth)) AS wave",
            "blocked IS TRUE AS blocked",
            "int(coalesce(count, 0)) AS unknown_refs",
        )
    )
