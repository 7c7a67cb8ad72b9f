"""Near-duplicate document clustering by Jaccard similarity of word shingles, with no false negatives.

1. Group documents with identical shingle sets into classes and pick one representative per class.
2. Prune classes that share too few shingles with the rest of the corpus to reach the threshold.
3. Group the remaining sets around hubs by PartEnum signature, so that any two similar sets share a hub.
4. Compare each set with its closest hubs, which connects most of a cluster regardless of its size.
5. For hubs that still span several components, use `hub_tiles` to compare the pairs that could link them.

Sets that are already connected are not compared, which avoids an all-pairs comparison in large clusters.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.corpus import (
    KEY,
    join_document_results,
    keyed_texts,
    with_struct_fields,
)
from tidemark.llm.hub_tiles import link_components, meets_jaccard_threshold
from tidemark.llm.partenum import candidate_stars
from tidemark.llm.shingles import count_shared_shingles, set_summary, shingles
from tidemark.operators.components import connected_components
from tidemark.operators.skew import lookup_join
from tidemark.operators.sparse import might_contain_key
from tidemark.scratch import materialize, materialize_with_metrics
from tidemark.session import limit_arrow_batches

_MAX_CLOSEST_HUBS = 2


@dataclass(frozen=True)
class NearDuplicates:
    """The result of `jaccard_join`.

    `documents` has `doc_id`, `n_shingles`, `class_id` (the minimum id with the same shingle set) and
    `component_id` (the minimum id in the connected component). `links` has `class_a`, `class_b` and
    `similarity` for enough similar pairs to connect each component, or for all of them with `every_link`.
    `tile_comparisons` is the number of set pairs compared in the last step, a measure of the join's cost.
    """

    documents: DataFrame
    links: DataFrame
    tile_comparisons: int


def jaccard_join(
    docs: DataFrame, width: int = 5, threshold: float = 0.75, every_link: bool = False
) -> NearDuplicates:
    """Link documents whose sets of `width`-word shingles have a Jaccard similarity of at least `threshold`.

    ASCII letters are lowercased, and shingles are compared by 64-bit hash. A text shorter than `width` words
    is a single shingle. A text with no words has an empty set and is never linked. A class or component id is
    null only if all its document ids are null. `every_link` does not change the components, and its cost
    scales with the number of similar pairs of distinct sets.
    """
    if not 0 < threshold <= 1 or width < 1:
        raise ValueError(
            "The threshold must be above 0 and at most 1, and a shingle must have a word."
        )
    least = Fraction(threshold).limit_denominator(1_000_000)
    limit_arrow_batches(docs.sparkSession)
    texts = keyed_texts(docs)
    doc_summaries = materialize(
        with_struct_fields(texts, set_summary(width)).drop("text")
    )
    classes = materialize(
        doc_summaries.filter("size > 0")
        .groupBy("digest", "size")
        .agg(
            F.min(KEY).alias(KEY),
            F.min(f"{KEY}.doc_id").alias("class_id"),
            F.count("*").alias("copies"),
        )
    )
    sets = _select_candidate_sets(texts, classes, width, least)
    stars = materialize(candidate_stars(sets, least))
    links = materialize(
        _link_to_hubs(stars.limit(0) if every_link else stars, sets, least)
    )
    components = connected_components(links)
    metric_exprs = F.count("a").alias("links"), F.zeroifnull(F.sum("compared")).alias(
        "compared"
    )
    tile_links, metrics = materialize_with_metrics(
        link_components(stars, sets, components, least, every_link), *metric_exprs
    )
    if metrics["links"]:
        links = links.unionByName(tile_links.filter("a IS NOT NULL").drop("compared"))
        components = connected_components(links)
    return NearDuplicates(
        _assign_group_ids(doc_summaries, classes, sets, components),
        _map_links_to_class_ids(links, sets),
        metrics["compared"],
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.75
) -> DataFrame:
    """Keep the minimum-id document of each cluster, deduplicating its rows. Texts with no words are all kept."""
    clustered = jaccard_join(docs, width, threshold).documents.filter("n_shingles > 0")
    keep_flags = (
        clustered.groupBy(KEY)
        .agg(
            F.expr("every(doc_id <=> component_id) AS _stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT _stays OR rows > 1")
        .drop("rows")
    )
    flagged = join_document_results(docs, keep_flags)
    return (
        flagged.filter("_stays IS NULL")
        .unionByName(flagged.filter("_stays").dropDuplicates([KEY]))
        .drop(KEY, "_stays")
    )


def _select_candidate_sets(
    texts: DataFrame, classes: DataFrame, width: int, least: Fraction
) -> DataFrame:
    """Return candidate sets with `node` ids. The best hubs (fewest exclusive shingles, most copies) rank lowest."""
    shared_counts = count_shared_shingles(
        texts, width, classes.agg(F.sum("size")).first()[0] or 0
    )
    tiebreak = F.pmod(F.xxhash64("digest"), F.lit(1 << 30)) / (1 << 31)
    candidates = materialize(
        classes.join(shared_counts, F.col("digest.high") == F.col("owner"))
        .withColumn("shared", F.least("shared", "size"))
        .filter(meets_jaccard_threshold(F.col("shared"), F.col("size"), least))
        .withColumn(
            "rank", F.col("size") - F.col("shared") + (0.5 + tiebreak) / F.col("copies")
        )
        .drop("owner", "copies")
    )
    candidate_texts = (
        texts.filter(might_contain_key(candidates, [KEY]))
        .dropDuplicates([KEY])
        .join(candidates, KEY)
    )
    nodes = candidate_texts.withColumn("shingles", shingles(width)).withColumn(
        "node", F.monotonically_increasing_id()
    )
    return materialize(nodes.drop(KEY, "text"))


def _link_to_hubs(stars: DataFrame, sets: DataFrame, least: Fraction) -> DataFrame:
    hub_rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("signatures"), "hub")
    )
    closest_hubs = (
        stars.filter("node != hub")
        .withColumn("place", hub_rank)
        .filter(F.col("place") <= _MAX_CLOSEST_HUBS)
    )
    pairs = closest_hubs.join(sets.select("node", "shingles"), "node")
    pairs = lookup_join(
        pairs,
        sets.selectExpr("node AS hub", "shingles AS hub_shingles"),
        ["hub"],
        "node",
        "inner",
    )
    overlaps = pairs.selectExpr(
        "node AS a",
        "hub AS b",
        "BIGINT(size(array_intersect(shingles, hub_shingles))) AS common",
        "size(shingles) + size(hub_shingles) - common AS either",
    )
    similar_pairs = overlaps.filter(
        meets_jaccard_threshold(F.col("common"), F.col("either"), least)
    )
    return similar_pairs.selectExpr("a", "b", "common / either AS similarity")


def _assign_group_ids(
    doc_summaries: DataFrame, classes: DataFrame, sets: DataFrame, components: DataFrame
) -> DataFrame:
    linked_sets = materialize(
        sets.select("node", "digest", "class_id").join(components, "node")
    )
    component_ids = materialize(
        linked_sets.groupBy("component").agg(F.min("class_id").alias("component_id"))
    )
    component_by_digest = lookup_join(
        linked_sets, component_ids, ["component"], "node"
    ).select("digest", "component_id")
    groups = classes.join(component_by_digest, "digest", "left").filter(
        "copies > 1 OR component_id IS NOT NULL"
    )
    groups = materialize(groups.select("digest", "class_id", "component_id"))
    return lookup_join(doc_summaries, groups, ["digest"], KEY).selectExpr(
        f"{KEY}.doc_id",
        "size AS n_shingles",
        f"coalesce(class_id, {KEY}.doc_id) AS class_id",
        f"coalesce(component_id, class_id, {KEY}.doc_id) AS component_id",
        KEY,
    )


def _map_links_to_class_ids(links: DataFrame, sets: DataFrame) -> DataFrame:
    for endpoint in "ab":
        links = links.join(
            sets.selectExpr(f"node AS {endpoint}", f"class_id AS id_{endpoint}"),
            endpoint,
        )
    return links.selectExpr(
        "least(id_a, id_b) AS class_a", "greatest(id_a, id_b) AS class_b", "similarity"
    ).distinct()
