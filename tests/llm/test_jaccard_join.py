import random
from fractions import Fraction
from itertools import combinations

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import rows
from tidemark.llm import hub_tiles
from tidemark.llm.corpus import with_struct_fields
from tidemark.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tidemark.llm.partenum import generate_signatures
from tidemark.llm.shingles import count_shared_shingles, set_summary


def reference_shingle_set(text: str | None, width: int) -> set:
    words = split_words(ascii_lower(text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def reference_groups(texts, width, threshold):
    sets = [reference_shingle_set(text, width) for text in texts]
    component_ids = list(range(len(sets)))
    for a, b in combinations(range(len(sets)), 2):
        if sets[a] and len(sets[a] & sets[b]) >= Fraction(str(threshold)) * len(
            sets[a] | sets[b]
        ):
            low, high = sorted((component_ids[a], component_ids[b]))
            component_ids = [low if label == high else label for label in component_ids]
    return [
        (id_, len(shingles), component_ids[id_]) for id_, shingles in enumerate(sets)
    ]


def groups(result) -> list[tuple]:
    return rows(result.documents, "doc_id", "n_shingles", "component_id")


def apply_random_edits(text: str, rng: random.Random, n_edits: int) -> str:
    words = text.split()
    for _ in range(n_edits):
        index = rng.randrange(len(words))
        words[index : index + rng.randint(0, 1)] = rng.choices(
            ["x", "y"], k=rng.randint(0, 1)
        )
    return " ".join(words)


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 2), Fraction(3, 4), Fraction(9, 10), Fraction(1)]
)
def test_sets_exactly_at_threshold_share_a_signature(threshold):
    rng = random.Random(0)
    for n_shared in range(1, 140):
        n_different = int(n_shared / threshold) - n_shared
        hashes = [rng.getrandbits(63) for _ in range(n_shared + n_different)]
        split_index = n_shared + rng.choice([0, n_different // 2])
        pair = [hashes[:split_index], hashes[:n_shared] + hashes[split_index:]]
        sets = {
            "node": [0, 1],
            "shingles": pair,
            "size": list(map(len, pair)),
            "shared": [n_shared] * 2,
            "rank": [0, 0],
        }
        signatures = pa.Table.from_batches(
            generate_signatures(pa.record_batch(sets), threshold)
        )
        assert len(signatures["signature"].unique()) < len(signatures)


def test_borderline_duplicates_chains_and_boilerplate_match_brute_force(spark):
    rng = random.Random(0)
    texts = [
        apply_random_edits(random_text(size, size), rng, rng.randint(0, size // 15))
        for size in (8, 36, 68, 132, 300) * 30
    ]
    chain_words = random_text("chain", 400).split()
    texts += [" ".join(chain_words[start : start + 74]) for start in range(0, 300, 10)]
    texts += [
        f"{random_text('stock', 60)} {random_text(n_unique, n_unique)}"
        for n_unique in range(1, 40)
    ]
    texts += ["A b", "a  B", "é", "É", *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    assert groups(jaccard_join(corpus(spark, texts))) == reference_groups(
        texts, 5, 0.75
    )


@pytest.mark.parametrize("threshold", [0.6, 0.75])
def test_highly_overlapping_sets_in_small_tiles_match_brute_force(
    spark, as_if_large, monkeypatch, threshold
):
    monkeypatch.setattr(hub_tiles, "_SHINGLES_PER_TILE_SIDE", 60)
    rng = random.Random(1)
    texts = [
        " ".join(rng.sample("abcdefghijklmnopqrst", rng.randint(3, 11)))
        for _ in range(250)
    ]
    assert groups(jaccard_join(corpus(spark, texts), 1, threshold)) == reference_groups(
        texts, 1, threshold
    )


def test_every_link_option_returns_all_similar_pairs(spark):
    rng = random.Random(3)
    texts = sorted(
        {
            apply_random_edits(random_text(size, size), rng, rng.randint(0, size // 20))
            for size in (40, 130) * 40
        }
    )
    pairs = combinations(enumerate(reference_shingle_set(text, 5) for text in texts), 2)
    similarities = [
        (a, b, len(set_a & set_b) / len(set_a | set_b))
        for (a, set_a), (b, set_b) in pairs
    ]
    expected = [link for link in similarities if link[2] >= 0.75]
    assert rows(jaccard_join(corpus(spark, texts), every_link=True).links) == expected


def test_comparisons_scale_linearly_for_templated_pages(spark):
    template = random_text("template", 204)
    comparison_counts = []
    for n_pages in (300, 1200):
        pages = [f"{template} {random_text(i, 40)}" for i in range(n_pages)]
        near_duplicates = [f"{page} more" for page in pages[::10]]
        composite_page = " ".join(
            [
                template,
                *(" ".join(random_text(i, 40).split()[10:22]) for i in range(1, 6)),
            ]
        )
        result = jaccard_join(corpus(spark, [*pages, *near_duplicates, composite_page]))
        expected = [
            *range(n_pages),
            *range(0, n_pages, 10),
            n_pages + len(near_duplicates),
        ]
        assert [component for _, _, component in groups(result)] == expected
        comparison_counts.append(result.tile_comparisons)
    assert comparison_counts[0] <= 330 and comparison_counts[1] <= 1320


def test_no_pair_is_compared_twice(spark, monkeypatch):
    monkeypatch.setattr(hub_tiles, "_SHINGLES_PER_TILE_SIDE", 2000)
    words = random_text("base", 200).split()
    texts = [
        " ".join([*words[: 5 * i], f"edit{i}", *words[5 * i :]]) for i in range(40)
    ]
    result = jaccard_join(corpus(spark, texts), every_link=True)
    assert result.tile_comparisons == result.links.count() == 40 * 39 // 2


def test_large_component_has_few_links_and_no_false_positives(spark):
    rng = random.Random(2)
    texts = [
        apply_random_edits(random_text("base", 200), rng, id_ % 3) for id_ in range(900)
    ]
    result = jaccard_join(corpus(spark, texts))
    assert {component for _, _, component in groups(result)} == {0}
    links = rows(result.links)
    assert len(links) < 2 * len(set(texts))
    for a, b, similarity in links:
        set_a = reference_shingle_set(texts[a], 5)
        set_b = reference_shingle_set(texts[b], 5)
        assert similarity == len(set_a & set_b) / len(set_a | set_b) >= 0.75


def test_shared_shingles_are_counted_within_and_across_partitions(spark):
    docs = corpus(spark, ["a b c d", "c d e", "f g", "h", "d i", "j k", "j k", "g a"])
    for n_partitions in (1, 4):
        counts = count_shared_shingles(docs.repartition(n_partitions), 1, 20)
        doc_counts = (
            with_struct_fields(docs, set_summary(1))
            .selectExpr("doc_id", "digest.high AS owner")
            .join(counts, "owner")
        )
        assert rows(doc_counts, "doc_id", "shared") == [
            (0, 3),
            (1, 2),
            (2, 1),
            (4, 1),
            (7, 2),
        ]


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    text_a = random_text(1, 60)
    text_b = random_text(2, 60)
    records = [
        (3, text_a),
        (3, text_a),
        (None, text_a),
        (5, f"{text_a} more"),
        (3, text_b),
        (None, "alone"),
        (8, None),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(documents(spark, records), "component_id", "size")
    )
    assert rows(deduped_df, "doc_id", "text") == [
        (None, "alone"),
        *sorted([(3, text_a), (3, text_b)]),
        (8, None),
        (9, None),
    ]
    assert (
        "size" in deduped_df.columns and groups(jaccard_join(corpus(spark, []))) == []
    )
