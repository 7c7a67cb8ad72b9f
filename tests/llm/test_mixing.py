import random
from collections import Counter

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import force_large_input_paths, get_physical_plan, rows
from tidemark.llm.mixing import MixOptions, mix_sources
from tidemark.llm.queries import standard_mix
from tidemark.session import create_local_df


def make_source_docs(spark, records):
    return create_local_df(spark, records, "doc_id BIGINT, text STRING, source STRING")


def weights(spark, *records):
    return create_local_df(spark, records, "source STRING, weight DOUBLE")


def reference_targets(sizes: Counter) -> dict:
    sources = sorted(sizes, key=lambda name: (name is None, name))
    source_weights = {name: (3, 1, 2)[index % 3] for index, name in enumerate(sources)}
    targets = {}
    while True:
        uncapped = [name for name in sources if name not in targets]
        words_per_weight = (1.5 * sizes.total() - sum(targets.values())) / sum(
            source_weights[name] for name in uncapped
        )
        capped = {
            name: 2 * sizes[name]
            for name in uncapped
            if words_per_weight * source_weights[name] > 2 * sizes[name]
        }
        if not capped:
            return targets | {
                name: words_per_weight * source_weights[name] for name in uncapped
            }
        targets |= capped


@pytest.fixture(scope="module")
def records():
    rng = random.Random(1)
    sources = ["hot"] * 6 + ["B", "B", "a", "a", "é", "", None]
    texts = [
        random_text(seed, rng.randint(1, 300)) for seed in range(400)
    ] + EDGE_CASE_TEXTS
    return [(id_, text, rng.choice(sources)) for id_, text in enumerate(texts)] + [
        (-1, "a b", "tiny"),
        (-2, "", "void"),
    ]


def test_sources_reach_capped_targets_regardless_of_partitioning(spark, records):
    columns = "doc_id", "source", "size", "source_size", "target", "taken"
    mixed_df = standard_mix(
        with_conflicting_columns(
            make_source_docs(spark, records), "size", "target", "weight"
        )
    ).documents
    result = rows(mixed_df, *columns)
    sizes, sampled_words = Counter(), Counter()
    for _, text, source in records:
        sizes[source] += len(split_words(text))
    targets = reference_targets(sizes)
    for _, source, size, source_size, target, n_words in result:
        assert (source_size, target) == (sizes[source], pytest.approx(targets[source]))
        assert int(target // max(source_size, 1)) * size <= n_words <= 2 * size
        sampled_words[source] += n_words
    assert len(result) == len(records)
    assert sampled_words == pytest.approx(targets, abs=0.5)
    assert "Python" not in get_physical_plan(
        mixed_df
    ) and "Arrow" not in get_physical_plan(mixed_df)
    with force_large_input_paths(spark):
        assert (
            rows(
                standard_mix(make_source_docs(spark, records[::-1])).documents, *columns
            )
            == result
        )


def test_shard_quotas_match_sainte_lague_apportionment(spark):
    docs = make_source_docs(
        spark, [(id_, random_text(id_, 1000), "abc"[id_ % 3]) for id_ in range(30)]
    )
    source_weights = {"a": 53.0, "b": 23.9, "c": 23.1}
    options = MixOptions(scale=0.5, block_words=4, blocks_per_shard=7)
    mix = mix_sources(docs, weights(spark, *source_weights.items()), options)
    block_counts, expected = Counter(), Counter()
    for block_index in range(70):
        next_source = max(
            source_weights,
            key=lambda name: source_weights[name] / (2 * block_counts[name] + 1),
        )
        block_counts[next_source] += 1
        expected[block_index // 7, next_source] += 1
    assert rows(mix.quotas().filter("shard < 10")) == sorted(
        (*key, blocks) for key, blocks in expected.items()
    )
    assert rows(mix.quotas().filter("shard = 0"), "blocks") == [(2,), (2,), (3,)]
    blocks = rows(mix.blocks, "source", "start", "end")
    lengths = Counter((source, end - start) for source, start, end in set(blocks))
    assert lengths == {
        ("a", 4): 1987,
        ("a", 2): 1,
        ("b", 4): 896,
        ("b", 1): 1,
        ("c", 4): 866,
        ("c", 1): 1,
    }


def test_many_small_sources_preserve_block_size_and_meet_targets(spark):
    mix = standard_mix(
        make_source_docs(
            spark, [(id_, "word " * (300 + 7 * id_), f"s{id_}") for id_ in range(500)]
        )
    )
    assert all(
        abs(taken - target) <= 0.5
        for taken, target in rows(mix.documents, "taken", "target")
    )
    lengths = [end - start for start, end in rows(mix.blocks, "start", "end")]
    assert max(lengths) == MixOptions().block_words and len(lengths) < 1500


def test_apply_matches_planned_word_counts_with_duplicate_rows_and_edge_case_weights(
    spark,
):
    doc_rows = [
        (id_, f"{random_text(id_, 20)}\n{random_text(-id_, 20)}", "a")
        for id_ in range(1, 20)
    ]
    docs = make_source_docs(
        spark,
        [
            *doc_rows,
            doc_rows[0],
            (None, "no id", "a"),
            (50, "no weight", "b"),
            (51, "none", "c"),
        ],
    )
    edge_case_weights = weights(
        spark, ("a", 1.0), ("a", 2.0), ("b", None), ("c", 0.0), ("absent", 9.0)
    )
    mix = mix_sources(docs, edge_case_weights, MixOptions(scale=1.5, max_epochs=2))
    planned_words, actual_words = Counter(), Counter()
    for id_, taken in rows(mix.documents, "doc_id", "taken"):
        planned_words[id_] += taken
    mixed_df = mix.apply(with_conflicting_columns(docs, "epoch", "size"))
    for id_, text in rows(mixed_df, "doc_id", "text"):
        actual_words[id_] += len(split_words(text))
    assert (
        actual_words == +planned_words
        and planned_words[50] == planned_words[51] == 0
        and planned_words[1] >= 80
    )
    assert rows(mixed_df.filter("epoch = 0"), "doc_id", "text") == rows(
        docs.filter("source = 'a'"), "doc_id", "text"
    )


def test_different_seeds_sample_different_documents(spark):
    docs = make_source_docs(spark, [(id_, "a b c", "a") for id_ in range(40)])
    mixes = [
        mix_sources(docs, weights(spark, ("a", 1.0)), MixOptions(scale=0.5, seed=seed))
        for seed in (1, 2)
    ]
    assert rows(mixes[0].documents, "doc_id", "taken") != rows(
        mixes[1].documents, "doc_id", "taken"
    )


@pytest.mark.parametrize("given", [[], [(1, None, None), (2, " ", "a")]])
def test_corpus_without_words_returns_empty_mix(spark, given):
    mix = standard_mix(make_source_docs(spark, given))
    assert rows(mix.documents, "doc_id", "target", "taken") == [
        (id_, 0.0, 0) for id_, _, _ in given
    ]
    assert mix.apply(make_source_docs(spark, given)).count() == 0
