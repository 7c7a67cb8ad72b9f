import hashlib
import os
import random
import re
from collections import Counter
from itertools import accumulate, groupby

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.support import data_dir, fail_first_task_attempts, rows
from tidemark.llm.alignment import align_corpus, align_tokens
from tidemark.llm.queries import read_table, standard_tokenizer_pair, token_alignments

SUMMARY_COLUMNS = (
    "doc_id",
    "n_a",
    "n_b",
    "n_groups",
    "n_links",
    "n_best",
    "count_sum",
    "groups",
)


@pytest.fixture(scope="module")
def pair():
    return standard_tokenizer_pair()


@pytest.fixture(scope="module")
def by_bytes():
    """Return a reference aligner that maps each byte of a full text to its token in both tokenizers."""
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    tokenizer_a = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    tokenizer_a.encode_special_tokens = True
    tokenizer_b = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )

    def piece_to_bytes(piece: str) -> bytes:
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text: str | None) -> tuple:
        b_ids = tokenizer_b.encode(text or "")
        pieces = [piece_to_bytes(tokenizer_b.id_to_piece(id_)) for id_ in b_ids]
        if not text or b"".join(pieces) != f" {text}".encode():
            return [], [], [], ""
        encoding = tokenizer_a.encode(f" {text}", add_special_tokens=False)
        a_ids = encoding.ids
        token_sizes = [list(map(len, tokens)) for tokens in (encoding.tokens, pieces)]
        byte_to_token = (
            [index for index, size in enumerate(sizes) for _ in range(size)]
            for sizes in token_sizes
        )
        ends_a, ends_b = (list(accumulate(sizes)) for sizes in token_sizes)
        links = [
            (i, j, ends_a[i] == ends_b[j]) for (i, j), _ in groupby(zip(*byte_to_token))
        ]
        boundaries = [
            (0, 0),
            *((i + 1, j + 1) for i, j, is_boundary in links if is_boundary),
        ]
        groups = (
            (a_ids[i:next_i], b_ids[j:next_j])
            for (i, j), (next_i, next_j) in zip(boundaries, boundaries[1:])
        )
        return (
            a_ids,
            b_ids,
            links,
            ";".join(
                "|".join(",".join(map(str, ids)) for ids in group) for group in groups
            ),
        )

    return align


def reference_summaries(records: list[tuple], align) -> tuple[Counter, Counter]:
    aligned = [(id_, *align(text)) for id_, text in records]
    pair_counts = Counter(
        (a[i], b[j]) for _, a, b, links, _ in aligned for i, j, _ in links
    )
    max_counts = Counter()
    for (_, b_id), count in pair_counts.items():
        max_counts[b_id] = max(max_counts[b_id], count)
    summaries = Counter()
    for id_, a, b, links, groups in aligned:
        weights = [(pair_counts[a[i], b[j]], max_counts[b[j]]) for i, j, _ in links]
        totals = sum(count == max_count for count, max_count in weights), sum(
            count for count, _ in weights
        )
        summaries[
            id_,
            len(a),
            len(b),
            sum(link[2] for link in links),
            len(links),
            *totals,
            groups,
        ] += 1
    return summaries, pair_counts


def make_edge_case_texts(count: int) -> list[str]:
    rng = random.Random(3)
    parts = [*"   \n\n\t\r\u00a0\u2003\u3000\x85\x1c\x00éà漢🙂.,1", "'s", "word", "ing"]
    parts += ["<|endoftext|>", "<s>", "<0x41>"]
    return ["".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(count)]


def test_ids_links_and_groups_match_reference(spark, pair, by_bytes):
    texts = [
        *make_edge_case_texts(1500),
        *EDGE_CASE_TEXTS,
        " ",
        "  ",
        "a ",
        "has ▁ mark",
        "\ufeffa \ufffd",
        random_text(1, 700),
        None,
    ]
    aligned = align_tokens(
        with_conflicting_columns(corpus(spark, texts), "Links", "groups"), pair
    )
    actual = rows(aligned, "doc_id", "a_ids", "b_ids", "links", "groups")
    assert [
        (a, b, list(map(tuple, links)), groups) for _, a, b, links, groups in actual
    ] == list(map(by_bytes, texts))


def test_corpus_counts_are_correct_across_blocks_and_task_retries(
    spark, as_if_large, pair, by_bytes, monkeypatch
):
    fail_first_task_attempts(spark, monkeypatch)
    records = [
        *enumerate([*make_edge_case_texts(200), None, "", "▁"]),
        *[(None, "twice over")] * 2,
    ]
    docs = with_conflicting_columns(
        documents(spark, records).repartition(3), "n_a", "block"
    )
    aligned = align_corpus(docs, pair, block_bytes=500)
    expected, pair_counts = reference_summaries(records, by_bytes)
    assert Counter(rows(aligned.documents, *SUMMARY_COLUMNS)) == expected
    assert {
        (a, b): count for a, b, count in rows(aligned.pairs, "a_id", "b_id", "count")
    } == pair_counts
    assert max(Counter(rows(aligned.pairs.filter("is_best"), "b_id")).values()) > 1


def test_corpus_without_tokens_returns_zero_counts(spark, pair):
    aligned = align_corpus(corpus(spark, [None, "", "▁"]), pair)
    assert rows(aligned.documents, *SUMMARY_COLUMNS) == [
        (id_, *[0] * 6, "") for id_ in range(3)
    ]


def test_very_long_text_is_fully_aligned(spark, pair, by_bytes):
    records = [(1, random_text(2, 170_000, "aeinrst"))]
    aligned = align_corpus(documents(spark, records), pair)
    assert (
        Counter(rows(aligned.documents, *SUMMARY_COLUMNS))
        == reference_summaries(records, by_bytes)[0]
    )


def test_token_alignments_query_returns_group_digests(spark, by_bytes):
    records = rows(
        read_table(spark, data_dir("sf0.001"), "documents"), "doc_id", "text"
    )
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in sorted(reference_summaries(records, by_bytes)[0])
    ]
    assert rows(token_alignments(spark, data_dir("sf0.001"))) == expected


def test_unset_tokenizer_dir_raises_clear_error(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    with pytest.raises(ValueError, match="Set TOKENIZER_DIR"):
        standard_tokenizer_pair()
