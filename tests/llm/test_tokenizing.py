import os
from dataclasses import replace
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    documents,
    with_conflicting_columns,
)
from tests.support import data_dir, get_physical_plan, rows
from tidemark.llm.piece_model import parse_piece_model
from tidemark.llm.queries import document_tokens, standard_piece_model
from tidemark.llm.tokenizing import SentencePieceCodec, decode_tokens, encode_texts
from tidemark.llm.viterbi import Segmenter

# Serialized protobuf fields that override a model file's settings when appended to it.
AS_UNIGRAM = b"\x12\x02\x18\x01"
AS_WORD_MODEL = b"\x12\x02\x18\x03"
SQUEEZE_SPACES = b"\x1a\x02\x20\x01"

TEXTS = st.lists(
    st.text("aehinrst   \n\r=-.,;'0é漢🦀")
    | st.text(st.characters(codec="utf-8", exclude_characters="▁"))
)


@pytest.fixture(scope="module")
def content():
    return (Path(os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model").read_bytes()


@pytest.fixture(scope="module")
def codec(content):
    return SentencePieceCodec(parse_piece_model(content))


@pytest.fixture(scope="module")
def library(content):
    return SentencePieceProcessor(model_proto=content)


@settings(max_examples=300)
@given(texts=TEXTS)
@example(
    texts=[
        *EDGE_CASE_TEXTS[1:],
        *(" " * count + "a" * count + " " * count for count in range(40)),
        "<s> <0x41>",
    ]
)
def test_bpe_ids_match_sentencepiece_and_round_trip(codec, library, texts):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == [library.encode(text) for text in texts]
    assert codec.decode(ids).to_pylist() == texts


def test_unigram_segmentation_maximizes_score(content):
    model = parse_piece_model(content + AS_UNIGRAM)

    def compute_best_score(word: str) -> float:
        split_points = [
            end for end in range(1, len(word) + 1) if word[:end] in model.ids
        ]
        return max(
            (
                model.scores[model.ids[word[:end]]] + compute_best_score(word[end:])
                for end in split_points
            ),
            default=0.0,
        )

    words = [
        "inter",
        "internal",
        "international",
        "interne",
        "into",
        "thethen",
        "öffnen",
    ]
    for word, ids in zip(
        words, SentencePieceCodec(model).encode(pa.array(words)).to_pylist()
    ):
        assert sum(model.scores[id_] for id_ in ids) == compute_best_score(f" {word}")


def test_unigram_tie_break_prefers_longest_last_piece(content):
    model = parse_piece_model(content + AS_UNIGRAM)
    ids = {piece: model.ids[piece] for piece in ("a", "b", "c", "ab", "bc")}
    uniform_model = replace(model, ids=ids, scores=[-1.0] * len(model.scores))
    assert Segmenter(uniform_model).segment(["abc"]) == ([ids["a"], ids["bc"]], [2])


def test_each_trie_node_is_scored_once(content):
    words = sorted([" token", " tokens", " tokenize", " tokenizer", " toll", " a"])
    segmenter = Segmenter(parse_piece_model(content))
    segmenter.segment(words)
    assert segmenter.steps_taken == len(
        {word[: end + 1] for word in words for end in range(len(word))}
    )


@pytest.mark.parametrize("remembered_bytes, segmented", [(1000, 4), (8, 5), (1, 6)])
def test_cached_words_are_not_segmented_again(
    content, library, remembered_bytes, segmented
):
    codec = SentencePieceCodec(parse_piece_model(content), remembered_bytes)
    for texts in ["one two", "two"], [], ["two one"], ["six ten"], ["one"]:
        assert codec.encode(pa.array(texts, pa.string())).to_pylist() == [
            library.encode(text) for text in texts
        ]
    assert codec.words_segmented == segmented


def test_words_are_split_at_boundaries_no_piece_spans(content, library):
    texts = [f"page\n{number}" for number in range(1000)]
    codec = SentencePieceCodec(parse_piece_model(content))
    assert codec.encode(pa.array(texts)).to_pylist() == library.encode(texts)
    assert codec.words_segmented == len([" page", *"\n0123456789"])


def test_consecutive_unknown_characters_map_to_one_id_without_byte_fallback(content):
    model = replace(parse_piece_model(content), byte_ids={})
    ids = SentencePieceCodec(model).encode(pa.array(["a🦀\n🦀b"]))
    assert ids.to_pylist() == [[model.ids[" a"], model.unknown_id, model.ids["b"]]]


def test_applies_supported_model_settings_and_rejects_unsupported_ones(content):
    texts = ["  two   spaces ", " ", ""]
    ids = SentencePieceCodec(parse_piece_model(content + SQUEEZE_SPACES)).encode(
        pa.array(texts)
    )
    assert ids.to_pylist() == SentencePieceProcessor(
        model_proto=content + SQUEEZE_SPACES
    ).encode(texts)
    with pytest.raises(ValueError, match="unigram and BPE"):
        parse_piece_model(content + AS_WORD_MODEL)


def test_decodes_control_and_invalid_ids(codec, library):
    incomplete_utf8_id = library.piece_to_id("<0xE2>")
    ids = [
        [1, *library.encode("hi"), 2],
        [incomplete_utf8_id],
        [*library.encode("a"), None, 10**6],
        [],
        None,
    ]
    assert codec.decode(pa.array(ids)).to_pylist() == ["hi", "�", "a ⁇  ⁇ ", "", None]


def test_sample_document_ids_match_sentencepiece(spark, library):
    table = (
        pq.read_table(f"{data_dir('sf0.01')}/documents.parquet")
        .sort_by("doc_id")
        .to_pydict()
    )
    expected = [
        (id_, len(ids), ids, True)
        for id_, ids in zip(table["doc_id"], library.encode(table["text"]))
    ]
    assert rows(document_tokens(spark, data_dir("sf0.01"))) == expected


def test_edge_case_rows_round_trip_without_shuffle(spark):
    model = standard_piece_model()
    docs = documents(spark, [*enumerate(EDGE_CASE_TEXTS), (None, "a▁b"), (None, "a▁b")])
    encoded_df = encode_texts(with_conflicting_columns(docs, "token_ids"), model)
    assert "Exchange" not in get_physical_plan(encoded_df)
    assert rows(
        decode_tokens(encoded_df.drop("text"), model), "doc_id", "text"
    ) == rows(docs)
    assert rows(encoded_df.filter("doc_id < 2"), "n_tokens", "token_ids") == [
        (0, None),
        (0, []),
    ]
    assert rows(encode_texts(corpus(spark, []), model)) == []
