import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import EDGE_CASE_TEXTS, documents, split_words
from tests.support import rows
from tidemark.llm.corpus import labelled_sample
from tidemark.llm.words import WordSpans, find_letter_words, text_blocks
from tidemark.session import create_local_df


def decode_words(words: WordSpans) -> list[list[str]]:
    vocabulary, codes = words.vocabulary()
    return [
        vocabulary.take(codes[words.rows == row]).to_pylist()
        for row in range(len(words.counts))
    ]


@settings(max_examples=200)
@given(st.lists(st.none() | st.text("ab\x00é \n\t", max_size=90)), st.integers(0, 3))
def test_word_spans_match_regex_reference(texts, offset):
    words = WordSpans(pa.array(texts, pa.string())[offset:])
    assert decode_words(words) == [split_words(text) for text in texts[offset:]]


def test_words_differing_in_one_byte_or_length_have_distinct_hashes():
    distinct_words = {
        "a" * prefix_len + middle + "a" * suffix_len
        for prefix_len in range(40)
        for middle in "b\x00"
        for suffix_len in range(40)
    }
    assert len(set(WordSpans(pa.array([" ".join(distinct_words)])).hashes())) == len(
        distinct_words
    )


def test_find_letter_words_drops_digits_and_punctuation_in_any_script():
    assert decode_words(
        find_letter_words(pa.array(["«Ça VA»—l'été2024 漢字。", None]))
    ) == [["ça", "va", "l", "été", "漢字"], []]


def test_text_blocks_cover_every_text_exactly_once():
    texts = pa.array(EDGE_CASE_TEXTS)
    assert [
        text for block in text_blocks(texts, 10) for text in texts[block].to_pylist()
    ] == EDGE_CASE_TEXTS


def test_balanced_sample_respects_size_limit_and_keeps_rare_label(spark):
    docs = documents(
        spark, [*((id_, "text") for id_ in range(1000)), (3, "again"), (None, "no id")]
    )
    labels = [(id_, "rare" if id_ < 5 else "common") for id_ in range(1000)] + [
        (None, "rare"),
        (7, None),
    ]
    sample_df = labelled_sample(
        docs,
        create_local_df(spark, labels, "doc_id BIGINT, kind STRING"),
        "kind",
        300,
        balanced=True,
    )
    assert sample_df.count() == 300
    assert (3, "again", "rare") in rows(sample_df)
