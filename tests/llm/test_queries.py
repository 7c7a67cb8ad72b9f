"""Tests for the queries and the corpus pipeline on sample and empty tables."""

from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_matches_sql, data_dir, rows, run_concurrently
from tidemark.llm import queries, queries_sql
from tidemark.scratch import materialize
from tidemark.session import create_local_df

EXACT_QUERIES = [
    "common_lines",
    "near_duplicate_groups",
    "archived_pages",
    "exact_duplicates",
    "collocations",
]
OTHER_QUERIES = [
    "source_mix",
    "document_quality",
    "similar_embeddings",
    "document_toxicity",
    "document_languages",
    "document_tokens",
    "repeated_passages",
    "token_alignments",
]


@pytest.fixture(scope="module")
def sql_checks(request, spark):
    def check(name: str) -> None:
        input_dir = data_dir("sf0.01")
        assert_matches_sql(
            getattr(queries, name)(spark, input_dir),
            getattr(queries_sql, name.upper()),
            input_dir,
        )

    return run_concurrently(request, check)


@pytest.fixture(scope="module")
def empty_checks(request, spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("empty")
    for table in (
        "documents.parquet",
        "embeddings.parquet",
        "labels.parquet",
        "pages.parquet",
    ):
        pq.write_table(
            pq.read_schema(f"{data_dir('sf0.001')}/{table}").empty_table(),
            input_dir / table,
        )

    def check(name: str) -> None:
        assert (
            rows(getattr(queries, name, corpus_pipeline.run)(spark, str(input_dir)))
            == []
        )

    return run_concurrently(request, check)


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(sql_checks, name):
    sql_checks[name].result()


@pytest.mark.parametrize("name", ["pipeline", *EXACT_QUERIES, *OTHER_QUERIES])
def test_empty_tables_return_no_rows(empty_checks, name):
    empty_checks[name].result()


def test_each_pipeline_stage_applies_its_transformation(spark):
    input_dir = data_dir("sf0.01")
    stage_dfs = [queries.read_table(spark, input_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], input_dir)))
    *corpus_dfs, tokens_df = stage_dfs
    assert all(df.dtypes == corpus_dfs[0].dtypes for df in corpus_dfs)
    assert all(df.filter("n_chars != length(text)").isEmpty() for df in corpus_dfs[2:])
    raw, non_toxic, trimmed, deduplicated = (
        dict(rows(df, "doc_id", "text")) for df in corpus_dfs[:4]
    )
    mixed = rows(corpus_dfs[4], "doc_id", "text")

    labels = rows(queries.read_table(spark, input_dir, "labels"), "doc_id", "toxic")
    assert (
        non_toxic.items() < raw.items()
        and sum((id_ in non_toxic) == toxic for id_, toxic in labels) <= 5
    )
    assert trimmed.keys() == non_toxic.keys() and sum(map(len, trimmed.values())) < sum(
        map(len, non_toxic.values())
    )
    non_blank = [text for text in deduplicated.values() if split_words(text)]
    assert deduplicated.items() < trimmed.items() and len(set(non_blank)) == len(
        non_blank
    )
    word_count = sum(len(split_words(text)) for text in deduplicated.values())
    assert sum(len(split_words(text)) for _, text in mixed) == pytest.approx(
        1.5 * word_count, rel=0.001
    )
    assert set(Counter(id_ for id_, _ in mixed).values()) == {1, 2}
    assert rows(tokens_df, "doc_id", "round_trip") == [(id_, True) for id_, _ in mixed]


def test_every_stage_handles_edge_case_rows_and_conflicting_columns(spark):
    edge_case_rows = [
        (id_, text, None, None, None)
        for id_, text in enumerate([*EDGE_CASE_TEXTS, VERY_LONG_TEXT])
    ]
    duplicate_rows = [(20, random_text(1, 30), "en", "a", 0)] * 3 + [
        (None, random_text(2, 30), "en", "a", 0)
    ] * 2
    docs = create_local_df(
        spark,
        edge_case_rows + duplicate_rows,
        "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    )
    counts = []
    for _, stage in corpus_pipeline.STAGES:
        input_df = with_conflicting_columns(
            docs, "toxicity", "n_lines", "component_id", "size", "epoch", "token_ids"
        )
        docs = materialize(stage(spark, input_df, data_dir("sf0.001")))
        counts.append(docs.count())
    assert (
        counts[:3]
        == [len(edge_case_rows) + 5, len(edge_case_rows) + 5, len(edge_case_rows) + 2]
        and counts[3] == counts[4]
    )
    assert {id_ for (id_,) in rows(docs.filter("round_trip"), "doc_id")} == {
        None,
        4,
        5,
        6,
        7,
        8,
        9,
        20,
    }


def test_pipeline_resumes_from_failed_stage(spark, tmp_path, monkeypatch, capsys):
    started_stages = []

    def make_stage(name: str, n_tokens_expr: str):
        def apply(spark, docs, input_dir):
            started_stages.append(name)
            return docs.selectExpr("doc_id", f"BIGINT({n_tokens_expr}) AS n_tokens")

        return name, apply

    argv = [data_dir("sf0.001"), str(tmp_path)]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "1"), make_stage("second", "raise_error('stopped')")],
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        corpus_pipeline.main(argv)
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [make_stage("first", "100"), make_stage("second", "n_tokens + 1")],
    )
    corpus_pipeline.main(argv)
    corpus_pipeline.main(argv)

    count = queries.read_table(spark, data_dir("sf0.001"), "documents").count()
    assert started_stages == ["first", "second", "second"]
    assert capsys.readouterr().out.count(f"{count} rows with {2 * count} tokens") == 2
    with pytest.raises(ValueError, match="results of other tables"):
        corpus_pipeline.main([data_dir("sf0.01"), str(tmp_path)])


def test_duplicate_pages_become_revisits_of_first_page_unless_short(spark, tmp_path):
    long_html, short_html = "<p>é</p>" * 12, "x" * 99
    html_by_id = {
        7: long_html,
        3: long_html,
        9: long_html,
        4: short_html,
        5: short_html,
        1: None,
        2: "",
        6: short_html + "x",
        8: short_html + "x",
    }
    pages = pa.table(
        {
            "page_id": list(html_by_id),
            "url": ["https://a.example/"] * len(html_by_id),
            "html": list(html_by_id.values()),
        }
    )
    pq.write_table(pages, tmp_path / "pages.parquet")
    archived_df = queries.archived_pages(spark, str(tmp_path))
    revisits = rows(
        archived_df.filter("record_type = 'revisit'"),
        "page_id",
        "payload_bytes",
        "refers_to",
    )
    assert revisits == [(7, 108, 3), (8, 100, 6), (9, 108, 3)]
    assert_matches_sql(archived_df, queries_sql.ARCHIVED_PAGES, str(tmp_path))
