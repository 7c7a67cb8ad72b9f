import numpy as np
import pytest

from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.queries import standard_piece_model
from tidemark.llm.tokenizing import encode_texts
from tidemark.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from tidemark.llm.words import text_blocks
from tidemark.session import limit_arrow_batches

OPERATORS = {
    "encode_texts": lambda docs: encode_texts(
        docs, standard_piece_model(), verify=True
    ).filter("round_trip"),
    "fit_toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity(docs, docs.selectExpr("doc_id", "0 AS toxic"))
    ),
    "score_toxicity": lambda docs: score_toxicity(
        docs, ToxicityModel(("page",), np.ones((1, 2)), 0.0)
    ),
    "dedup_lines": dedup_lines,
    "drop_near_duplicates": drop_near_duplicates,
}


@pytest.mark.parametrize("name", OPERATORS)
def test_large_partition_is_split_into_small_arrow_batches(spark, monkeypatch, name):
    def text_blocks_with_size_check(texts, limit):
        if texts.nbytes > 4 << 20:
            raise ValueError(f"A worker got {texts.nbytes} bytes of text at once.")
        return text_blocks(texts, limit)

    monkeypatch.setattr("tidemark.llm.corpus.text_blocks", text_blocks_with_size_check)
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 1)
    docs = session.range(100, 200, numPartitions=1).selectExpr(
        "id AS doc_id", "repeat(' page' || id, 8000) AS text"
    )
    assert sorted(OPERATORS[name](docs).toArrow()["doc_id"].to_pylist()) == list(
        range(100, 200)
    )


def test_existing_batch_limit_is_not_overridden(spark):
    session = spark.newSession()
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    session.conf.set(config_key, "32m")
    limit_arrow_batches(session)
    assert session.conf.get(config_key) == "32m"
