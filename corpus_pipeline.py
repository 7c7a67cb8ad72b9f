"""Corpus preprocessing pipeline: filter, deduplicate, mix and tokenize raw documents.

Each stage takes the Spark session, the previous stage's output and the input table directory.
Its output is written to Parquet and read back by the next stage.

All stages ignore extra columns, accept nulls in any column and return empty output for empty input. Texts
with no words pass the filters but are dropped by the mixing stage, which treats null as a regular source.
Exact duplicate rows are treated identically until the near-duplicate stage keeps one of them.
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.jaccard_join import drop_near_duplicates
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.queries import (
    TOXIC_FROM,
    read_documents,
    read_table,
    standard_mix,
    standard_piece_model,
)
from tidemark.llm.tokenizing import encode_texts
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.scratch import materialize, new_scratch_path, scratch_scope
from tidemark.session import build_session
from tidemark.sources.tables import Journal

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents in `sf_dir` and drop the documents it flags."""
    model = fit_toxicity(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels")
    )
    return (
        score_toxicity(docs, model)
        .filter(F.col("toxicity") < TOXIC_FROM)
        .select(DOCUMENT_COLUMNS)
    )


def remove_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate long lines shared by five or more documents, keeping them only in the last document."""
    return _recompute_n_chars(dedup_lines(docs, keep="last"))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return drop_near_duplicates(docs).select(DOCUMENT_COLUMNS)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the standard source mix, returning one row per document for each epoch it is sampled in."""
    return _recompute_n_chars(standard_mix(docs).apply(docs.select(DOCUMENT_COLUMNS)))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and verify that its token IDs decode back to the original text."""
    encoded = encode_texts(docs, standard_piece_model(), verify=True)
    return encoded.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", "round_trip"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_common_lines),
    ("jaccard_join", remove_near_duplicates),
    ("mixing", mix),
    ("sentencepiece", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, cleaning up intermediate data after each stage.

    Each stage is checkpointed to a numbered directory under `output` (a new scratch path by default). Completed
    stages are skipped, so an interrupted run can resume. Raises ValueError if `output` was built from other inputs.
    """
    if output:
        _validate_input_unchanged(spark, sf_dir, output)
    docs = read_documents(spark, sf_dir)
    checkpoints = Journal(spark, output or new_scratch_path(spark, "pipeline"))
    for name, stage in STAGES:
        with scratch_scope(spark):
            docs = checkpoints.find(name) or checkpoints.append(
                stage(spark, docs, sf_dir), name
            )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training tokens."
    )
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument(
        "output", help="the folder for each stage's result; give it again to resume"
    )
    args = parser.parse_args(argv)
    tokens_df = run(build_session("tidemark-corpus"), args.tables, args.output)
    row_count, token_count = tokens_df.agg(
        F.count("*"), F.zeroifnull(F.sum("n_tokens"))
    ).first()
    print(f"{row_count} rows with {token_count} tokens are in {args.output}.")


def _validate_input_unchanged(spark: SparkSession, sf_dir: str, output: str) -> None:
    """Check that a digest of the input file paths, sizes and modification times matches the first run's."""
    metadata_cols = (
        "_metadata.file_path",
        "_metadata.file_size",
        "_metadata.file_modification_time",
    )
    documents, labels = (
        read_table(spark, sf_dir, name).select(*metadata_cols)
        for name in ("documents", "labels")
    )
    digest = materialize(
        documents.union(labels).distinct().agg(F.expr("bit_xor(xxhash64(*)) AS digest"))
    )
    if (
        Journal(spark, f"{output}/_input").append(digest, "digest").first()
        != digest.first()
    ):
        raise ValueError(
            f"{output} holds the results of other tables than those in {sf_dir}; give a new folder."
        )


def _recompute_n_chars(docs: DataFrame) -> DataFrame:
    return docs.withColumn("n_chars", F.length("text").cast("long")).select(
        DOCUMENT_COLUMNS
    )


if __name__ == "__main__":
    main()
