"""Queries that run the corpus operators with production settings on a directory of Parquet tables."""

from __future__ import annotations

import hashlib
import os
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.llm.alignment import align_corpus
from tidemark.llm.exact_dedup import dedup_exact, normalize_whitespace
from tidemark.llm.jaccard_join import jaccard_join
from tidemark.llm.language import fit_languages, identify_languages
from tidemark.llm.line_dedup import dedup_lines
from tidemark.llm.mixing import MixPlan, MixOptions, mix_sources
from tidemark.llm.neighbours import nearest_neighbours
from tidemark.llm.passage_dedup import dedup_passages
from tidemark.llm.phrases import mine_phrases, top_phrases
from tidemark.llm.piece_model import PieceModel, load_piece_model
from tidemark.llm.quality import fit_quality, score_quality
from tidemark.llm.token_pair import TokenizerPair, load_tokenizer_pair
from tidemark.llm.tokenizing import encode_texts
from tidemark.llm.toxicity import fit_toxicity, score_toxicity
from tidemark.llm.warc_reader import read_index, read_records, resolve_revisits
from tidemark.llm.warc_writer import PAGE_ID_HEADER, write_packages
from tidemark.operators.ordering import number_rows
from tidemark.operators.skew import repartition_if_small
from tidemark.scratch import new_scratch_path

TOXIC_FROM = 0.5

_SOURCE_WEIGHTS = [3, 1, 2]
_MIX = MixOptions(scale=1.5, max_epochs=2)
_PIECE_MODEL = "piece_bpe_32k.model"
_BYTE_BPE = "byte_bpe_50k.json"
_PHRASES_PER_LANGUAGE = 2000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "documents"), "doc_id")


def standard_mix(docs: DataFrame) -> MixPlan:
    """Plan a mix of 1.5 times the corpus size, capped at two epochs.

    Sources are sorted with nulls last and assigned the repeating weights 3, 1, 2, 3, ...
    """
    sources = docs.selectExpr(
        "source IS NULL AS unnamed", "STRING(source) AS source"
    ).distinct()
    weight = F.lit(_SOURCE_WEIGHTS)[
        ((F.col("place") - 1) % len(_SOURCE_WEIGHTS)).cast("int")
    ]
    weights = number_rows(sources, ["unnamed", "source"], "place").rows.withColumn(
        "weight", weight
    )
    return mix_sources(docs, weights, _MIX)


def standard_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the 32,000-piece model from `tokenizer_dir`, which defaults to the TOKENIZER_DIR environment variable."""
    return load_piece_model(_resolve_tokenizer_dir(tokenizer_dir) / _PIECE_MODEL)


def standard_tokenizer_pair(tokenizer_dir: str | None = None) -> TokenizerPair:
    """Load the 50,000-entry byte-level tokenizer and the 32,000-piece model, located as in `standard_piece_model`."""
    directory = _resolve_tokenizer_dir(tokenizer_dir)
    return load_tokenizer_pair(directory / _BYTE_BPE, directory / _PIECE_MODEL)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the standard mix samples from each document, with its source's size and target."""
    mix = standard_mix(read_documents(spark, data_dir))
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base rules and the model trained on `labels`."""
    docs = read_documents(spark, data_dir)
    scored = score_quality(
        docs, fit_quality(docs, read_table(spark, data_dir, "labels"))
    )
    stat_columns = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    return scored.select(
        "doc_id", *stat_columns, "base_failed", "kept", "quality_score"
    )


def similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbours, among all embeddings, of each embedding whose id is divisible by 50."""
    vectors = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"), k=5)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").filter(~_is_held_out())
    )
    scored = score_toxicity(docs, model).select(
        "doc_id", _is_held_out(), F.col("toxicity").alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the 20% holdout set."""
    docs = read_documents(spark, data_dir)
    predictions = identify_languages(docs, fit_languages(docs.filter(~_is_held_out())))
    score_columns = F.col("lang_score").alias("score"), F.col("lang_rejected").alias(
        "rejected"
    )
    return predictions.select("doc_id", _is_held_out(), "lang_pred", *score_columns)


def common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing long lines shared by five or more documents from all but the last."""
    return dedup_lines(read_documents(spark, data_dir), keep="last").selectExpr(
        "doc_id",
        "n_lines",
        "BIGINT(size(dropped_lines)) AS n_dropped",
        "sha2(coalesce(text, ''), 256) AS kept_sha256",
    )


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token ids and whether they round-trip to the original text."""
    encoded = encode_texts(
        read_documents(spark, data_dir), standard_piece_model(), verify=True
    )
    return encoded.select("doc_id", "n_tokens", "token_ids", "round_trip")


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that occur earlier in the corpus, and return each document's text and removed spans."""
    return dedup_passages(read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "removed_words",
        "BIGINT(size(removed_spans)) AS n_removed_spans",
        "removed_spans",
        "text",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using five-word shingles and a Jaccard threshold of 0.75."""
    grouped = jaccard_join(read_documents(spark, data_dir)).documents
    return grouped.select("doc_id", "n_shingles", "component_id", "class_id")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC packages in scratch space, then read them back and return each page's metadata."""
    packages = write_packages(
        read_table(spark, data_dir, "pages"), new_scratch_path(spark, "archive")
    )
    records = read_records(read_index(packages)).selectExpr(
        "record_id",
        "record_type",
        "refers_to_id",
        f"BIGINT(headers['{PAGE_ID_HEADER.lower()}']) AS page_id",
        "BIGINT(length(payload)) AS payload_bytes",
        "sha2(payload, 256) AS payload_digest",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).selectExpr(
        "page_id",
        "coalesce(original.payload_bytes, payload_bytes) AS payload_bytes",
        "coalesce(original.payload_digest, payload_digest) AS payload_digest",
        "record_type",
        "original.page_id AS refers_to",
    )


def token_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each document's byte-level and SentencePiece tokens, and report how frequent its links are in the corpus."""
    aligned = align_corpus(
        read_documents(spark, data_dir),
        standard_tokenizer_pair(),
        abridge=_sha256_unless_empty,
    )
    count_columns = "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"
    return aligned.documents.select(
        "doc_id", *count_columns, F.col("groups").alias("groups_sha256")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, after whitespace normalization, and the group's retained document."""
    docs = read_documents(spark, data_dir).withColumn(
        "text_sha256", F.sha2(normalize_whitespace(), 256)
    )
    return dedup_exact(docs).select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's 2,000 highest-scoring two- or three-word phrases that occur at least ten times."""
    ranked = top_phrases(
        mine_phrases(read_documents(spark, data_dir)), _PHRASES_PER_LANGUAGE
    )
    count_columns = (
        "count AS a",
        "left_count AS l",
        "right_count AS r",
        "lang_words AS n",
    )
    return ranked.selectExpr("lang", "rank", "phrase", *count_columns, "score")


def _sha256_unless_empty(texts: pa.Array) -> pa.Array:
    contents = texts.cast(pa.binary()).to_pylist()
    return pa.array(
        [
            hashlib.sha256(content).hexdigest() if content else ""
            for content in contents
        ],
        pa.string(),
    )


def _resolve_tokenizer_dir(tokenizer_dir: str | None) -> Path:
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(
            f"Set TOKENIZER_DIR to the folder that holds {_PIECE_MODEL} and {_BYTE_BPE}."
        )
    return Path(directory)


def _is_held_out() -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % 5).eqNullSafe(0).alias("held_out")
