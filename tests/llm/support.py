"""Helpers for building small test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.session import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "12 345 !?",
    "Ünï cödé 漢字 🙂 no\u00a0break a\x00b \x1cx\u2028y",
    "x" * 100_000,
    "ab " * 40_000,
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def random_text(seed: object, n_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    """Generate deterministic random words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 9))) for _ in range(n_words)
    )


# Exceeds the block size that tasks use to process text.
VERY_LONG_TEXT = random_text("very long", 200_000, "qxz")


def corpus(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential IDs starting at 0."""
    return documents(spark, enumerate(texts))


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id BIGINT, text STRING")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add dummy columns with the given names, plus ones that collide with the operators' internal columns."""
    return df.withColumns(
        {
            name: F.lit("clutter")
            for name in ("_key", "_salt", "digest", "label", "note", *names)
        }
    )
