"""Checks on string columns. Only null and '' count as empty; whitespace-only strings do not."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.sql import quote_identifier


def all_non_empty(*column_names: str) -> Column:
    """Check that all given columns are non-null and non-empty. Never returns null, so it is safe to negate."""
    conditions = [
        f"{name} IS NOT NULL AND {name} != ''"
        for name in map(quote_identifier, column_names)
    ]
    return F.expr(" AND ".join(conditions) or "true")


def is_true(column_name: str) -> Column:
    """Check whether a boolean column is true, treating null as false."""
    return F.expr(f"{quote_identifier(column_name)} IS TRUE")


def blank_as_null(column: Column | str) -> Column:
    """Replace empty strings with null."""
    return F.nullif(column, F.lit(""))
