"""Helpers for building Spark SQL expressions as strings, which is much faster than `Column` calls for wide tables."""

from __future__ import annotations

from collections.abc import Iterable


def quote_identifier(name: str) -> str:
    """Quote a column name as a Spark SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Quote a Python string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> str:
    """Build a SQL literal for an array of strings."""
    return f"CAST(array({', '.join(map(quote_literal, values))}) AS ARRAY<STRING>)"


def inline_struct(struct_expr: str) -> str:
    """Build SQL that expands an expensive struct expression into columns.

    A generator avoids recomputation: Spark would copy a plain column's expression into every filter that uses it.
    """
    return f"inline(array({struct_expr}))"
