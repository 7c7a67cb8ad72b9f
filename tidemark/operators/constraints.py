"""Key and string length constraints that a relational target would enforce but Parquet does not."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cells
from tidemark.functions.sql import quote_identifier, quote_literal, string_array_literal
from tidemark.functions.text import all_non_empty
from tidemark.operators.coercion import error_when, pack_cells
from tidemark.operators.skew import lookup_join
from tidemark.specs import TableSpec

NULL_KEY = "null_key"
REPEATED_KEY = "repeated_key"
EXISTING_KEY = "existing_key"
TOO_LONG = "too_long"

_TOO_LONG_MESSAGE = "Column '%s' takes at most %d UTF-16 units."


def length_errors(
    limits: Mapping[str, int | None], packed_cells: str | None = None
) -> Column:
    """Return an array with one error for each string in a row that exceeds its length limit.

    Checks the columns named in `limits` or, if given, `packed_cells`, matched to `limits` by position.
    """
    name = f"{string_array_literal(limits)}[_cell.key]"
    limit = f"array({', '.join('NULL' if limit is None else str(limit) for limit in limits.values())})[_cell.key]"
    message = f"format_string({quote_literal(_TOO_LONG_MESSAGE)}, {name}, {limit})"
    error = error_when(
        cells.is_too_long("_cell.value", limit), name, TOO_LONG, "_cell.value", message
    )
    entries = (
        f"map_entries({packed_cells or pack_cells(map(quote_identifier, limits))})"
    )
    return F.expr(f"array_compact(transform({entries}, _cell -> {error}))")


def cell_length_errors(spec: TableSpec) -> Column:
    """Return the `length_errors` for the `cells` column of a text row."""
    return length_errors(dict.fromkeys(spec.names) | spec.limits, "cells")


def exceeds_limits(limits: Mapping[str, int]) -> Column:
    """Return whether any of a small set of columns exceeds its length limit. Never null."""
    conditions = [
        cells.is_too_long(quote_identifier(name), str(limit))
        for name, limit in limits.items()
    ]
    return F.expr(" OR ".join(conditions) or "false")


def key_errors(key: str) -> Column:
    """Return an array of a row's key errors. Requires the `key_repeated` and `key_exists` columns."""
    key_name = quote_literal(key)
    key_col = quote_identifier(key)
    errors = [
        error_when(
            f"coalesce({key_col}, '') = ''",
            key_name,
            NULL_KEY,
            key_col,
            "'The key is empty.'",
        ),
        error_when(
            "key_repeated",
            key_name,
            REPEATED_KEY,
            key_col,
            "'Another row of the input has this key.'",
        ),
        error_when(
            "key_exists",
            key_name,
            EXISTING_KEY,
            key_col,
            "'The table already has this key.'",
        ),
    ]
    return F.expr(f"array_compact(array({', '.join(errors)}))")


def summarize_keys(
    df: DataFrame, key: str, position_cols: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return one row per non-empty key with its first position, `key_repeated` and `key_exists`."""
    existing_keys = existing.select(
        F.col(key).cast("string"), F.lit(True).alias("_stored")
    )
    return (
        df.filter(all_non_empty(key))
        .groupBy(key)
        .agg(
            F.min(F.struct(*position_cols)).alias("_first"),
            F.expr("count(*) > 1 AS key_repeated"),
        )
        .join(existing_keys, key, "left")
        .selectExpr(
            quote_identifier(key),
            "_first.*",
            "key_repeated",
            "_stored IS NOT NULL AS key_exists",
        )
    )


def flag_key_conflicts(
    df: DataFrame, key: str, position_cols: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Add `key_repeated` and `key_exists` to every row. Both are null for rows without a conflict."""
    conflicts = (
        summarize_keys(df, key, position_cols, existing)
        .filter("key_repeated OR key_exists")
        .drop(*position_cols)
    )
    return lookup_join(df, conflicts, [key], spread_by=F.struct(*position_cols))


def check_constraints(
    df: DataFrame, spec: TableSpec, position_cols: Sequence[str], existing: DataFrame
) -> DataFrame:
    """Return one row per violation with `position_cols`, `column_name`, `violation`, the key and `length_units`.

    Length checks need no shuffle. Only the key and position columns are shuffled.
    """
    id_cols = [*position_cols, spec.key]
    flagged_keys = flag_key_conflicts(
        df.select(*id_cols), spec.key, position_cols, existing
    )
    errors = flagged_keys.select(*id_cols, F.inline(key_errors(spec.key))).unionByName(
        df.select(*id_cols, F.inline(cell_length_errors(spec)))
    )
    return errors.selectExpr(
        *map(quote_identifier, position_cols),
        "column_name",
        "problem AS violation",
        quote_identifier(spec.key),
        f"IF(problem = '{TOO_LONG}', {cells.utf16_length('cell_value')}, NULL) AS length_units",
    )
