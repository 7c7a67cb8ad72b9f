"""Cast string rows to typed rows and report every cell that fails to convert.

Exports are wide and sparse, so each row is packed into a single `cells` column: a map from
column index in the table spec to non-empty string value. Validation then runs only on populated
cells, and query plans stay narrow until `coerce_table` expands the map into columns.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.cells import COERCION_RULES, is_invalid_cell
from tidemark.functions.sql import quote_identifier, quote_literal, string_array_literal
from tidemark.specs import TableSpec

BAD_CELL = "bad_cell"

# Conversion error template. The arguments are the cell value, target type and column name.
_BAD_CELL_MESSAGE = "Failed to convert '%s' to %s for column '%s'."


def pack_cells(column_exprs: Iterable[str]) -> str:
    """Build the SQL for a `cells` map from one string-valued SQL expression per declared column."""
    column_exprs = list(column_exprs)
    indexes_sql = ", ".join(map(str, range(len(column_exprs))))
    values_sql = ", ".join(column_exprs)
    entries_sql = f"arrays_zip(CAST(array({indexes_sql}) AS ARRAY<INT>), CAST(array({values_sql}) AS ARRAY<STRING>))"
    return f"map_from_entries(filter({entries_sql}, _cell -> _cell.`1` != ''))"


def conform_schema(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Conform a DataFrame of strings to `spec`, returning the `keep` columns, the raw key and `cells`.

    Column matching is case-insensitive. Missing columns are treated as empty and extra columns are dropped.
    """
    source_columns = {
        name.lower(): quote_identifier(name) for name in reversed(df.columns)
    }
    column_exprs = {
        name: f"string({source_columns.get(name.lower(), 'NULL')})"
        for name in spec.names
    }
    key_expr = f"{column_exprs[spec.key]} AS {quote_identifier(spec.key)}"
    return df.selectExpr(
        *map(quote_identifier, keep),
        key_expr,
        f"{pack_cells(column_exprs.values())} AS cells",
    )


def error_when(
    condition: str, column_name: str, error_code: str, cell_value: str, message: str
) -> str:
    """Build the SQL for an error struct, null unless `condition` is true. All arguments except `error_code` are SQL."""
    fields_sql = f"{column_name} AS column_name, '{error_code}' AS problem, {cell_value} AS cell_value, {message} AS message"
    return f"IF({condition}, struct({fields_sql}), NULL)"


def conversion_errors(spec: TableSpec) -> Column:
    """Return an array with one error for each entry in `cells` that fails to convert, in column order."""
    name_sql, type_sql = _column_name_and_type_sql(spec, "_cell.key")
    message_sql = f"format_string({quote_literal(_BAD_CELL_MESSAGE)}, _cell.value, {type_sql}, {name_sql})"
    error_sql = error_when(
        is_invalid_cell("_cell.value", type_sql),
        name_sql,
        BAD_CELL,
        "_cell.value",
        message_sql,
    )
    return F.expr(f"array_compact(transform(map_entries(cells), _cell -> {error_sql}))")


def cells_by_name(spec: TableSpec) -> Column:
    """Return `cells` keyed by column name, for storing rows in a human-readable form."""
    return F.expr(
        f"transform_keys(cells, (_index, _text) -> {string_array_literal(spec.names)}[_index])"
    )


def coerce_table(df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()) -> DataFrame:
    """Expand `cells` into the typed columns of `spec`, followed by the `keep` columns. Invalid cells become null."""
    cast_exprs = [
        f"{COERCION_RULES[column.data_type](f'cells[{index}]')} AS {quote_identifier(column.name)}"
        for index, column in enumerate(spec.columns)
    ]
    return df.selectExpr(*cast_exprs, *map(quote_identifier, keep))


def split_valid_invalid(df: DataFrame, spec: TableSpec) -> tuple[DataFrame, DataFrame]:
    """Split into valid rows and invalid rows with an `errors` column. Any invalid cell rejects the entire row."""
    errors = conversion_errors(spec)
    return df.filter(F.size(errors) == 0), df.filter(F.size(errors) > 0).withColumn(
        "errors", errors
    )


def unpivot_cells(
    df: DataFrame, spec: TableSpec, keep: Sequence[str] = ()
) -> DataFrame:
    """Return one row per non-empty cell, with the `keep` columns, `column_name`, `data_type` and `cell_value`."""
    keep_columns = list(map(quote_identifier, keep))
    name_sql, type_sql = _column_name_and_type_sql(spec, "_index")
    exploded_df = df.selectExpr(
        *keep_columns, "explode_outer(cells) AS (_index, cell_value)"
    ).filter("_index IS NOT NULL")
    return exploded_df.selectExpr(
        *keep_columns,
        f"{name_sql} AS column_name",
        f"{type_sql} AS data_type",
        "cell_value",
    )


def _column_name_and_type_sql(spec: TableSpec, index_sql: str) -> tuple[str, str]:
    """Build SQL expressions for the name and data type of the column at `index_sql`."""
    data_types = (column.data_type for column in spec.columns)
    return (
        f"{string_array_literal(spec.names)}[{index_sql}]",
        f"{string_array_literal(data_types)}[{index_sql}]",
    )
