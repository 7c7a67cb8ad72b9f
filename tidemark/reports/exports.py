"""Profiling and validation reports for text exports, run before loading."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions import cells
from tidemark.functions.csv_text import first_record, header_indexes, split_cells
from tidemark.functions.sql import quote_identifier, string_array_literal
from tidemark.functions.text import all_non_empty
from tidemark.operators.coercion import coerce_table, split_valid_invalid, unpivot_cells
from tidemark.operators.skew import salted_join
from tidemark.session import create_local_df
from tidemark.specs import ColumnSpec, TableSpec

_VALUE_COLUMNS = {
    "Boolean": "boolean_value",
    "Int32": "int_value",
    "Double": "double_value",
    "DateTime": "time_value",
}


def convert_cells(
    raw_df: DataFrame, spec: TableSpec, position_cols: Sequence[str]
) -> DataFrame:
    """Return each non-empty boolean, numeric and datetime cell with its parsed value in the column for its type."""
    value_exprs = [
        f"IF(data_type = '{data_type}', {cells.COERCION_RULES[data_type]('cell_value')}, NULL) AS {name}"
        for data_type, name in _VALUE_COLUMNS.items()
    ]
    cell_cols = [*map(quote_identifier, position_cols), "column_name", "cell_value"]
    is_valid = " OR ".join(f"{name} IS NOT NULL" for name in _VALUE_COLUMNS.values())
    return (
        unpivot_cells(raw_df, spec, position_cols)
        .filter("data_type != 'String'")
        .selectExpr(*cell_cols, *value_exprs)
        .selectExpr(*cell_cols, f"{is_valid} AS is_valid", *_VALUE_COLUMNS.values())
    )


def profile_columns(raw_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return empty, invalid, valid and distinct value counts and the maximum length for each column in `spec`.

    Cells are pre-aggregated by value, so each distinct string is parsed and measured only once.
    """
    column_stats = (
        unpivot_cells(raw_df, spec)
        .groupBy("column_name", "data_type", "cell_value")
        .count()
        .groupBy("column_name")
        .agg(
            F.expr("sum(count) AS filled"),
            F.expr(
                f"sum(IF({cells.is_invalid_cell('cell_value', 'data_type')}, count, 0)) AS bad_cells"
            ),
            F.expr("count(*) AS distinct_values"),
            F.expr(f"max({cells.utf16_length('cell_value')}) AS longest_units"),
        )
    )
    return (
        _column_specs_to_df(raw_df, spec.columns)
        .join(column_stats, "column_name", "left")
        .fillna(0)
        .selectExpr(
            "column_name",
            "data_type",
            f"{raw_df.count()}L - filled AS empty_cells",
            "bad_cells",
            "filled - bad_cells AS good_cells",
            "distinct_values",
            "longest_units",
        )
    )


def profile_column_lengths(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the maximum length and number of over-limit values for each declared string column in `df`."""
    string_columns = [
        column
        for column in spec.columns
        if column.is_text and column.name in df.columns
    ]
    column_names = [column.name for column in string_columns]
    length_expr = F.expr(f"{cells.utf16_length('cell_value')} AS units")
    length_counts = (
        df.unpivot([], column_names, "column_name", "cell_value")
        .dropna()
        .groupBy("column_name", length_expr)
        .count()
    )
    return (
        _column_specs_to_df(df, string_columns)
        .join(length_counts, "column_name", "left")
        .groupBy("column_name", "max_length")
        .agg(
            F.expr("coalesce(sum(count), 0) AS filled_rows"),
            F.expr("max(units) AS longest_units"),
            F.expr("sum(IF(units > max_length, count, 0)) AS rows_over"),
        )
    )


def diff_cells(
    raw_df: DataFrame,
    stored_df: DataFrame,
    spec: TableSpec,
    position_cols: Sequence[str],
) -> DataFrame:
    """Join incoming and stored rows on the key and return the cells that differ after type coercion."""
    compare_cols = [name for name in spec.names if name != spec.key]
    struct_expr = f"struct({', '.join(map(quote_identifier, compare_cols))})"
    id_cols = [*map(quote_identifier, position_cols), quote_identifier(spec.key)]
    # Force a sort-merge join: wide, sparse rows are much larger in memory than on disk, so broadcasting is unsafe.
    old_values_df = stored_df.selectExpr(
        quote_identifier(spec.key), f"{struct_expr} AS _old"
    ).hint("merge")
    matched_df = salted_join(
        raw_df.filter(all_non_empty(spec.key)),
        old_values_df,
        [spec.key],
        F.struct(*position_cols),
        "inner",
    )
    valid_df, _ = split_valid_invalid(matched_df, spec)
    typed_df = coerce_table(valid_df, spec, keep=[*position_cols, "_old"])
    change_kind_exprs = ", ".join(
        f"CASE WHEN _old.{name} <=> {name} THEN NULL WHEN _old.{name} IS NULL THEN 'filled' "
        f"WHEN {name} IS NULL THEN 'cleared' ELSE 'changed' END"
        for name in map(quote_identifier, compare_cols)
    )
    column_name_expr = f"{string_array_literal(compare_cols)}[pos] AS column_name"
    return (
        typed_df.selectExpr(*id_cols, f"array({change_kind_exprs}) AS kinds")
        .selectExpr(*id_cols, "posexplode_outer(kinds)")
        .filter("col IS NOT NULL")
        .selectExpr(*id_cols[:-1], column_name_expr, id_cols[-1], "col AS change_kind")
    )


def compare_headers(files: DataFrame, spec: TableSpec) -> DataFrame:
    """Compare each `file_text` header with `spec`, reporting matched, missing and extra (dropped) columns."""
    return (
        files.selectExpr("file_name", f"{first_record('file_text')} AS record")
        .selectExpr(
            "file_name", f"IF(record = '', array(), {split_cells('record')}) AS header"
        )
        .selectExpr("*", f"{header_indexes('header', spec.names)} AS slots")
        .selectExpr(
            "file_name",
            "size(array_remove(slots, -1)) AS matched_columns",
            "size(slots) - size(array_remove(slots, -1)) AS missing_columns",
            "filter(header, (name, slot) -> NOT array_contains(slots, slot)) AS extra_names",
            f"slots[{spec.names.index(spec.key)}] >= 0 AS has_key",
        )
    )


def _column_specs_to_df(df: DataFrame, columns: Sequence[ColumnSpec]) -> DataFrame:
    rows = [(column.name, column.data_type, column.max_length) for column in columns]
    return create_local_df(
        df.sparkSession, rows, "column_name STRING, data_type STRING, max_length INT"
    )
