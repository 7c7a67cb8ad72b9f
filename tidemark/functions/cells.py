"""Strict type coercion and length checks for string cells.

Each function takes a SQL expression and returns one. Loads apply these rules to hundreds of
columns, and a SQL string reaches the JVM in one call, whereas a `Column` tree needs one per node.

Coercion rules return null for invalid input. Spark's built-in casts are too lenient on their
own: they accept 'yes' as a boolean, '1d' as a number and '2024-1-2' as a date.
"""

from __future__ import annotations


def empty_to_null(cell: str) -> str:
    """Convert empty strings to null and leave other values unchanged."""
    return f"IF({cell} != '', {cell}, NULL)"


def coerce_boolean(cell: str) -> str:
    """Parse a boolean: exactly 0 or 1, or case-insensitive true or false with optional surrounding whitespace."""
    return (
        f"CASE WHEN {cell} = '0' THEN false WHEN {cell} = '1' THEN true "
        rf"WHEN {cell} RLIKE r'(?i)\A\s*false\s*\z' THEN false "
        rf"WHEN {cell} RLIKE r'(?i)\A\s*true\s*\z' THEN true END"
    )


def coerce_int(cell: str) -> str:
    """Parse a 32-bit integer, allowing a sign and surrounding whitespace."""
    return rf"IF({cell} RLIKE r'\A\s*[+-]?\d+\s*\z', try_cast({cell} AS INT), NULL)"


def coerce_double(cell: str) -> str:
    """Parse a finite double, allowing a sign, comma separators, an exponent and surrounding whitespace."""
    pattern = r"\A\s*[+-]?(\d[\d,]*(\.\d*)?|\.\d+)([eE][+-]?\d+)?\s*\z"
    number = f"try_cast(replace({cell}, ',', '') AS DOUBLE)"
    is_finite = f"abs({number}) < double('inf')"
    return f"IF({cell} RLIKE r'{pattern}', IF({is_finite}, {number}, NULL), NULL)"


def coerce_datetime(cell: str) -> str:
    """Parse a valid timestamp formatted exactly as yyyy-MM-dd HH:mm:ss, or as yyyy-MM-dd for midnight."""
    pattern = r"\A(?!0000)\d{4}-\d\d-\d\d( \d\d:\d\d:\d\d)?\z"
    return f"IF({cell} RLIKE r'{pattern}', try_cast({cell} AS TIMESTAMP_NTZ), NULL)"


COERCION_RULES = {
    "String": empty_to_null,
    "Boolean": coerce_boolean,
    "Int32": coerce_int,
    "Double": coerce_double,
    "DateTime": coerce_datetime,
}


def is_invalid_cell(cell: str, data_type: str) -> str:
    """Check whether a cell fails coercion to the type named by `data_type`. Null and empty cells are valid."""
    when_clauses = " ".join(
        f"WHEN '{type_name}' THEN {rule(cell)} IS NULL"
        for type_name, rule in COERCION_RULES.items()
    )
    return f"IF({cell} != '', CASE {data_type} {when_clauses} END, false)"


def utf16_length(cell: str) -> str:
    """Return the length in UTF-16 code units. Characters above U+FFFF count as two."""
    surrogate_pair_count = rf"regexp_count({cell}, r'[\x{{10000}}-\x{{10FFFF}}]')"
    return f"(length({cell}) + IF(octet_length({cell}) = length({cell}), 0, {surrogate_pair_count}))"


def is_too_long(cell: str, max_length: str) -> str:
    """Check whether a cell exceeds `max_length` UTF-16 code units. A cheap byte-length check rules out most cells."""
    return f"IF(octet_length({cell}) > {max_length}, {utf16_length(cell)} > {max_length}, false)"
