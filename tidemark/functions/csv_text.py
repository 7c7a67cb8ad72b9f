"""Parse and format CSV records as arrays of cells, for files whose schema is not known in advance.

Each function takes SQL expressions and returns one.
"""

from __future__ import annotations

from collections.abc import Sequence

from tidemark.functions.sql import string_array_literal

# Possessive quantifiers keep matching linear and avoid stack overflows, regardless of cell length.
_PLAIN_TEXT = r'[^,"]*+'
_QUOTED_TEXT = r'(?:[^"]++|"")*+'
_RECORD_TEMPLATE = r"\A(?:{0})(?:,(?:{0}))*+\z"
_PLAIN_RECORD = _RECORD_TEMPLATE.format(f'"{_PLAIN_TEXT}"|{_PLAIN_TEXT}')
_CLOSED_RECORD = _RECORD_TEMPLATE.format(f'(?:"{_QUOTED_TEXT}"|(?!"))[^,]*+')
_CELL_IN_FILE = rf'(?:"{_QUOTED_TEXT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_FIRST_RECORD = rf"\A\x{{FEFF}}?+(?:\r?\n)*+({_CELL_IN_FILE}(?:,{_CELL_IN_FILE})*+)"


def split_cells(record: str) -> str:
    """Split a record into cells, unquoting each cell's leading quoted section and keeping any text after it."""
    unquoted = rf"""CASE
        WHEN NOT startswith(_cell, '"') THEN _cell
        WHEN locate('"', _cell, 2) = length(_cell) THEN replace(_cell, '"', '')
        ELSE replace(regexp_extract(_cell, r'\A"({_QUOTED_TEXT})'), '""', '"')
            || regexp_replace(_cell, r'\A"{_QUOTED_TEXT}"?', '')
    END"""
    cells = f"""regexp_extract_all(concat({record}, ','), r'((?:"{_QUOTED_TEXT}")?+[^,]*+),')"""
    return f"transform({cells}, _cell -> {unquoted})"


def parse_record(record: str, is_unclosed: str = "false") -> str:
    """Parse a record into a struct with its `cells`, or its raw text as `unclosed_record` if a quote is unclosed.

    When `is_unclosed` is true, the record is already known to be unclosed and `record` may be any fragment of it.
    """
    unclosed_struct = (
        f"struct(CAST(array() AS ARRAY<STRING>) AS cells, {record} AS unclosed_record)"
    )
    # Fast path: most records have no embedded commas or quotes and can simply be split on commas.
    return f"""CASE
        WHEN {is_unclosed} THEN {unclosed_struct}
        WHEN NOT contains({record}, '"') OR {record} RLIKE r'{_PLAIN_RECORD}'
            THEN struct(split(replace({record}, '"', ''), ',') AS cells, string(NULL) AS unclosed_record)
        WHEN {record} RLIKE r'{_CLOSED_RECORD}'
            THEN struct({split_cells(record)} AS cells, string(NULL) AS unclosed_record)
        ELSE {unclosed_struct}
    END"""


def first_record(file_text: str) -> str:
    """Extract the first record from a file's full text, or '' if the file is empty."""
    return f"regexp_extract({file_text}, r'{_FIRST_RECORD}')"


def header_indexes(header: str, column_names: Sequence[str]) -> str:
    """Return the zero-based index of each column's first case-insensitive match in `header`, or -1 if missing."""
    indexes = f"transform({string_array_literal(map(str.lower, column_names))}, _name -> int(array_position(_lowered, _name)) - 1)"
    return f"transform(array(transform({header}, _name -> lower(_name))), _lowered -> {indexes})[0]"


def pad_or_truncate_cells(cells: str, width: str) -> str:
    """Return exactly `width` cells, dropping extra cells or padding with ''."""
    resized = (
        f"slice(concat({cells}, array_repeat('', {width} - size({cells}))), 1, {width})"
    )
    return f"IF(size({cells}) = {width}, {cells}, {resized})"


def to_quoted_line(cells: str) -> str:
    """Format cells as a CSV line with every field quoted and a trailing newline. Nulls become empty strings."""
    escaped = f"""transform({cells}, _cell -> replace(_cell, '"', '""'))"""
    return f"""concat('"', array_join({escaped}, '","', ''), '"', chr(10))"""
