"""DuckDB common table expressions and SQL helpers shared by the `*_sql` modules."""

from tidemark.queries.dataset import STORE_URL

LINK_CONTENT_FIELDS = (
    "linked_entity_id, content_document_id, is_deleted, share_type, visibility"
)
LINK_FIELDS = "id, linked_entity_id, content_document_id, is_deleted, system_modstamp, share_type, visibility"
RUN_TIME = "TIMESTAMP '2025-11-01'"

HAS_VALID_TIMESTAMP = "system_modstamp BETWEEN -62135596800000 AND 253402300799999"
IS_VALID_CHANGE = (
    f"coalesce(id <> '' AND content_document_id <> '' AND {HAS_VALID_TIMESTAMP}, false)"
)

OBJECT_KEY = r"""id || '_' || replace(
    trim(regexp_replace(coalesce(nullif(title, ''), id), '[^\p{L}\p{N} ._-]', '', 'g'), ' ')
    || '.' || coalesce(nullif(file_extension, ''), 'bin'), ' ', '_')"""
IS_STORABLE_KEY = "(NOT contains(object_key, '/') AND strlen(object_key) <= 255)"
POLL_TIME = "date_trunc('hour', received_at - INTERVAL 25 MINUTE - INTERVAL 1 MICROSECOND) + INTERVAL 85 MINUTE"


def millis_to_timestamp(millis: str) -> str:
    return f"make_timestamp(({millis}) * 1000)"


def format_timestamp(timestamp: str) -> str:
    return f"strftime({timestamp}, '%Y-%m-%dT%H:%M:%S.%gZ')"


def units(text: str) -> str:
    """Build SQL for the length of `text` in UTF-16 code units."""
    return rf"length(regexp_replace({text}, '[\x{{10000}}-\x{{10FFFF}}]', 'xx', 'g'))"


def skip_reason(*required_columns: str) -> str:
    """Build SQL for a message listing the missing required fields, or null if none are missing."""
    messages = [
        f"if({name}::VARCHAR <> '', '', ' No {name.title().replace('_', '')}.')"
        for name in required_columns
    ]
    return f"nullif('Skipped:' || {' || '.join(messages)}, 'Skipped:')"


def sync_start_time(state_name: str) -> str:
    return f"""(SELECT coalesce(max(last_system_modstamp), TIMESTAMP '2024-01-01')
        FROM sync_state WHERE state_name = '{state_name}')"""


def modified_after(timestamp: str) -> str:
    return f"system_modstamp::HUGEINT * 1000 > epoch_us({timestamp})"


def newest(changes: str, order: str = "system_modstamp DESC, arrival_no") -> str:
    """Build SQL that keeps one valid change per id (the latest by default) in the target table's schema."""
    return f"""SELECT * EXCLUDE (arrival_no, received_at) REPLACE ({millis_to_timestamp("system_modstamp")} AS system_modstamp)
        FROM (SELECT * FROM {changes} WHERE {IS_VALID_CHANGE} QUALIFY row_number() OVER (PARTITION BY id ORDER BY {order}) = 1)"""


def merge_newer_wins_sql(table: str, changes: str) -> str:
    """Build SQL for `table` after a newer-wins upsert of `changes`, with the action applied to each row."""
    return f"""WITH applied AS (
            SELECT s.*, CASE WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
            FROM ({newest(changes)}) s LEFT JOIN {table} t ON s.id = t.id
            WHERE t.id IS NULL OR t.system_modstamp < s.system_modstamp)
        SELECT * FROM applied
        UNION ALL BY NAME SELECT *, 'unchanged' AS action FROM {table} WHERE id NOT IN (SELECT id FROM applied)"""


def assign_batches_sql(relation: str) -> str:
    """Build SQL that assigns batches of 50 in timestamp order, adding batch number, size and max valid timestamp."""
    return f"""SELECT *, count(*) OVER batch AS batch_rows,
            max(system_modstamp) FILTER ({HAS_VALID_TIMESTAMP}) OVER batch AS batch_millis
        FROM (SELECT *, (row_number() OVER (ORDER BY system_modstamp, id, arrival_no) - 1) // 50 + 1 AS batch_no
              FROM {relation})
        WINDOW batch AS (PARTITION BY batch_no)"""


def file_attempts_sql(changes: str) -> str:
    """Build SQL that adds the `object_key`, `body` and copy outcome (`fate`) to each version change."""
    return f"""SELECT *, '{STORE_URL}' || object_key AS url,
            CASE WHEN NOT coalesce(id <> '' AND version_data_url <> '' AND content_document_id <> '', false)
                 THEN 'missing'
                 WHEN coalesce(http_status, 404) >= 400 THEN 'download'
                 WHEN NOT {IS_STORABLE_KEY} THEN 'store' ELSE 'copied' END AS fate
        FROM (SELECT *, {OBJECT_KEY} AS object_key FROM {changes}) LEFT JOIN file_payloads USING (version_data_url)"""


LINK_START_TIME = sync_start_time("ContentDocumentLinkSync")
VERSION_START_TIME = sync_start_time("ContentVersionSync")
PENDING_LINKS = f"(SELECT * FROM link_feed WHERE {modified_after(LINK_START_TIME)})"
PENDING_VERSIONS = (
    f"(SELECT * FROM version_feed WHERE {modified_after(VERSION_START_TIME)})"
)
ATTEMPTS_CTE = f"attempts AS ({file_attempts_sql(PENDING_VERSIONS)})"

URL_WRITE_BACK = """SELECT v.id, v.content_document_id, coalesce(n.url, v.object_url) AS object_url,
        CASE WHEN n.url IS NULL THEN 'unchanged' ELSE 'updated' END AS action
    FROM version_replica v LEFT JOIN (
        SELECT * FROM attempts WHERE fate = 'copied'
        QUALIFY row_number() OVER (PARTITION BY content_document_id ORDER BY system_modstamp DESC, id, arrival_no) = 1
    ) n USING (content_document_id)"""

CONTACT_COLUMNS = "contact_columns AS (SELECT * FROM column_specs WHERE table_name = 'contact_replica')"

# `raw_cells` has one row per row_no and non-null cell; `raw_rows` has one row per row_no.
EXPORT_CELLS = """raw_rows AS (SELECT row_no, file_name, id FROM contact_export),
    raw_cells AS (UNPIVOT (SELECT * EXCLUDE (file_name) FROM contact_export)
        ON COLUMNS(* EXCLUDE (row_no)) INTO NAME column_name VALUE cell_value)"""

TYPED_CELLS = rf"""{CONTACT_COLUMNS},
    trimmed_cells AS (
        SELECT *, regexp_replace(cell_value, '^[[:space:]]+|[[:space:]]+$', '', 'g') AS bare
        FROM raw_cells JOIN contact_columns USING (column_name) WHERE cell_value <> ''),
    typed_cells AS (
        SELECT row_no, column_name, data_type, max_length, cell_value, {units("cell_value")} AS length_units,
            CASE WHEN data_type = 'Boolean' AND (cell_value IN ('0', '1') OR lower(bare) IN ('true', 'false'))
                THEN cell_value = '1' OR lower(bare) = 'true' END AS boolean_value,
            CASE WHEN data_type = 'Int32' AND regexp_full_match(bare, '[+-]?\d+')
                THEN try_cast(bare AS INTEGER) END AS int_value,
            CASE WHEN data_type = 'Double' AND regexp_full_match(bare, '[+-]?(\d[\d,]*\.?\d*|\.\d+)([eE][+-]?\d+)?')
                AND isfinite(try_cast(replace(bare, ',', '') AS DOUBLE))
                THEN try_cast(replace(bare, ',', '') AS DOUBLE) END AS double_value,
            CASE WHEN data_type = 'DateTime' AND cell_value >= '0001'
                AND regexp_full_match(cell_value, '\d{{4}}-\d\d-\d\d( ([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?')
                THEN try_cast(cell_value AS TIMESTAMP) END AS time_value,
            data_type = 'String' OR boolean_value IS NOT NULL OR int_value IS NOT NULL
                OR double_value IS NOT NULL OR time_value IS NOT NULL AS is_valid
        FROM trimmed_cells),
    checked_rows AS (
        SELECT *, row_no IN (SELECT row_no FROM typed_cells WHERE NOT is_valid) AS rejected,
            row_no IN (SELECT row_no FROM typed_cells WHERE data_type = 'String' AND length_units > max_length)
                AS too_long,
            coalesce(id, '') = '' OR id IN (SELECT id FROM contact_replica) AS key_unusable
        FROM raw_rows),
    load_outcomes AS (
        SELECT *, CASE WHEN rejected THEN 'rejected'
            WHEN row_no = min(row_no) FILTER (NOT (rejected OR too_long OR key_unusable)) OVER (PARTITION BY id)
            THEN 'loaded' ELSE 'refused' END AS outcome
        FROM checked_rows)"""

# Maps each contact column shown in results to the `typed_cells` column that holds its value.
_DISPLAY_VALUE_COLUMNS = {
    "id": "cell_value",
    "is_deleted": "boolean_value",
    "last_name": "cell_value",
    "mailing_postal_code": "cell_value",
    "mailing_latitude": "double_value",
    "birthdate": "time_value",
    "description": "cell_value",
    "active_tracker_count": "int_value",
    "system_modstamp": "time_value",
}
DISPLAY_CELLS = ", ".join(
    f"max({value}) FILTER (column_name = '{name}') AS {name}"
    for name, value in _DISPLAY_VALUE_COLUMNS.items()
)
DISPLAY_CONTACTS = f"""SELECT {", ".join(_DISPLAY_VALUE_COLUMNS)}, filled_cells FROM contact_replica JOIN (
    SELECT contact AS id, count(*)::INTEGER AS filled_cells
    FROM (UNPIVOT (SELECT id AS contact, COLUMNS(*)::VARCHAR FROM contact_replica) ON COLUMNS(* EXCLUDE (contact)))
    GROUP BY contact) USING (id)"""

LOAD_COUNTS = """count(outcome) AS rows_read, count(*) FILTER (outcome = 'rejected') AS rows_rejected,
    count(*) FILTER (outcome = 'refused') AS rows_refused, count(*) FILTER (outcome = 'loaded') AS rows_loaded"""

# Parses each CSV file into records, with the header as record 0.
CSV_RECORDS = r"""csv_lines AS (
        SELECT file_name, target_table, list_filter(list_transform(
            regexp_extract_all(regexp_replace(file_text, '^\x{FEFF}', '') || chr(13) || chr(10),
                '((?:"[^"]*"|[^"\n])*)\n', 1),
            lambda line: regexp_replace(line, '\r$', '')), lambda line: line <> '') AS lines
        FROM csv_files),
    csv_records AS (
        SELECT file_name, target_table, record_no, list_transform(
            regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
            lambda cell: CASE WHEN starts_with(cell, '"') THEN replace(cell[2:-2], '""', '"') ELSE cell END) AS cells
        FROM (SELECT file_name, target_table, unnest(lines) AS line, generate_subscripts(lines, 1) - 1 AS record_no
              FROM csv_lines)),
    csv_headers AS (
        SELECT file_name, target_table, unnest(cells) AS header_name, generate_subscripts(cells, 1) AS column_no
        FROM csv_records WHERE record_no = 0),
    matched_headers AS (
        SELECT file_name, column_name, min(column_no) AS column_no
        FROM csv_headers JOIN column_specs ON lower(header_name) = lower(column_name) AND table_name = target_table
        WHERE target_table = 'contact_replica' GROUP BY ALL)"""

# Computes the length of each non-null string value in the version feed.
VERSION_CELLS = f"""version_columns AS (
        SELECT * FROM column_specs
        WHERE table_name = 'version_replica' AND data_type = 'String' AND column_name <> 'object_url'),
    version_cells AS (
        SELECT arrival_no, column_name, max_length, {units("cell_value")} AS length_units
        FROM (UNPIVOT (SELECT arrival_no, COLUMNS(* EXCLUDE (arrival_no))::VARCHAR FROM version_feed)
              ON COLUMNS(* EXCLUDE (arrival_no)) INTO NAME column_name VALUE cell_value)
        JOIN version_columns USING (column_name))"""
