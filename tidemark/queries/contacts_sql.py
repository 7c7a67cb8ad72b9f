"""DuckDB reference SQL for the queries in `contacts`."""

from tidemark.queries.common_sql import (
    CONTACT_COLUMNS,
    CSV_RECORDS,
    EXPORT_CELLS,
    LOAD_COUNTS,
    DISPLAY_CELLS,
    DISPLAY_CONTACTS,
    TYPED_CELLS,
)

_EXPORT = f"WITH {EXPORT_CELLS}, {TYPED_CELLS}"

LOAD_CONTACTS = (
    f"{_EXPORT} SELECT file_name, {LOAD_COUNTS} FROM load_outcomes GROUP BY file_name"
)

LOAD_CONTACTS_STRICT = f"""{_EXPORT}
    SELECT file_name, count(*) AS rows_read, count(*) FILTER (rejected) AS rows_rejected,
        count(*) FILTER (NOT rejected AND (too_long OR key_unusable OR uses > 1)) AS rows_violating,
        CASE WHEN rows_violating = 0 THEN rows_read - rows_rejected ELSE 0 END AS rows_loaded,
        CASE WHEN rows_violating = 0 THEN 'loaded' ELSE 'refused' END AS outcome
    FROM (SELECT *, count(*) FILTER (NOT rejected) OVER (PARTITION BY id) AS uses FROM checked_rows)
    GROUP BY file_name"""

LOAD_CONTACTS_REJECTS = f"""{_EXPORT}
    SELECT row_no, column_name, id, cell_value,
        'Failed to convert ''' || cell_value || ''' to ' || data_type || ' for column ''' || column_name || '''.'
            AS message
    FROM typed_cells JOIN raw_rows USING (row_no) WHERE NOT is_valid"""

CHECK_CONTACT_CONSTRAINTS = f"""{_EXPORT}
    SELECT row_no, column_name, 'too_long' AS violation, id, length_units::INTEGER AS length_units
    FROM typed_cells JOIN raw_rows USING (row_no) WHERE data_type = 'String' AND length_units > max_length
    UNION ALL SELECT row_no, 'id', 'null_key', id, NULL FROM raw_rows WHERE coalesce(id, '') = ''
    UNION ALL SELECT row_no, 'id', 'existing_key', id, NULL FROM raw_rows
        WHERE id <> '' AND id IN (SELECT id FROM contact_replica)
    UNION ALL SELECT row_no, 'id', 'repeated_key', id, NULL FROM raw_rows
        WHERE id <> '' QUALIFY count(*) OVER (PARTITION BY id) > 1"""

COERCE_CONTACT_CELLS = f"""{_EXPORT}
    SELECT row_no, column_name, cell_value, is_valid, boolean_value, int_value, double_value, time_value
    FROM typed_cells WHERE data_type <> 'String'"""

PROFILE_CONTACT_EXPORT = f"""{_EXPORT}
    SELECT column_name, data_type, (SELECT count(*) FROM raw_rows) - count(cell_value) AS empty_cells,
        count(*) FILTER (NOT is_valid) AS bad_cells, count(*) FILTER (is_valid) AS good_cells,
        count(DISTINCT cell_value) AS distinct_values, coalesce(max(length_units), 0)::INTEGER AS longest_units
    FROM contact_columns LEFT JOIN typed_cells USING (column_name, data_type) GROUP BY column_name, data_type"""

DIFF_CONTACT_EXPORT = f"""{_EXPORT},
    compared AS (SELECT row_no, id FROM checked_rows WHERE NOT rejected AND id <> '' AND key_unusable),
    stored_cells AS (
        SELECT row_no, column_name, stored_value FROM compared JOIN (
            UNPIVOT (SELECT COLUMNS(*)::VARCHAR FROM contact_replica)
            ON COLUMNS(* EXCLUDE (id)) INTO NAME column_name VALUE stored_value) USING (id))
    SELECT row_no, column_name, id,
        CASE WHEN stored_value IS NULL THEN 'filled' WHEN cell_value IS NULL THEN 'cleared' ELSE 'changed' END
            AS change_kind
    FROM typed_cells FULL JOIN stored_cells USING (row_no, column_name) JOIN compared USING (row_no)
    WHERE column_name <> 'id' AND CASE data_type
        WHEN 'Boolean' THEN boolean_value = try_cast(stored_value AS BOOLEAN)
        WHEN 'Int32' THEN int_value = try_cast(stored_value AS INTEGER)
        WHEN 'Double' THEN double_value = try_cast(stored_value AS DOUBLE)
        WHEN 'DateTime' THEN time_value = try_cast(stored_value AS TIMESTAMP)
        ELSE cell_value = stored_value END IS NOT TRUE"""

CONFORM_CSV_HEADERS = f"""WITH {CSV_RECORDS}, {CONTACT_COLUMNS},
    found AS (SELECT file_name, count(*) AS columns, bool_or(column_name = 'id') AS key
              FROM matched_headers GROUP BY ALL),
    extra AS (SELECT file_name, list(header_name ORDER BY column_no) AS names
              FROM csv_headers ANTI JOIN matched_headers USING (file_name, column_no) GROUP BY ALL)
    SELECT file_name, coalesce(found.columns, 0)::INTEGER AS matched_columns,
        ((SELECT count(*) FROM contact_columns) - matched_columns)::INTEGER AS missing_columns,
        coalesce(extra.names, []) AS extra_names, coalesce(found.key, false) AS has_key
    FROM csv_files LEFT JOIN found USING (file_name) LEFT JOIN extra USING (file_name)
    WHERE target_table = 'contact_replica'"""

RESOLVE_MERGED_CONTACTS = """WITH RECURSIVE merged AS (SELECT * FROM contact_replica WHERE master_record_id <> ''),
    chains(id, last, hops) AS (
        SELECT id, master_record_id, 1 FROM merged WHERE master_record_id NOT IN (SELECT id FROM merged)
        UNION ALL SELECT m.id, c.last, c.hops + 1 FROM merged m JOIN chains c ON m.master_record_id = c.id)
    SELECT m.id, CASE WHEN last IS NULL THEN 'loop' WHEN s.id IS NULL THEN 'dangling' ELSE 'resolved' END AS outcome,
        s.id AS survivor_id, CASE WHEN s.id IS NOT NULL THEN hops END AS hops,
        (SELECT count(*) FROM link_replica l WHERE l.is_deleted IS NOT TRUE AND linked_entity_id = m.id) AS live_links
    FROM merged m LEFT JOIN chains USING (id) LEFT JOIN contact_replica s ON s.id = last"""

CONTACT_LOAD_ORDER = """WITH RECURSIVE named AS (
        SELECT * FROM (SELECT id, unnest([reports_to_id, master_record_id]) AS needs FROM contact_replica)
        WHERE needs <> ''),
    edges AS (SELECT * FROM named WHERE needs IN (SELECT id FROM contact_replica)),
    reaches(id, needs) AS (
        SELECT * FROM edges UNION SELECT r.id, e.needs FROM reaches r JOIN edges e ON r.needs = e.id),
    stuck AS (SELECT id FROM reaches WHERE needs IN (SELECT id FROM reaches WHERE id = needs)),
    depths(id, depth) AS (
        SELECT id, 0 FROM contact_replica WHERE id NOT IN (SELECT id FROM edges)
        UNION SELECT e.id, depth + 1 FROM edges e JOIN depths d ON e.needs = d.id
        WHERE e.id NOT IN (SELECT id FROM stuck))
    SELECT id, wave, wave IS NULL AS blocked,
        (SELECT count(*) FROM named n ANTI JOIN edges USING (id, needs) WHERE n.id = c.id)::INTEGER AS unknown_refs
    FROM contact_replica c LEFT JOIN (SELECT id, max(depth) AS wave FROM depths GROUP BY id) USING (id)"""

REFRESH_CONTACTS = f"""{_EXPORT},
    exported AS (
        SELECT row_no, {DISPLAY_CELLS}, count(*)::INTEGER AS filled_cells FROM typed_cells
        WHERE row_no IN (SELECT row_no FROM checked_rows WHERE NOT rejected AND NOT too_long AND id <> '')
        GROUP BY row_no),
    newest AS (SELECT * EXCLUDE (row_no) FROM exported
               QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_modstamp DESC NULLS LAST, row_no) = 1),
    applied AS (
        SELECT n.*, CASE WHEN c.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
        FROM newest n LEFT JOIN contact_replica c ON n.id = c.id
        WHERE c.id IS NULL OR c.system_modstamp < n.system_modstamp)
    SELECT * FROM applied
    UNION ALL SELECT *, 'unchanged' FROM ({DISPLAY_CONTACTS}) WHERE id NOT IN (SELECT id FROM applied)"""
