"""DuckDB reference SQL for the queries in `tables`."""

from tidemark.queries.common_sql import (
    PENDING_VERSIONS,
    RUN_TIME,
    VERSION_CELLS,
    merge_newer_wins_sql,
    newest,
)

CREATE_REPLICA_TABLES = """SELECT table_name, column_name, ordinal,
        CASE data_type WHEN 'Int32' THEN 'int' WHEN 'DateTime' THEN 'timestamp_ntz' ELSE lower(data_type) END
            AS column_type,
        max_length, is_key,
        CASE table_name WHEN 'link_replica' THEN (SELECT count(*) FROM link_replica)
                        WHEN 'version_replica' THEN (SELECT count(*) FROM version_replica)
                        WHEN 'contact_replica' THEN (SELECT count(*) FROM contact_replica)
                        WHEN 'sync_state' THEN (SELECT count(*) FROM sync_state) END AS table_rows
    FROM column_specs"""

EXTRACT_CHANGED_VERSIONS = (
    f"SELECT * EXCLUDE (arrival_no, received_at) FROM {PENDING_VERSIONS}"
)

MERGE_VERSIONS_NEWER_WINS = f"""WITH {VERSION_CELLS},
        fitting AS (SELECT * FROM version_feed
                    WHERE arrival_no NOT IN (SELECT arrival_no FROM version_cells WHERE length_units > max_length))
    SELECT m.* EXCLUDE (object_url, action), t.object_url, action
    FROM ({merge_newer_wins_sql("version_replica", "fitting")}) m LEFT JOIN version_replica t USING (id)"""

_SHOWN = "id, content_document_id, version_number, title, system_modstamp"

INSERT_MISSING_VERSIONS = f"""SELECT {_SHOWN}, object_url, 'unchanged' AS action FROM version_replica
    UNION ALL SELECT {_SHOWN}, NULL, 'inserted' FROM ({newest("version_feed")})
    WHERE id NOT IN (SELECT id FROM version_replica)"""

UPSERT_LINKS_OVERWRITE = f"""WITH delivered AS ({newest("link_feed", order="arrival_no DESC")})
    SELECT *, {RUN_TIME} AS audit_time,
        CASE WHEN id IN (SELECT id FROM link_replica) THEN 'updated' ELSE 'inserted' END AS action
    FROM delivered
    UNION ALL SELECT *, NULL, 'unchanged' FROM link_replica WHERE id NOT IN (SELECT id FROM delivered)"""

UPSERT_LINK_COLUMNS = f"""WITH changes AS ({newest("link_feed")})
    SELECT s.id, t.linked_entity_id, t.content_document_id, t.is_deleted, t.system_modstamp, s.share_type,
        s.visibility, {RUN_TIME} AS audit_time, CASE WHEN t.id IS NULL THEN 'inserted' ELSE 'updated' END AS action
    FROM changes s LEFT JOIN link_replica t ON s.id = t.id
    UNION ALL SELECT *, NULL, 'unchanged' FROM link_replica WHERE id NOT IN (SELECT id FROM changes)"""
