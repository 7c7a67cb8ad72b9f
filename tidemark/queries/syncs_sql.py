"""DuckDB reference SQL for the queries in `syncs`."""

from tidemark.queries.common_sql import (
    ATTEMPTS_CTE,
    LINK_START_TIME,
    OBJECT_KEY,
    PENDING_LINKS,
    RUN_TIME,
    IS_STORABLE_KEY,
    URL_WRITE_BACK,
    HAS_VALID_TIMESTAMP,
    IS_VALID_CHANGE,
    VERSION_START_TIME,
    format_timestamp,
    millis_to_timestamp,
    assign_batches_sql,
    merge_newer_wins_sql,
    newest,
    skip_reason,
    modified_after,
)
from tidemark.queries.dataset import STORE_URL

_PLACE = "row_number() OVER (ORDER BY system_modstamp, id NULLS FIRST, arrival_no, batch_no)::INTEGER AS place"

_LINK_LEDGER = f"""ledger AS (
    SELECT *, CASE WHEN batch_rows = 50 THEN 'Success (Batched)' ELSE 'Success (Batched - Final)' END AS status,
        {format_timestamp(millis_to_timestamp("batch_millis"))} AS batch_stamp
    FROM ({assign_batches_sql(f"{PENDING_LINKS} WHERE {IS_VALID_CHANGE}")})
    UNION ALL BY NAME
    SELECT *, {skip_reason("id", "content_document_id")} AS skip_reason,
        CASE WHEN skip_reason IS NULL THEN 'Failed (Processing Error)' ELSE 'Not Attempted (Missing Data)' END AS status
    FROM {PENDING_LINKS} WHERE NOT {IS_VALID_CHANGE})"""

_LINK_MARK = f"""SELECT id, {millis_to_timestamp("system_modstamp")} AS stamp FROM {PENDING_LINKS} WHERE {IS_VALID_CHANGE}
    ORDER BY system_modstamp DESC, id LIMIT 1"""


def _file_high_water_mark_sql(condition: str = "true") -> str:
    return f"""SELECT id, {millis_to_timestamp("system_modstamp")} AS stamp FROM attempts
        WHERE fate = 'copied' AND {HAS_VALID_TIMESTAMP} AND {condition} ORDER BY system_modstamp DESC, id LIMIT 1"""


SYNC_LINKS = merge_newer_wins_sql("link_replica", PENDING_LINKS)

SYNC_LINKS_BY_RANGE = SYNC_LINKS

SYNC_LINKS_LEDGER = f"WITH {_LINK_LEDGER} SELECT arrival_no, id, status, skip_reason, batch_no, batch_stamp FROM ledger"

SYNC_LINKS_SUMMARY = f"""WITH merged AS ({SYNC_LINKS}), mark AS ({_LINK_MARK}),
        stored AS (SELECT * FROM sync_state WHERE state_name = 'ContentDocumentLinkSync')
    SELECT count(*) AS records_seen, count(*) FILTER ({IS_VALID_CHANGE}) AS records_valid,
        (SELECT count(*) FROM merged WHERE action = 'inserted') AS rows_inserted,
        (SELECT count(*) FROM merged WHERE action = 'updated') AS rows_updated,
        coalesce((SELECT id FROM mark), (SELECT last_record_id FROM stored)) AS last_record_id,
        coalesce((SELECT stamp FROM mark), (SELECT last_system_modstamp FROM stored)) AS last_system_modstamp
    FROM {PENDING_LINKS}"""

SYNC_LINKS_FIRST_RUN = newest(
    "(SELECT * FROM link_feed WHERE system_modstamp > 1704067200000)"
)

PREVIEW_LINK_LEDGER = f"""WITH {_LINK_LEDGER}
    SELECT {_PLACE}, id, linked_entity_id, content_document_id, is_deleted, status, batch_stamp, skip_reason
    FROM ledger QUALIFY place <= 5"""

_LOOKBACK = f"""(SELECT * FROM link_feed
    WHERE {modified_after(f"{LINK_START_TIME} - INTERVAL 30 DAY")} AND NOT {modified_after(LINK_START_TIME)})"""

RECOVER_LATE_LINKS = f"""SELECT m.* EXCLUDE (action), t.system_modstamp AS previous_stamp, action
    FROM ({merge_newer_wins_sql("link_replica", _LOOKBACK)}) m LEFT JOIN link_replica t USING (id) WHERE action <> 'unchanged'"""

SYNC_FILES = f"WITH {ATTEMPTS_CTE} {URL_WRITE_BACK}"

SYNC_FILES_HELD_RERUN = (
    f"SELECT * EXCLUDE (action), 0 AS ranges_rewritten FROM ({SYNC_FILES})"
)

_FILE_LEDGER = f"""{ATTEMPTS_CTE}, ledger AS (
    SELECT *,
        CASE WHEN batch_millis IS NULL AND batch_rows = 50 THEN 'Skipped (No valid timestamp in batch)'
             WHEN batch_millis IS NULL THEN 'Skipped (No valid timestamp in final batch)'
             WHEN batch_rows = 50 THEN 'Success (Batched)' ELSE 'Success (Batched - Final)' END AS status,
        url AS object_url, {format_timestamp(millis_to_timestamp("batch_millis"))} AS batch_stamp
    FROM ({assign_batches_sql("attempts WHERE fate = 'copied'")})
    UNION ALL BY NAME
    SELECT *, {skip_reason("id", "version_data_url", "content_document_id")} AS skip_reason,
        CASE fate WHEN 'missing' THEN 'Not Attempted (Missing Data)'
                  WHEN 'download' THEN 'Not Attempted (Download Failed)'
                  ELSE 'Not Attempted (Processing Failed)' END AS status
    FROM attempts WHERE fate <> 'copied')"""

SYNC_FILES_LEDGER = f"WITH {_FILE_LEDGER} SELECT arrival_no, id, status, object_url, batch_no FROM ledger"

PREVIEW_FILE_LEDGER = f"""WITH {_FILE_LEDGER}
    SELECT {_PLACE}, id, title, file_extension, object_url, status, batch_stamp, skip_reason
    FROM ledger QUALIFY place <= 5"""

SYNC_FILES_SUMMARY = f"""WITH {ATTEMPTS_CTE}
    SELECT count(*) AS records_seen, count(*) FILTER (fate = 'missing') AS missing_data,
        count(*) FILTER (fate = 'download') AS download_failed, count(*) FILTER (fate = 'store') AS store_failed,
        count(*) FILTER (fate = 'copied') AS files_copied,
        (SELECT count(*) FROM ({URL_WRITE_BACK}) WHERE action = 'updated') AS rows_updated
    FROM attempts"""

_BELOW_FAILURES = "system_modstamp < ALL (SELECT system_modstamp FROM attempts WHERE fate IN ('download', 'store'))"

ADVANCE_FILE_CURSOR = f"""WITH {ATTEMPTS_CTE},
        marks AS (SELECT 'skip' AS policy, * FROM ({_file_high_water_mark_sql()})
                  UNION ALL SELECT 'hold', * FROM ({_file_high_water_mark_sql(_BELOW_FAILURES)}))
    SELECT policy, coalesce(stamp, {VERSION_START_TIME}) AS next_cursor,
        coalesce(id, (SELECT last_record_id FROM sync_state WHERE state_name = 'ContentVersionSync')) AS last_record_id
    FROM (VALUES ('skip'), ('hold')) policies(policy) LEFT JOIN marks USING (policy)"""

BACKFILL_MISSING_FILES = f"""SELECT id,
        CASE WHEN coalesce(version_data_url, '') = '' THEN 'missing_data'
             WHEN coalesce(http_status, 404) >= 400 THEN 'download_failed'
             WHEN NOT {IS_STORABLE_KEY} THEN 'refused' ELSE 'copied' END AS outcome,
        CASE WHEN outcome = 'copied' THEN '{STORE_URL}' || object_key ELSE v.object_url END AS object_url,
        CASE WHEN outcome = 'copied' THEN octet_length(body) END AS size_bytes
    FROM (SELECT *, {OBJECT_KEY} AS object_key FROM version_replica) v LEFT JOIN file_payloads USING (version_data_url)
    WHERE id NOT IN (SELECT split_part(object_key, '_', 1) FROM stored_objects WHERE contains(object_key, '_'))"""

HOURLY_SYNC_RUN = f"""WITH {ATTEMPTS_CTE},
        marks AS (SELECT 'ContentVersionSync' AS state_name, * FROM ({_file_high_water_mark_sql()})
                  UNION ALL SELECT 'ContentDocumentLinkSync', * FROM ({_LINK_MARK}))
    SELECT * FROM sync_state WHERE state_name NOT IN (SELECT state_name FROM marks)
    UNION ALL SELECT *, {RUN_TIME} FROM marks"""
