"""DuckDB reference SQL for the exact (non-approximate) queries in `feeds`."""

from tidemark.queries.common_sql import (
    LINK_CONTENT_FIELDS,
    LINK_START_TIME,
    PENDING_LINKS,
    PENDING_VERSIONS,
    POLL_TIME,
    HAS_VALID_TIMESTAMP,
    IS_VALID_CHANGE,
    VERSION_CELLS,
    format_timestamp,
    millis_to_timestamp,
    assign_batches_sql,
    newest,
    skip_reason,
    sync_start_time,
    units,
)

_STAMP = millis_to_timestamp("system_modstamp")


def _backlog_sql(state_name: str, pending_sql: str) -> str:
    return f"""SELECT '{state_name}' AS state_name, {format_timestamp(sync_start_time(state_name))} AS start_text,
            (SELECT count(last_system_modstamp) = 0 FROM sync_state s WHERE s.state_name = '{state_name}')
                AS used_initial,
            count(*) AS pending_rows, count(DISTINCT nullif(id, '')) AS pending_ids,
            {millis_to_timestamp(f"max(system_modstamp) FILTER ({HAS_VALID_TIMESTAMP})")} AS newest_pending
        FROM {pending_sql}"""


CURSOR_BACKLOG = f"""{_backlog_sql("ContentDocumentLinkSync", PENDING_LINKS)}
    UNION ALL {_backlog_sql("ContentVersionSync", PENDING_VERSIONS)}"""

_BOTH_FEEDS = """(SELECT 'link' AS feed, *, 'not needed' AS version_data_url FROM link_feed
    UNION ALL BY NAME SELECT 'version' AS feed, * FROM version_feed)"""

VALIDATE_REQUIRED_FIELDS = f"""SELECT feed, arrival_no, id, count(*) AS deliveries, reason
    FROM (SELECT *, {skip_reason("id", "version_data_url", "content_document_id", "system_modstamp")} AS reason
          FROM {_BOTH_FEEDS})
    WHERE reason IS NOT NULL GROUP BY ALL"""

CHECK_VERSION_LENGTHS = f"""WITH {VERSION_CELLS}
    SELECT column_name, c.max_length, count(length_units) AS filled_rows, max(length_units)::INTEGER AS longest_units,
        count(*) FILTER (length_units > c.max_length) AS rows_over
    FROM version_columns c LEFT JOIN version_cells USING (column_name) GROUP BY ALL"""

NORMALIZE_STAMPS = rf"""WITH objects AS (
        SELECT line_no, CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*[{{]') THEN line_text END
            AS object FROM link_json),
    stamps AS (
        SELECT *, object ->> 'SystemModstamp' AS raw,
            CASE WHEN regexp_full_match(raw, '-?\d+(\.\d+)?') THEN try_cast(split_part(raw, '.', 1) AS BIGINT)
                - regexp_matches(raw, '^-.*\..*[1-9]')::INTEGER END AS epoch_millis,
            CASE WHEN regexp_full_match(raw, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-]\d\d:\d\d)?')
                THEN epoch_us(date_trunc('millisecond', try_cast(raw AS TIMESTAMPTZ))) // 1000 END AS iso_millis,
            coalesce(epoch_millis, iso_millis) AS system_modstamp
        FROM objects)
    SELECT line_no,
        CASE WHEN object IS NULL THEN 'malformed' WHEN raw IS NULL THEN 'missing'
             WHEN ({HAS_VALID_TIMESTAMP}) IS NOT TRUE THEN 'invalid'
             WHEN iso_millis IS NULL THEN 'epoch' ELSE 'iso' END AS stamp_form,
        CASE WHEN {HAS_VALID_TIMESTAMP} THEN {_STAMP} END AS stamp_time, {format_timestamp("stamp_time")} AS stamp_text
    FROM stamps"""

COMPACT_LINK_FEED = f"""SELECT *, count(DISTINCT system_modstamp) OVER (PARTITION BY id) AS change_count
    FROM link_feed WHERE {IS_VALID_CHANGE}
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY system_modstamp DESC, arrival_no) = 1"""

EXPORT_ORDERED_CHANGES = f"""SELECT record_no,
        printf('changes_chunk_%03d.csv', (record_no - 1) // 5000 + 1) AS chunk_file,
        arrival_no, nullif(id, '') AS id, system_modstamp
    FROM (SELECT *, row_number() OVER (ORDER BY system_modstamp, id NULLS FIRST, arrival_no) AS record_no
          FROM {PENDING_LINKS})"""

HIGH_WATER_MARKS = f"""SELECT entity AS linked_entity_id, count(*) FILTER (valid) AS valid_rows,
        {millis_to_timestamp("max(system_modstamp) FILTER (valid)")} AS last_system_modstamp,
        first(id ORDER BY system_modstamp DESC, id) FILTER (valid) AS last_record_id,
        {format_timestamp("last_system_modstamp")} AS cursor_text
    FROM (SELECT *, coalesce(linked_entity_id, '') AS entity, {IS_VALID_CHANGE} AS valid FROM link_feed) GROUP BY entity"""

LINK_BATCH_OUTCOMES = f"""WITH batches AS (
        SELECT batch_no, count(*)::INTEGER AS row_count,
            max(greatest({units("id")}, {units("linked_entity_id")}, {units("content_document_id")})) <= 18 AS fits,
            CASE WHEN fits THEN max({_STAMP}) END AS batch_stamp,
            CASE WHEN fits THEN first(id ORDER BY system_modstamp DESC, id) END AS last_record_id
        FROM ({assign_batches_sql(f"{PENDING_LINKS} WHERE {IS_VALID_CHANGE}")}) GROUP BY batch_no)
    SELECT batch_no, row_count,
        CASE WHEN fits THEN 'Success' ELSE 'Failed' END
            || CASE WHEN row_count = 50 THEN ' (Batched)' ELSE ' (Batched - Final)' END AS status,
        batch_stamp, last_record_id, coalesce(max(batch_stamp) OVER (ORDER BY batch_no), {LINK_START_TIME}) AS cursor_after
    FROM batches"""

_FIELD_PAIRS = " UNION ALL ".join(
    f"""SELECT id, '{name}' AS column_name, old.{name}::VARCHAR AS old_value, new.{name}::VARCHAR AS new_value,
        new.system_modstamp AS changed_at FROM updates"""
    for name in LINK_CONTENT_FIELDS.split(", ")
)

LINK_CHANGE_LOG = f"""WITH updates AS (
        SELECT id, t AS old, s AS new FROM link_replica t JOIN ({newest(PENDING_LINKS)}) s USING (id)
        WHERE t.system_modstamp < s.system_modstamp)
    SELECT * FROM ({_FIELD_PAIRS}) WHERE old_value IS DISTINCT FROM new_value"""

_CONTENT_DIFFERS = " OR ".join(
    f"s.{name} IS DISTINCT FROM t.{name}" for name in LINK_CONTENT_FIELDS.split(", ")
)

RECONCILE_LINK_REPLICA = f"""SELECT coalesce(s.id, t.id) AS id,
        CASE WHEN t.id IS NULL THEN 'missing' WHEN s.id IS NULL THEN 'extra'
             WHEN t.system_modstamp IS NULL THEN 'unstamped' WHEN t.system_modstamp < s.system_modstamp THEN 'stale'
             WHEN t.system_modstamp > s.system_modstamp THEN 'ahead'
             WHEN {_CONTENT_DIFFERS} THEN 'differs' END AS finding,
        s.system_modstamp AS feed_stamp, t.system_modstamp AS replica_stamp
    FROM ({newest("link_feed")}) s FULL JOIN link_replica t ON s.id = t.id WHERE finding IS NOT NULL"""

LINK_HISTORY = f"""WITH states AS (
        SELECT *, to_json(struct_pack({LINK_CONTENT_FIELDS}))::VARCHAR AS state FROM link_feed WHERE {IS_VALID_CHANGE}
        QUALIFY row_number() OVER (PARTITION BY id, system_modstamp ORDER BY arrival_no) = 1),
    openings AS (
        SELECT * FROM states QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id ORDER BY system_modstamp))
    SELECT id, (row_number() OVER link)::INTEGER AS period_no, {LINK_CONTENT_FIELDS},
        {_STAMP} AS valid_from, lead({_STAMP}) OVER link AS valid_to
    FROM openings WINDOW link AS (PARTITION BY id ORDER BY system_modstamp)"""

FIND_MISSED_CHANGES = f"""WITH polled AS (
        SELECT arrival_no, id, {_STAMP} AS stamp, {POLL_TIME} AS poll_time
        FROM link_feed WHERE {IS_VALID_CHANGE} AND system_modstamp > 1704067200000),
    compared AS (
        SELECT *, max(stamp) OVER (ORDER BY poll_time RANGE BETWEEN UNBOUNDED PRECEDING AND INTERVAL 1 SECOND PRECEDING)
            AS cursor_time, coalesce(stamp <= cursor_time, false) AS missed
        FROM polled)
    SELECT DISTINCT arrival_no, id, stamp AS system_modstamp, poll_time, cursor_time,
        EXISTS (SELECT 1 FROM compared r WHERE NOT r.missed AND r.id = m.id AND r.stamp >= m.stamp) AS superseded
    FROM compared m WHERE missed"""

CONFLICTING_LINK_CHANGES = f"""SELECT * REPLACE ({_STAMP} AS system_modstamp) FROM (
        SELECT id, system_modstamp, count(DISTINCT to_json(struct_pack({LINK_CONTENT_FIELDS}))) AS variants,
            min(arrival_no) AS first_arrival_no, max(arrival_no) AS last_arrival_no,
            system_modstamp = max(system_modstamp) OVER (PARTITION BY id) AS is_newest
        FROM link_feed WHERE {IS_VALID_CHANGE} GROUP BY id, system_modstamp)
    WHERE variants > 1"""

FEED_HEALTH_BY_DAY = f"""SELECT feed, received_at::DATE AS received_date, count(*) AS deliveries,
        count(*) - count(DISTINCT arrival_no) AS redeliveries,
        count(DISTINCT arrival_no) FILTER (NOT valid) AS invalid_rows,
        count(DISTINCT arrival_no)
            FILTER (valid AND epoch_us(received_at) - system_modstamp::HUGEINT * 1000 > 3600000000) AS late_rows,
        count(DISTINCT arrival_no) FILTER (valid AND is_deleted) AS deletions,
        count(DISTINCT id) FILTER (valid) AS distinct_ids
    FROM (SELECT *, {IS_VALID_CHANGE} AS valid FROM {_BOTH_FEEDS}) GROUP BY ALL"""

LINKS_AT_MONTH_END = f"""WITH changes AS (
        SELECT *, date_trunc('month', {_STAMP})::DATE AS month FROM link_feed WHERE {IS_VALID_CHANGE}),
    states AS (
        SELECT month_start, first(is_deleted ORDER BY system_modstamp DESC, arrival_no) AS gone,
            min(month) AS first_month
        FROM (SELECT DISTINCT month AS month_start FROM changes) JOIN changes ON month <= month_start
        GROUP BY month_start, id)
    SELECT month_start, count(*) FILTER (gone IS NOT TRUE) AS live_links, count(*) FILTER (gone) AS deleted_links,
        count(*) FILTER (first_month = month_start) AS new_links
    FROM states GROUP BY month_start"""

EXTRACT_RECORDED_CHANGES = """WITH parsed AS (
        SELECT *, CASE WHEN json_valid(body) THEN body END AS page FROM crm_pages WHERE http_status < 400),
    answers AS (
        SELECT *, page -> '$.records[*]' AS records FROM parsed
        WHERE json_type(page, 'done') = 'BOOLEAN' AND json_type(page, 'records') = 'ARRAY'
            AND len(list_filter(json_type(page, '$.records[*]'), lambda kind: kind <> 'OBJECT')) = 0
        QUALIFY response_no = min(response_no) OVER (PARTITION BY query_no, page_no)),
    ended AS (SELECT *, min(page_no) FILTER ((page ->> 'done') = 'true') OVER (PARTITION BY query_no) AS last_page
              FROM answers),
    complete AS (SELECT * FROM ended WHERE page_no <= last_page
                 QUALIFY count(*) OVER (PARTITION BY query_no) = last_page)
    SELECT if(object_name = 'ContentVersion', 'version', 'link') AS feed, query_no, page_no, record_no,
        record ->> 'Id' AS id, record ->> 'ContentDocumentId' AS content_document_id,
        (record ->> 'IsDeleted')::BOOLEAN AS is_deleted, (record ->> 'SystemModstamp')::BIGINT AS system_modstamp
    FROM (SELECT * EXCLUDE (body, page, records), unnest(records) AS record,
              generate_subscripts(records, 1)::INTEGER AS record_no
          FROM complete WHERE object_name IN ('ContentDocumentLink', 'ContentVersion'))"""
