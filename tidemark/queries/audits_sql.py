"""DuckDB reference SQL for the queries in `audits` that have exact expected results."""

from tidemark.queries.common_sql import OBJECT_KEY, IS_STORABLE_KEY
from tidemark.queries.dataset import STORE_URL

_LIVE_LINKS = "live_links AS (SELECT * FROM link_replica WHERE is_deleted IS NOT TRUE)"

_CURRENT_VERSIONS = """current_versions AS (
    SELECT * FROM version_replica WHERE is_latest AND is_deleted IS NOT TRUE
    QUALIFY row_number() OVER (PARTITION BY content_document_id ORDER BY system_modstamp DESC NULLS LAST, id) = 1)"""

ORPHAN_LINKS = f"""WITH {_LIVE_LINKS}, findings AS (
        SELECT *, CASE
            WHEN NOT EXISTS (SELECT 1 FROM version_replica v
                WHERE v.content_document_id = nullif(l.content_document_id, '')) THEN 'unknown_document'
            WHEN NOT EXISTS (SELECT 1 FROM version_replica v
                WHERE v.content_document_id = l.content_document_id AND v.is_deleted IS NOT TRUE)
            THEN 'deleted_document' END AS finding
        FROM live_links l
        UNION ALL
        SELECT l.*, CASE WHEN c.id IS NULL THEN 'unknown_contact' WHEN c.is_deleted THEN 'deleted_contact' END
        FROM live_links l LEFT JOIN contact_replica c ON c.id = linked_entity_id
        WHERE starts_with(linked_entity_id, 'CON'))
    SELECT id, finding, linked_entity_id, content_document_id FROM findings WHERE finding IS NOT NULL"""

ENTITY_FILE_CATALOG = f"""WITH {_LIVE_LINKS}, {_CURRENT_VERSIONS}
    SELECT linked_entity_id, content_document_id, count(*) AS link_count, v.id AS version_id,
        title, content_size, object_url
    FROM live_links LEFT JOIN current_versions v USING (content_document_id)
    WHERE linked_entity_id <> '' AND content_document_id <> '' GROUP BY ALL"""

ACCOUNT_FILE_USAGE = f"""WITH {_LIVE_LINKS}, {_CURRENT_VERSIONS},
    members AS (SELECT id, account_id FROM contact_replica WHERE is_deleted IS NOT TRUE AND account_id <> ''),
    documents AS (
        SELECT DISTINCT account_id, content_document_id
        FROM (SELECT DISTINCT account_id, unnest([id, account_id]) AS linked_entity_id FROM members)
        JOIN live_links USING (linked_entity_id) WHERE content_document_id <> '')
    SELECT account_id, contacts, count(content_document_id) AS document_count,
        coalesce(sum(content_size), 0)::BIGINT AS total_bytes,
        count(content_document_id) FILTER (coalesce(object_url, '') = '') AS without_copy
    FROM (SELECT account_id, count(*) AS contacts FROM members GROUP BY ALL)
    LEFT JOIN documents USING (account_id) LEFT JOIN current_versions USING (content_document_id) GROUP BY ALL"""

VERSION_AT_LINK_TIME = """SELECT l.id, l.content_document_id,
        first(v.id ORDER BY created_date DESC, v.id) FILTER (created_date <= l.system_modstamp) AS version_id,
        max(created_date) FILTER (created_date <= l.system_modstamp) AS version_created,
        CASE WHEN l.system_modstamp IS NOT NULL THEN count(*) FILTER (created_date > l.system_modstamp) END
            AS later_versions
    FROM link_replica l LEFT JOIN version_replica v ON v.content_document_id = nullif(l.content_document_id, '')
    GROUP BY l.id, l.content_document_id, l.system_modstamp"""

NAME_OBJECTS = f"""SELECT *, '{STORE_URL}' || object_key AS object_url, {IS_STORABLE_KEY} AS storable
    FROM (SELECT DISTINCT arrival_no, id, {OBJECT_KEY} AS object_key FROM version_feed WHERE id <> '')"""

AUDIT_OBJECT_STORE = f"""SELECT *,
        CASE WHEN referencing_rows > 0 THEN 'referenced' WHEN version_id IS NULL THEN 'stray' ELSE 'unreferenced' END
            AS finding
    FROM (SELECT object_key, octet_length(body) AS size_bytes,
            (SELECT count(*) FROM version_replica WHERE object_url = '{STORE_URL}' || object_key) AS referencing_rows,
            (SELECT id FROM version_replica WHERE contains(object_key, '_') AND id = split_part(object_key, '_', 1))
                AS version_id
          FROM stored_objects)"""

AUDIT_VERSION_URLS = f"""SELECT id, object_url,
        CASE WHEN coalesce(object_url, '') = '' THEN 'no_url'
             WHEN NOT starts_with(object_url, '{STORE_URL}') THEN 'other_store'
             WHEN object_key IS NULL THEN 'dangling'
             WHEN NOT starts_with(object_key, id || '_') THEN 'other_version'
             WHEN octet_length(body) <> content_size OR md5(body) <> lower(nullif(checksum, '')) THEN 'damaged'
             ELSE 'ok' END AS finding,
        octet_length(body) AS stored_bytes
    FROM version_replica LEFT JOIN stored_objects ON object_url = '{STORE_URL}' || object_key"""

VERIFY_PAYLOADS = """SELECT DISTINCT arrival_no, id, http_status, octet_length(file) AS size_bytes, md5(file) AS md5,
        CASE WHEN file IS NULL THEN 'download_failed' WHEN octet_length(file) <> content_size THEN 'size_mismatch'
             WHEN coalesce(checksum, '') = '' THEN 'unchecked'
             WHEN lower(checksum) <> md5(file) THEN 'checksum_mismatch' ELSE 'verified' END AS outcome
    FROM version_feed
    LEFT JOIN (SELECT *, CASE WHEN http_status < 400 THEN body END AS file FROM file_payloads) USING (version_data_url)
    WHERE version_data_url <> ''"""

DUPLICATE_STORED_OBJECTS = """SELECT first(object_key ORDER BY stored_at, object_key) AS first_key, md5(body) AS md5,
        octet_length(body) AS size_bytes, count(*) AS copies, octet_length(body) * (count(*) - 1) AS spare_bytes
    FROM stored_objects GROUP BY body HAVING count(*) > 1"""

AUDIT_VERSION_CHAINS = """SELECT content_document_id, count(*) AS versions,
        count(*) FILTER (is_latest) AS latest_versions,
        count(*) - count(number) AS bad_numbers, coalesce(max(number), 0) - count(DISTINCT number) AS missing_numbers,
        count(number) - count(DISTINCT number) AS repeated_numbers
    FROM (SELECT *, CASE WHEN regexp_full_match(version_number, '[0-9]{1,9}')
            THEN nullif(version_number::BIGINT, 0) END AS number FROM version_replica)
    WHERE content_document_id <> '' GROUP BY content_document_id
    HAVING latest_versions <> 1 OR bad_numbers > 0 OR missing_numbers > 0 OR repeated_numbers > 0"""
