"""DuckDB SQL reference implementations of the exact corpus queries, used to compute expected results in tests."""

COMMON_LINES = r"""WITH split AS (SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents),
    lines AS (SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no FROM split),
    keyed AS (
        SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS line_key
        FROM lines),
    common AS (SELECT line_key, max(doc_id) AS keeper FROM keyed WHERE length(line_key) >= 40
               GROUP BY line_key HAVING count(DISTINCT doc_id) >= 5)
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (keeper != doc_id) AS n_dropped,
        sha256(coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (coalesce(keeper = doc_id, true)), ''))
            AS kept_sha256
    FROM keyed LEFT JOIN common USING (line_key) GROUP BY doc_id"""

NEAR_DUPLICATE_GROUPS = r"""WITH RECURSIVE words AS (
        SELECT doc_id, regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                          '[^\x20\x09-\x0D]+') AS list
        FROM documents),
    placed AS (SELECT doc_id, unnest(list) AS word, generate_subscripts(list, 1) AS place, len(list) AS n FROM words),
    shingles AS (
        SELECT DISTINCT doc_id, concat_ws(' ', word, lead(word, 1) OVER along, lead(word, 2) OVER along,
                                          lead(word, 3) OVER along, lead(word, 4) OVER along) AS shingle
        FROM placed WINDOW along AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)),
    sizes AS (SELECT doc_id, count(*) AS size FROM shingles GROUP BY doc_id),
    met AS (SELECT x.doc_id AS a, y.doc_id AS b, count(*) AS common
            FROM shingles x JOIN shingles y USING (shingle) GROUP BY ALL),
    links AS (SELECT a, b, common = greatest(x.size, y.size) AS equal
              FROM met JOIN sizes x ON a = x.doc_id JOIN sizes y ON b = y.doc_id
              WHERE 100 * common >= 75 * (x.size + y.size - common)),
    reach(doc_id, other) AS (SELECT a, b FROM links UNION SELECT doc_id, b FROM reach JOIN links ON other = a)
    SELECT d.doc_id, coalesce(size, 0) AS n_shingles,
        coalesce((SELECT min(other) FROM reach WHERE reach.doc_id = d.doc_id), d.doc_id) AS component_id,
        coalesce((SELECT min(b) FROM links WHERE a = d.doc_id AND equal), d.doc_id) AS class_id
    FROM documents d LEFT JOIN sizes USING (doc_id)"""

ARCHIVED_PAGES = """SELECT page_id, strlen(payload) AS payload_bytes, sha256(payload) AS payload_digest,
        CASE WHEN revisits THEN 'revisit' ELSE 'response' END AS record_type,
        CASE WHEN revisits THEN first_page END AS refers_to
    FROM (SELECT *, strlen(payload) >= 100 AND page_id > first_page AS revisits
          FROM (SELECT *, min(page_id) OVER (PARTITION BY payload) AS first_page
                FROM (SELECT page_id, coalesce(html, '') AS payload FROM pages)))"""

EXACT_DUPLICATES = r"""SELECT doc_id, min(doc_id) OVER copies AS keep_id, count(*) OVER copies AS group_size,
        doc_id = keep_id AS kept, sha256(content) AS text_sha256
    FROM (SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS content FROM documents)
    WINDOW copies AS (PARTITION BY content)"""

COLLOCATIONS = r"""WITH pieces AS (
        SELECT coalesce(lang, 'und') AS lang, regexp_extract_all(unnest(regexp_split_to_array(
            translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[.,;:!?\x0A-\x0D]')),
            '[^\x20\x09]+') AS words
        FROM documents),
    places AS (SELECT lang, unnest(words) AS x, unnest(words[2:]) AS y, unnest(words[3:]) AS z FROM pieces),
    ones AS (SELECT lang, x, count(*) AS f FROM places GROUP BY ALL),
    twos AS (SELECT lang, x, y, count(*) AS f FROM places WHERE y IS NOT NULL GROUP BY ALL HAVING f >= 10),
    threes AS (SELECT lang, x, y, z, count(*) AS f FROM places WHERE z IS NOT NULL GROUP BY ALL HAVING f >= 10),
    longer AS (SELECT lang, x, y, max(f) AS most
               FROM (SELECT lang, x, y, f FROM threes UNION ALL SELECT lang, y, z, f FROM threes) GROUP BY ALL),
    counts AS (SELECT lang, x AS part, f FROM ones UNION ALL SELECT lang, x || ' ' || y, f FROM twos),
    cuts AS (
        SELECT lang, 1 AS k, x AS head, y AS rest, f AS a FROM twos LEFT JOIN longer USING (lang, x, y)
        WHERE 100 * coalesce(most, 0) < 50 * f
        UNION ALL SELECT lang, 1, x, y || ' ' || z, f FROM threes
        UNION ALL SELECT lang, 2, x || ' ' || y, z, f FROM threes),
    weakest AS (
        SELECT c.lang, head || ' ' || rest AS phrase, a, h.f AS l, t.f AS r,
            (1000000::HUGEINT * a * a // (h.f::HUGEINT * t.f))::BIGINT AS score
        FROM cuts c JOIN counts h ON h.lang = c.lang AND h.part = head
            JOIN counts t ON t.lang = c.lang AND t.part = rest
        QUALIFY row_number() OVER (PARTITION BY c.lang, phrase ORDER BY score, k) = 1)
    SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, phrase) AS rank,
        phrase, a, l, r, n, score
    FROM weakest JOIN (SELECT lang, sum(f)::BIGINT AS n FROM ones GROUP BY lang) USING (lang) QUALIFY rank <= 2000"""
