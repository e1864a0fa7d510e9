"""DuckDB reference SQL that defines the expected results of the exact queries."""

_LOWER = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')".format
)
_TEXT = "coalesce(text, '')"
_WORDS = rf"regexp_extract_all({_LOWER(_TEXT)}, '[^\x20\x09-\x0D]+')"

NEAR_DUPLICATE_COMPONENTS = f"""
WITH RECURSIVE split AS (SELECT doc_id, {_WORDS} AS words FROM documents),
placed AS (
    SELECT doc_id, len(words) AS n, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM split
),
shingles AS (
    SELECT DISTINCT doc_id, concat_ws(
        ' ', word, lead(word) OVER w, lead(word, 2) OVER w,
        lead(word, 3) OVER w, lead(word, 4) OVER w
    ) AS shingle
    FROM placed WINDOW w AS (PARTITION BY doc_id ORDER BY place) QUALIFY place <= greatest(n - 4, 1)
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY ALL
),
shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id
FROM sizes JOIN reach USING (doc_id) GROUP BY ALL
"""

ARCHIVED_PAGES = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS last_id
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes, sha1(payload) AS payload_digest,
    if(payload_bytes >= 1000 AND page_id < last_id, 'revisit', 'response') AS record_type,
    if(record_type = 'revisit', last_id, NULL) AS refers_to
FROM payloads
"""

DEDUPLICATED_LINES = rf"""
WITH split AS (SELECT doc_id, string_split({_TEXT}, chr(10)) AS lines FROM documents),
lines AS (SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split),
keyed AS (
    SELECT *,
        regexp_replace({_LOWER("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
),
judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped
    FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
    sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), ''))
        AS kept_sha256
FROM judged GROUP BY doc_id
"""

# DuckDB has no CRC-32, so the held_out table must list the ids excluded from training.
ADD_ONE_SCORES = f"""
WITH tokens AS (SELECT doc_id, unnest(list_append({_WORDS}, ' ')) AS token FROM documents),
counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE doc_id NOT IN (FROM held_out) GROUP BY token
),
totals AS (SELECT sum(c)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, count(*) AS n_tokens, count(c) AS n_known, (SELECT n FROM totals) AS train_tokens,
    sum(log10((coalesce(c, 0) + 1) / (SELECT n + v + 1 FROM totals))) AS base_score
FROM tokens LEFT JOIN counts USING (token) GROUP BY doc_id
"""
