-- Each distinct stored or delivered body, with its links unwrapped one at a time.
-- uses: dump_records
WITH RECURSIVE steps AS (
    SELECT body, translate(lower(body), chr(9) || chr(10), '  ') AS text, 0 AS n_links
    FROM (SELECT body FROM forum_comments UNION SELECT body FROM dump_records)
    WHERE body IS NOT NULL
    UNION ALL
    SELECT body, shorter, n_links + 1
    FROM (
        SELECT *, regexp_replace(
            text, '(?s)^(.*)\[(.*)\]\(https?://[\p{L}\p{N}_].*\.[\p{L}\p{N}_].*\)', '\1\2'
        ) AS shorter
        FROM steps WHERE contains(text, '](')
    )
    WHERE shorter <> text
)
SELECT body, arg_max(text, n_links) AS text, max(n_links) AS n_links FROM steps GROUP BY body
