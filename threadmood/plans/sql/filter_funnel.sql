-- uses: usable_bodies
WITH fates AS (
    SELECT mode, id,
           CASE WHEN body IS NULL THEN 'null_body'
                WHEN starts_with(body, '&gt') THEN 'quoted'
                WHEN mode = 'literal' AND contains(body, 's') THEN 'sarcasm'
                WHEN mode = 'marker' AND body NOT IN (SELECT body FROM usable_bodies) THEN 'sarcasm'
                WHEN substr(link_id, 4) IN (SELECT id FROM forum_submissions) THEN 'kept'
                ELSE 'orphan' END AS outcome
    FROM (SELECT *, unnest(['marker', 'literal']) AS mode FROM forum_comments)
), wanted AS (
    SELECT mode, unnest(['null_body', 'quoted', 'sarcasm', 'orphan', 'kept']) AS outcome
    FROM unnest(['marker', 'literal']) AS modes(mode)
)
SELECT mode, outcome, count(id) AS n_comments,
       100 * count(id) / (SELECT nullif(count(*), 0) FROM forum_comments) AS share
FROM wanted LEFT JOIN fates USING (mode, outcome) GROUP BY mode, outcome
