-- uses: read_labels
WITH comments AS (
    SELECT count(*) OVER (PARTITION BY id) > 1 AS repeated_id, body IS NULL AS null_body,
           created_utc IS NULL AS null_time, score IS NULL AS null_score,
           NOT EXISTS (FROM forum_submissions s WHERE s.id = substr(c.link_id, 4)) AS orphan
    FROM forum_comments c
), submissions AS (
    SELECT count(*) OVER (PARTITION BY id) > 1 AS repeated_id, title IS NULL AS null_title,
           score IS NULL AS null_score
    FROM forum_submissions
), ratings AS (
    SELECT NOT EXISTS (FROM forum_comments c WHERE c.id = l.input_id) AS orphan,
           count(input_id) OVER same_id > 1 AS repeated_id, number IS NULL AS unreadable,
           input_id IS NOT NULL AND count(DISTINCT positive - negative) OVER same_id > 1 AS conflict
    FROM read_labels l WINDOW same_id AS (PARTITION BY input_id)
), counts AS (
    SELECT 'forum_comments' AS source, count(*) AS n_rows,
           coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT
    FROM comments
    UNION ALL BY NAME
    SELECT 'forum_submissions' AS source, count(*) AS n_rows,
           coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT
    FROM submissions
    UNION ALL BY NAME
    SELECT 'comment_labels' AS source, count(*) AS n_rows,
           coalesce(sum(COLUMNS(*)::INT), 0)::BIGINT
    FROM ratings
)
SELECT source, rule, n_rows, n_failed
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (source, n_rows)) INTO NAME rule VALUE n_failed)
