-- uses: delivered_submissions
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'unchanged'
            WHEN id IN (SELECT id FROM forum_submissions) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS is_stored FROM forum_submissions
    UNION ALL SELECT *, false FROM delivered_submissions
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, created_utc DESC NULLS LAST,
             title DESC NULLS LAST,
             is_stored DESC
) = 1
