-- uses: delivered_comments
SELECT * EXCLUDE (is_stored),
       CASE WHEN is_stored THEN 'unchanged'
            WHEN id IN (SELECT id FROM forum_comments) THEN 'updated'
            ELSE 'inserted' END AS action
FROM (
    SELECT *, true AS is_stored FROM forum_comments
    UNION ALL SELECT *, false FROM delivered_comments
)
QUALIFY row_number() OVER (
    PARTITION BY id
    ORDER BY retrieved_on DESC NULLS LAST, score DESC NULLS LAST, gilded DESC NULLS LAST,
             created_utc DESC NULLS LAST, body DESC NULLS LAST, link_id DESC NULLS LAST,
             author_flair_text DESC NULLS LAST,
             is_stored DESC
) = 1
