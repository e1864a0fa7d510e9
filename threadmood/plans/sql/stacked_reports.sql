-- The six reports of whichever scored rows were given the name paired.
-- uses: us_states
SELECT report, report_key, count(*) AS n_comments,
       100 * sum(pos) / count(*) AS positive, 100 * sum(neg) / count(*) AS negative
FROM (
    SELECT unnest(['total', 'day', 'state', 'comment_score', 'story_score', 'gilded']) AS report,
           unnest([
               title, date::TEXT, state, comment_score::TEXT, story_score::TEXT, gilded::TEXT
           ]) AS report_key,
           pos, neg
    FROM paired
)
WHERE report <> 'state' OR report_key IN (SELECT state FROM us_states)
GROUP BY ALL
