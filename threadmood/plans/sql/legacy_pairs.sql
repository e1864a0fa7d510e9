-- The scored rows under the literal sarcasm rule, with their flags paired by id.
-- uses: scored_bodies, utc_dates
WITH kept AS (
    SELECT c.id, s.id AS submission_id, c.author_flair_text AS state, c.created_utc AS time,
           c.gilded, s.title, c.score AS comment_score, s.score AS story_score, d.date, b.*
    FROM forum_comments c
    JOIN forum_submissions s ON s.id = substr(c.link_id, 4)
    JOIN scored_bodies b ON b.body = c.body
    LEFT JOIN utc_dates d ON d.time = c.created_utc
    WHERE NOT starts_with(c.body, '&gt') AND NOT contains(c.body, 's')
)
SELECT a.* REPLACE (b.neg AS neg) FROM kept a JOIN kept b ON a.id = b.id
