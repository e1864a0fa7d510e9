-- The newest version of every usable comment with the newest version of its story.
-- uses: merge_comment_dump, merge_submission_dump, usable_bodies, utc_dates
SELECT c.id, s.id AS submission_id, c.author_flair_text AS state, c.created_utc AS time,
       c.gilded, s.title, c.score AS comment_score, s.score AS story_score, d.date, b.*
FROM merge_comment_dump c
JOIN merge_submission_dump s ON s.id = substr(c.link_id, 4)
JOIN usable_bodies b ON b.body = c.body
LEFT JOIN utc_dates d ON d.time = c.created_utc
