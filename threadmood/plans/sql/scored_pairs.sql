-- Every usable stored comment with each of its stories.
-- uses: usable_bodies, utc_dates
SELECT c.id, s.id AS submission_id, c.author_flair_text AS state, c.created_utc AS time, c.gilded,
       s.title, c.score AS comment_score, s.score AS story_score, c.retrieved_on, d.date, b.*
FROM forum_comments c
JOIN forum_submissions s ON s.id = substr(c.link_id, 4)
JOIN usable_bodies b ON b.body = c.body
LEFT JOIN utc_dates d ON d.time = c.created_utc
