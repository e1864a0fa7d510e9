SELECT c.id, s.id AS submission_id, c.author_flair_text AS state, c.created_utc AS time, c.gilded,
       s.title, c.score AS comment_score, s.score AS story_score
FROM forum_comments c JOIN forum_submissions s ON s.id = substr(c.link_id, 4)
