-- uses: sanitized_bodies
SELECT c.id, s.id AS submission_id, s.title, b.unigrams || ' ' || b.bigrams AS san
FROM forum_comments c
JOIN forum_submissions s ON s.id = substr(c.link_id, 4)
LEFT JOIN sanitized_bodies b USING (body)
